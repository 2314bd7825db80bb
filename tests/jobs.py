"""Finding a job function by its name across the library's modules."""

from __future__ import annotations

import importlib

MODULES = [
    "tributary.plans.gather", "tributary.plans.prepare", "tributary.plans.stations",
    "tributary.plans.observations", "tributary.plans.hydrology", "tributary.plans.climate",
    "tributary.plans.quality", "tributary.plans.store_audit", "tributary.plans.geo",
    "tributary.plans.post", "tributary.plans.models", "tributary.plans.forecast",
    "tributary.plans.neighbours", "tributary.plans.store_history", "tributary.plans.release",
    "tributary.streaming.jobs",
]


def job(name: str):
    for mod in MODULES:
        m = importlib.import_module(mod)
        fn = getattr(m, name, None)
        if callable(fn):
            return fn
    raise KeyError(name)
