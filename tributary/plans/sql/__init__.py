"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file is named for the job whose result it states and reads the source
tables as views under their table names.  Tests run a job and its SQL over
the same tables and compare the results.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    """The reference SQL of one job."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def names() -> list[str]:
    """Jobs that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))
