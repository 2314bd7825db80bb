"""Labelling random incoming and stored rows agrees with a direct reading of the rules."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tributary.feeds import HYDRO
from tributary.operators import reconcile

DAYS = [dt.date(2024, 1, d) for d in (1, 2, 3)]
STATIONS = ["A", "B", "007"]
# Values around a rounding boundary, with the missing spellings of a double.
values = st.sampled_from([None, float("nan"), 1.0, 1.000004, 1.000006, 1.000005, 2.5, 0.0])
flags = st.sampled_from([None, True, False])
keys = st.tuples(st.sampled_from(STATIONS), st.sampled_from(DAYS))


def norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    return float(np.rint(v * 1e5) / 1e5)


def expected_labels(incoming, stored):
    out = {}
    for (s, d), (f, l, p) in incoming.items():
        same_day = [r for r in stored if (r[1], r[2]) == (s, d)]
        if not same_day:
            out[(s, d)] = ("insert", None)
        elif any(norm(f) == norm(r[3]) and norm(l) == norm(r[4]) and p == r[5] for r in same_day):
            out[(s, d)] = ("unchanged", None)
        else:
            out[(s, d)] = ("update", min(r[0] for r in same_day))
    return out


@settings(max_examples=8, deadline=None)
@given(st.dictionaries(keys, st.tuples(values, values, flags), min_size=1, max_size=9),
       st.lists(st.tuples(keys, values, values, flags), max_size=15))
def test_labels_follow_the_rules(spark, incoming, stored_rows):
    stored = [(i + 1, s, d, f, l, p) for i, ((s, d), f, l, p) in enumerate(stored_rows)]
    inc = spark.createDataFrame(
        [(s, d, f, l, p) for (s, d), (f, l, p) in incoming.items()],
        "STATION_NUMBER string, Date date, flow double, level double, pub_status boolean")
    st_df = spark.createDataFrame(
        stored, "id bigint, station_id string, day date, water_flow_calibrated_mps double, "
                "water_level_staff_gauge_calibrated double, published boolean")
    got = {(r["STATION_NUMBER"], r["Date"]): (r["action"], r["id"])
           for r in reconcile.classify_observations(inc, st_df, HYDRO).collect()}
    assert got == expected_labels(incoming, stored)
