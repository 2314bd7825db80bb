"""The rounding expression agrees with scale, round half to even, unscale, on random values."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tributary.functions import round_places

finite = st.floats(min_value=-1e6, max_value=1e6, allow_nan=False, allow_infinity=False)
# Values of the form k + 0.5 scaled down, whose scaled doubles are often exact ties.
ties = st.integers(min_value=-10_000_000, max_value=10_000_000).map(lambda k: (k + 0.5) / 1e5)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.one_of(finite, ties), min_size=50, max_size=200))
def test_round_places_matches_the_formula(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    got = [r[0] for r in df.select(round_places("v")).collect()]
    expected = [float(np.rint(v * 1e5) / 1e5) for v in values]
    assert got == expected
