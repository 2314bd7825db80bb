"""Flow forecasts: complete rows, better than the last value, and nothing learned from later days."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from tributary.plans.forecast import forecast_flow

SCHEMA = "STATION_NUMBER string, Date date, Value double, SYMBOL string, pub_status string"
MADE_ON = dt.date(2024, 3, 31)


def noisy_flow(stations=12, days=470):
    """Made-up rivers with a season and noisy readings."""
    rng, rows = random.Random(3), []
    for s in range(stations):
        for d in range(days):
            day = dt.date(2023, 1, 1) + dt.timedelta(days=d)
            level = 2 + s / 10 + math.sin(2 * math.pi * (d + 9 * s) / 365) + rng.gauss(0, 0.2)
            rows.append((f"S{s:02}", day, math.expm1(max(level, 0)), None, None))
    return rows


def test_forecast_beats_the_last_value_and_sees_no_later_day(spark):
    rows = noisy_flow()
    flow = spark.createDataFrame(rows, SCHEMA)
    found = {(r.STATION_NUMBER, r.Date): r.flow for r in forecast_flow(flow, MADE_ON).collect()}
    assert len(found) == 12 * 14
    assert {d for _, d in found} == {MADE_ON + dt.timedelta(days=i) for i in range(1, 15)}
    actual = {(s, d): v for s, d, v, _, _ in rows}
    error = sum(abs(math.log1p(v) - math.log1p(actual[k])) for k, v in found.items())
    repeated = sum(abs(math.log1p(actual[s, MADE_ON]) - math.log1p(actual[s, d])) for s, d in found)
    assert error < 0.9 * repeated

    changed = flow.withColumn("Value", F.when(F.col("Date") > F.lit(MADE_ON), 1e6).otherwise(F.col("Value")))
    again = {(r.STATION_NUMBER, r.Date): r.flow for r in forecast_flow(changed, MADE_ON).collect()}
    assert all(math.isclose(again[k], v, rel_tol=1e-9) for k, v in found.items())


def test_forecast_of_odd_stations(spark):
    day = dt.date(2024, 3, 1)
    rows = [("one day", day, 5.0, None, None), ("one day", day, 5.0, None, None), ("below zero", day, -3.0, None, None),
            ("no value", day, None, None, None), ("NaN", day, math.nan, None, None),
            ("later", dt.date(2024, 4, 2), 5.0, None, None)]
    found = forecast_flow(spark.createDataFrame(rows, SCHEMA), MADE_ON).collect()
    assert {r.STATION_NUMBER for r in found} == {"one day", "below zero"} and len(found) == 28
    assert all(math.isclose(r.flow, 5.0 if r.STATION_NUMBER == "one day" else 0.0) for r in found)
