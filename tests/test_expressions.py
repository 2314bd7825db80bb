"""Column expressions on hand-written values."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tributary.functions import (
    blank_to_null,
    published_flag,
    record_day,
    recode_status,
    round_places,
    station_id_text,
    status_from_end_date,
    status_from_last_years,
    water_year,
)


def test_rounding_is_half_even_on_the_scaled_double(spark):
    df = spark.createDataFrame([(0.000035,), (1.000004,), (1.000006,), (float("nan"),), (None,)],
                               "v double")
    got = [r[0] for r in df.select(round_places("v")).collect()]
    assert got == [0.00003, 1.0, 1.00001, None, None]


def test_missing_text_spellings_become_null(spark):
    df = spark.createDataFrame([("",), ("nan",), ("None",), ("M",), (None,), (" ",)], "s string")
    got = [r[0] for r in df.select(blank_to_null("s")).collect()]
    assert got == [None, None, None, "M", None, " "]


def test_status_recode_only_realtime(spark):
    df = spark.createDataFrame([("ACTIVE-REALTIME",), ("ACTIVE",), (None,), ("active-realtime",)],
                               "s string")
    got = [r[0] for r in df.select(recode_status("s")).collect()]
    assert got == ["ACTIVE", "ACTIVE", None, "active-realtime"]


def test_published_flag_prefers_flow_status(spark):
    df = spark.createDataFrame(
        [("Provisional", "Published"), (None, "Published"), (None, None), ("published", None)],
        "f string, l string")
    got = [r[0] for r in df.select(published_flag("f", "l")).collect()]
    assert got == [False, True, False, False]


def test_record_day_ignores_the_offset(spark):
    df = spark.createDataFrame([("2023-05-01T23:30:00-08:00",), ("2024-03-05",),
                                ("2024-03-05T00:00:00Z",), ("garbage",)], "t string")
    got = [r[0] for r in df.select(record_day("t")).collect()]
    assert got == [dt.date(2023, 5, 1), dt.date(2024, 3, 5), dt.date(2024, 3, 5), None]


def test_record_day_takes_only_whole_iso_dates(spark):
    texts = ["2023-5-1", "2023-05-1 ", "2023-05-1T", " 2023-05-01", "2023", "12345-01-1", "2023-02-30", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(record_day("t")).collect()] == [None] * len(texts)


def test_station_id_text(spark):
    df = spark.createDataFrame([(123.0,), (None,), (100123.0,)], "v double")
    assert [r[0] for r in df.select(station_id_text("v")).collect()] == ["123", None, "100123"]


def test_status_rules(spark):
    ends = spark.createDataFrame(
        [(dt.datetime(2023, 1, 1),), (dt.datetime(2022, 12, 31),), (None,)], "e timestamp_ntz")
    got = [r[0] for r in ends.select(status_from_end_date("e", "2024-01-31")).collect()]
    assert got == ["ACTIVE", "DISCONTINUED", "DISCONTINUED"]
    years = spark.createDataFrame([(None, 2023.0), (float("nan"), 2020.0), (float("nan"), None)],
                                  "d double, h double")
    got = [r[0] for r in years.select(status_from_last_years(["d", "h"], "2024-01-31")).collect()]
    assert got == ["ACTIVE", "DISCONTINUED", "DISCONTINUED"]


def test_water_year(spark):
    df = spark.createDataFrame([(dt.date(2023, 9, 30),), (dt.date(2023, 10, 1),)], "d date")
    assert [r[0] for r in df.select(water_year("d")).collect()] == [2023, 2024]


def test_expressions_stay_in_the_jvm(spark):
    df = spark.createDataFrame([(1.0, "x")], "v double, s string").select(
        round_places("v"), blank_to_null("s"), F.lit(1))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
