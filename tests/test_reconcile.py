"""Change detection on hand-written incoming and stored rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tributary.feeds import CLIMATE, HYDRO, SENSOR
from tributary.operators import reconcile
from tributary.plans.observations import incoming_one_per_key

D = dt.date(2024, 1, 5)
INCOMING = "STATION_NUMBER string, Date date, flow double, level double, pub_status boolean"
STORED = ("id bigint, station_id string, day date, water_flow_calibrated_mps double, "
          "water_level_staff_gauge_calibrated double, published boolean")


def label(spark, incoming, stored):
    inc = spark.createDataFrame(incoming, INCOMING)
    st = spark.createDataFrame(stored, STORED)
    rows = reconcile.classify_observations(inc, st, HYDRO).collect()
    return {(r["STATION_NUMBER"], r["Date"]): (r["action"], r["id"]) for r in rows}


def test_rounding_not_tolerance(spark):
    got = label(spark, [("A", D, 1.000001, None, True), ("B", D, 1.000004, None, True)],
                [(1, "A", D, 1.000004, None, True), (2, "B", D, 1.000006, None, True)])
    assert got[("A", D)] == ("unchanged", None)
    assert got[("B", D)] == ("update", 2)


def test_null_equals_null_and_nan(spark):
    got = label(spark, [("A", D, None, float("nan"), True)], [(1, "A", D, None, None, True)])
    assert got[("A", D)] == ("unchanged", None)


def test_any_equal_stored_copy_makes_it_unchanged(spark):
    got = label(spark, [("A", D, 2.0, 1.0, True)],
                [(7, "A", D, 3.0, 1.0, True), (9, "A", D, 2.0, 1.0, True)])
    assert got == {("A", D): ("unchanged", None)}


def test_update_targets_the_lowest_stored_id(spark):
    got = label(spark, [("A", D, 2.0, 1.0, True)],
                [(9, "A", D, 3.0, 1.0, True), (7, "A", D, 4.0, 1.0, True)])
    assert got == {("A", D): ("update", 7)}


def test_stored_only_keys_give_no_rows_and_new_keys_insert(spark):
    got = label(spark, [("A", D, 2.0, 1.0, True)], [(1, "B", D, 2.0, 1.0, True)])
    assert got == {("A", D): ("insert", None)}


def test_flipped_flag_is_an_update(spark):
    got = label(spark, [("A", D, 2.0, 1.0, False)], [(1, "A", D, 2.0, 1.0, True)])
    assert got[("A", D)] == ("update", 1)


def test_flag_spellings_of_missing_compare_equal(spark):
    cols = ", ".join(f"{c} {'double' if k == 'double' else 'string'}"
                     for c, k in ((c.feed, c.kind) for c in CLIMATE.compared))
    inc = spark.createDataFrame([("1", D, "Name A") + (None,) * 22],
                                f"ec_station_id string, datetime date, station_name string, {cols}")
    inc = inc.withColumn("max_temp_flag", F.lit("nan"))
    tcols = ", ".join(f"{c.target} {'double' if c.kind == 'double' else 'string'}"
                      for c in CLIMATE.compared)
    st = spark.createDataFrame([(1, "1", D) + (None,) * 22],
                               f"id bigint, station_id string, day date, {tcols}")
    st = st.withColumn("max_temp_flag", F.lit("None")).withColumn("total_rain_flag", F.lit(""))
    rows = reconcile.classify_observations(inc, st, CLIMATE).collect()
    assert [r["action"] for r in rows] == ["unchanged"]


def test_only_name_differs_is_unchanged(spark):
    cols = ", ".join(f"{c.feed} double" for c in SENSOR.compared)
    inc = spark.createDataFrame([("0000007", D, "new name", 1.0, 2.0, 3.0, 4.0)],
                                f"station_number string, datetime date, station_name string, {cols}")
    tcols = ", ".join(f"{c.target} double" for c in SENSOR.compared)
    st = spark.createDataFrame([(5, "0000007", D, "old name", 1.0, 2.0, 3.0, 4.0)],
                               f"id bigint, station_id string, day date, location_name string, {tcols}")
    rows = reconcile.classify_observations(incoming_one_per_key(inc, SENSOR), st, SENSOR).collect()
    assert [r["action"] for r in rows] == ["unchanged"]


def test_two_incoming_copies_give_one_row(spark):
    inc = spark.createDataFrame([("A", D, 1.0, 1.0, True), ("A", D, 1.0, 1.0, True),
                                 ("A", D, 5.0, 1.0, True)], INCOMING)
    one = incoming_one_per_key(inc, HYDRO)
    rows = reconcile.classify_observations(one, spark.createDataFrame([], STORED), HYDRO).collect()
    assert len(rows) == 1 and rows[0]["action"] == "insert" and rows[0]["flow"] == 1.0


def test_patch_overwrites_with_null_and_keeps_other_fields(spark):
    records = spark.createDataFrame(
        [(7, "2024-01-05T00:00:00-08:00", ("A", "Name"), 2.0, 1.0, 0.5, None, None, 7, "kept", True)],
        "id bigint, datetime string, station struct<station_id:string,location_name:string>, "
        "water_flow_calibrated_mps double, water_level_staff_gauge_calibrated double, "
        "water_level_compensated_m double, barometric_pressure_m double, temperature_c double, "
        "owner bigint, comments string, published boolean")
    updates = spark.createDataFrame([(7, None, 3.0, False)],
                                    "id bigint, flow double, level double, pub_status boolean")
    row = reconcile.patch_records(updates, records, HYDRO).collect()[0]
    assert row["water_flow_calibrated_mps"] is None and row["water_level_staff_gauge_calibrated"] == 3.0
    assert row["comments"] == "kept" and row["water_level_compensated_m"] == 0.5
    assert row["published"] is False and row["station"]["location_name"] == "Name"


def test_first_load_rows_are_unrounded(spark):
    inc = spark.createDataFrame([("A", D, 1.2345678, None, True), ("B", D, 1.0, None, True)],
                                INCOMING)
    st = spark.createDataFrame([(1, "B", D, 1.0, None, True)], STORED)
    rows = reconcile.first_load_rows(inc, st, HYDRO).collect()
    assert [(r["STATION_NUMBER"], r["flow"]) for r in rows] == [("A", 1.2345678)]


def test_new_and_changed_agree_with_the_classification(spark):
    inc = spark.createDataFrame([("A", D, 1.0, 1.0, True), ("B", D, 2.0, 1.0, True),
                                 ("C", D, 3.0, 1.0, True)], INCOMING)
    st = spark.createDataFrame([(1, "B", D, 2.0, 1.0, True), (2, "C", D, 9.0, 1.0, True)], STORED)
    labels = {r["STATION_NUMBER"]: r["action"]
              for r in reconcile.classify_observations(inc, st, HYDRO).collect()}
    new = {r["STATION_NUMBER"] for r in reconcile.new_observations(inc, st, HYDRO).collect()}
    changed = {r["STATION_NUMBER"] for r in reconcile.changed_observations(inc, st, HYDRO).collect()}
    assert new == {k for k, v in labels.items() if v == "insert"} == {"A"}
    assert changed == {k for k, v in labels.items() if v == "update"} == {"C"}


def test_station_comparison(spark):
    catalog = spark.createDataFrame(
        [("S1", "n", -120.0, None, "ACTIVE"), ("S2", "n", -120.0, 50.0, "ACTIVE"),
         ("S3", "n", -120.0, 50.0000001, "ACTIVE")],
        "station_id string, location_name string, longitude double, latitude double, "
        "monitoring_status string")
    stored = spark.createDataFrame(
        [(1, "S1", -120.0, None, "ACTIVE", "stored", 9), (2, "S3", -120.0, 50.0, "ACTIVE", "s", 7)],
        "id bigint, station_id string, longitude double, latitude double, "
        "monitoring_status string, location_name string, owner bigint")
    got = {r["station_id"]: (r["action"], r["location_name"], r["owner"])
           for r in reconcile.classify_stations(catalog, stored, HYDRO).collect()}
    assert got == {"S1": ("unchanged", "stored", 9), "S2": ("create", "n", 7),
                   "S3": ("unchanged", "s", 7)}


def test_records_are_read_once_when_patches_replace_them(spark, scratch):
    spark.createDataFrame([(1, 10, "old"), (2, 10, "old"), (2, 99, "old"), (None, 10, "old")],
                          "id long, day int, v string").write.parquet(f"{scratch}/records")
    records = spark.read.parquet(f"{scratch}/records")
    patches = spark.createDataFrame([(2, 10, "new")], records.schema)
    out = reconcile.replace_records(records, patches, F.col("day") < 50)
    assert len(out._jdf.queryExecution().executedPlan().toString().split("FileScan parquet")) == 2
    assert {tuple(r) for r in out.collect()} == {(1, 10, "old"), (2, 10, "new"), (2, 99, "old"), (None, 10, "old")}
