"""CSV exports, typed reads and per-station staging, by round trip through fresh folders."""

from __future__ import annotations

import os

import pytest
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tributary.sources.files import (
    read_csv_typed,
    read_staged,
    stage_per_station,
    write_csv_if_nonempty,
    write_csv_snapshot,
)

SCHEMA = StructType([StructField("id", StringType()), StructField("v", DoubleType())])


def test_read_by_name_keeps_leading_zeros(spark, scratch):
    # Columns written in the other order, ids with leading zeros and spaces.
    df = spark.createDataFrame([(1.5, "007"), (2.0, "  x ")], "v double, id string")
    write_csv_snapshot(df, f"{scratch}/a.csv")
    rows = sorted(read_csv_typed(spark, f"{scratch}/a.csv", SCHEMA).collect())
    assert [(r["id"], r["v"]) for r in rows] == [("  x ", 2.0), ("007", 1.5)]


def test_missing_file_is_empty_but_bad_value_fails(spark, scratch):
    assert read_csv_typed(spark, f"{scratch}/none.csv", SCHEMA, missing_ok=True).count() == 0
    bad = spark.createDataFrame([("1", "n/a")], "id string, v string")
    write_csv_snapshot(bad, f"{scratch}/bad.csv")
    with pytest.raises(Exception):
        read_csv_typed(spark, f"{scratch}/bad.csv", SCHEMA).collect()


def test_empty_export_keeps_the_previous_file(spark, scratch):
    path = f"{scratch}/daily.csv"
    assert write_csv_if_nonempty(spark.createDataFrame([("1", 1.0)], SCHEMA), path)
    assert not write_csv_if_nonempty(spark.createDataFrame([], SCHEMA), path)
    assert read_csv_typed(spark, path, SCHEMA).count() == 1


def test_staging_one_file_per_station_and_rerun_replaces_only_that_date(spark, scratch):
    rows = spark.createDataFrame([("007", 1.0), ("007", 2.0), ("B1", 3.0)], "id string, v double")
    stage_per_station(rows, scratch, "id", "2024-01-31")
    stage_per_station(rows.where("id = 'B1'"), scratch, "id", "2024-02-29")
    folders = sorted(os.listdir(f"{scratch}/run_date=2024-01-31"))
    assert [f for f in folders if f.startswith("file_name=")] == [
        "file_name=007_2024-01-31.csv", "file_name=B1_2024-01-31.csv"]
    stage_per_station(rows.where("id = 'B1'"), scratch, "id", "2024-01-31")
    back = read_staged(spark, scratch, SCHEMA, "2024-01-31").collect()
    assert {(r["file_name"], r["id"]) for r in back} == {("B1_2024-01-31.csv", "B1")}
    assert read_staged(spark, scratch, SCHEMA, "2024-02-29").count() == 1
