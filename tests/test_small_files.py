"""Small text files written and read by tasks: their names, and what the driver does not hold."""

from __future__ import annotations

import json
import os

from pyspark.sql.types import LongType, StructField, StructType

from tributary.sources.files import CSV_OPTIONS, stage_per_station
from tributary.sources.pages import read_result_pages, write_result_pages

RECORD = StructType([StructField("id", LongType())])


def test_pages_are_one_file_each_and_no_list_of_them_is_on_the_driver(spark, scratch):
    pages = spark.createDataFrame(
        [("007", 1, [(1,), (2,)], "page=2"), ("007", 2, [(3,)], None), ("a/b %=é", 1, [(4,)], None)],
        "station_id string, page int, results array<struct<id:long>>, next string")
    write_result_pages(pages, f"{scratch}/pages")
    assert os.listdir(f"{scratch}/pages/station_id=007/page=2") == ["part-0.json"]
    with open(f"{scratch}/pages/station_id=007/page=2/part-0.json") as page:
        assert json.load(page) == {"results": [{"id": 3}], "next": None}
    rows = read_result_pages(spark, f"{scratch}/pages", RECORD)
    assert rows.inputFiles() == []
    assert sorted(map(tuple, rows.collect())) == [
        ("007", 1, 0, 1), ("007", 1, 1, 2), ("007", 2, 0, 3), ("a/b %=é", 1, 0, 4)]


def test_a_staged_file_holds_what_the_csv_writer_writes_and_has_no_companion(spark, scratch):
    rows = spark.createDataFrame(
        [("007", ' a, "b" ', 1e-7, ""), ("007", None, None, "#"), ("x y:z", "é\\", float("nan"), None)],
        "id string, name string, v double, note string").selectExpr("*", "date'2024-01-31' day", "true ok")
    stage_per_station(rows, scratch, "id", "2024-01-31")
    rows.selectExpr("*", "id AS station").write.partitionBy("station").options(**CSV_OPTIONS).csv(f"{scratch}/plain")
    for station, folder in [("007", "007"), ("x y:z", "x y%3Az")]:
        staged = f"{scratch}/run_date=2024-01-31/file_name={folder}_2024-01-31.csv"
        assert os.listdir(staged) == ["part-0.csv"]
        lines = spark.read.text(f"{scratch}/plain").where(f"station = '{station}'").select("value").collect()
        header = "id,name,v,note,day,ok"
        with open(f"{staged}/part-0.csv") as file:
            assert sorted(file.read().splitlines()) == sorted({header, *(r[0] for r in lines)})
