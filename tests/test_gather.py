"""Gather-phase write rules: catalogs always, daily exports only when non-empty."""

from __future__ import annotations

import os

from tributary.plans import gather


def test_empty_window_writes_catalogs_but_no_daily_exports(spark, tiny_dir, scratch):
    out = gather.gather_all_feeds(spark, tiny_dir, start="2030-01-01", end="2030-01-31",
                                  out_dir=scratch)
    rows = {r["export"]: (r["rows"], r["written"]) for r in out.collect()}
    assert rows["export_hydro_daily"] == (0, False)
    assert rows["export_climate_daily"] == (0, False)
    assert rows["export_hydro_catalog"][1] and rows["export_hydro_catalog"][0] > 0
    written = sorted(os.listdir(scratch))
    assert "hydro_catalog.csv" in written and "hydro_daily.csv" not in written


def test_default_window_is_the_32_days_before_the_latest_reading(spark, tiny_dir, scratch):
    out = {r["export"]: r["rows"] for r in
           gather.gather_all_feeds(spark, tiny_dir, out_dir=scratch).collect()}
    daily = gather.export_hydro_daily(spark, tiny_dir, "2024-11-30", "2024-12-31",
                                      out_dir=f"{scratch}/x")
    assert out["export_hydro_daily"] == daily.count()


def test_daily_exports_report_whether_they_wrote(spark, tiny_dir, scratch):
    for start, written in (("2024-12-01", True), ("2030-01-01", False)):
        end = start[:8] + "31"
        rows = gather.export_sensor_daily(spark, tiny_dir, start, end, out_dir=scratch).count()
        status = spark.read.parquet(f"{scratch}/sensor_daily_status").collect()
        assert [tuple(r) for r in status] == [("sensor_daily", rows, written)] and (rows > 0) == written
    # The empty window left the earlier file.
    assert "sensor_daily.csv" in os.listdir(scratch)
