"""Loading staged inserts: retries, files staged twice, and what a stopped load leaves."""

from __future__ import annotations

import pytest

from tributary.feeds import HYDRO, SENSOR
from tributary.plans import loading
from tributary.plans.observations import staged_rows
from tributary.sources.files import CSV_OPTIONS, stage_per_station
from tributary.sources.store import SnapshotStore
from tributary.sources.tables import Tables


@pytest.fixture()
def store(spark, tiny_dir, scratch):
    return SnapshotStore(spark, f"{scratch}/water_records", Tables(spark, tiny_dir).path("water_records"))


def stage(spark, root, rows, run_date):
    """Stage made-up hydrometric rows: station, day, flow."""
    df = spark.createDataFrame([(s, d, f, None, True) for s, d, f in rows],
                               "STATION_NUMBER string, Date string, flow double, level double, pub_status boolean")
    stage_per_station(staged_rows(df.withColumn("Date", df.Date.cast("date")), HYDRO), root, "STATION_NUMBER", run_date)


def stage_text(spark, root, station, run_date, flow, columns=None):
    """Write one station's file with a flow given as text, as a broken or repaired upload would hold it."""
    row = (station, run_date, flow, None, "true", "7", "")
    columns = columns or ["STATION_NUMBER", "Date", "flow", "level", "pub_status", "owner", "comments"]
    df = spark.createDataFrame([row], ", ".join(f"{c} string" for c in columns))
    df.coalesce(1).write.mode("overwrite").options(**CSV_OPTIONS).csv(
        f"{root}/run_date={run_date}/file_name={station}_{run_date}.csv")


def load(spark, store, scratch, feeds=None):
    result = loading.load_backlog(spark, store, feeds or {HYDRO: f"{scratch}/hydro"}, f"{scratch}/ledger")
    added = {(r.owner, r.station.station_id, r.datetime[:10]): r.water_flow_calibrated_mps
             for r in result.added.collect()}
    return added, {(r.run_date, r.file_name.split("_")[0]): (r.rows, r.status) for r in result.files.collect()}


def test_a_repaired_file_of_an_earlier_run_date_loads_once(spark, store, scratch):
    root, before = f"{scratch}/hydro", store.read().count()
    stage(spark, root, [("0071", "2031-01-01", 1.0), ("0071", "2031-01-02", 2.0)], "2031-01-02")
    stage_text(spark, root, "BAD", "2031-01-02", "n/a")
    added, files = load(spark, store, scratch)
    assert added == {(7, "0071", "2031-01-01"): 1.0, (7, "0071", "2031-01-02"): 2.0}
    assert files == {("2031-01-02", "0071"): (2, "loaded"), ("2031-01-02", "BAD"): (1, "failed")}

    # Next day's file comes in; the old one is still broken.
    stage(spark, root, [("0071", "2031-01-02", 9.0), ("0071", "2031-01-03", 3.0)], "2031-01-03")
    added, files = load(spark, store, scratch)
    assert added == {(7, "0071", "2031-01-03"): 3.0}
    assert files[("2031-01-02", "BAD")] == (1, "failed") and ("2031-01-02", "0071") not in files

    stage_text(spark, root, "BAD", "2031-01-02", "4.5")
    assert load(spark, store, scratch) == ({(7, "BAD", "2031-01-02"): 4.5}, {("2031-01-02", "BAD"): (1, "loaded")})
    assert load(spark, store, scratch) == ({}, {})
    after = store.read()
    assert after.count() == before + 4 == after.select("id").distinct().count()


def test_a_day_staged_twice_is_added_once_for_each_feed(spark, store, scratch):
    for day, flow in (("2031-02-01", 1.0), ("2031-02-02", 2.0)):
        stage(spark, f"{scratch}/hydro", [("0072", "2031-02-01", flow)], day)
    rows = spark.createDataFrame([("0072", " Name, with \"signs\" ", 5.0)],
                                 "station_number string, station_name string, water_level double")
    sensor = rows.selectExpr("*", "date'2031-02-01' datetime", "1.0D sensor_depth", "double(null) pressure", "double(null) water_temperature")
    stage_per_station(staged_rows(sensor, SENSOR), f"{scratch}/sensor", "station_number", "2031-02-01")
    added, _ = load(spark, store, scratch, {HYDRO: f"{scratch}/hydro", SENSOR: f"{scratch}/sensor"})
    assert added == {(7, "0072", "2031-02-01"): 2.0, (9, "0072", "2031-02-01"): None}
    names = store.read().where("station.station_id = '0072'").select("owner", "station.location_name")
    assert sorted(map(tuple, names.collect())) == [(7, None), (9, " Name, with \"signs\" ")]


def test_columns_in_another_order_are_refused(spark, store, scratch):
    stage_text(spark, f"{scratch}/hydro", "0073", "2031-03-01", "4.5",
               ["STATION_NUMBER", "Date", "level", "flow", "pub_status", "owner", "comments"])
    assert load(spark, store, scratch) == ({}, {("2031-03-01", "0073"): (1, "failed")})


def test_a_load_stopped_after_its_commit_adds_nothing_twice(spark, store, scratch, monkeypatch):
    stage(spark, f"{scratch}/hydro", [("0074", "2031-04-01", 1.0)], "2031-04-01")
    commit = SnapshotStore.commit_months

    def stops(self, *args):
        commit(self, *args)
        raise RuntimeError("stopped after the commit")

    monkeypatch.setattr(SnapshotStore, "commit_months", stops)
    with pytest.raises(RuntimeError):
        load(spark, store, scratch)
    monkeypatch.setattr(SnapshotStore, "commit_months", commit)
    assert load(spark, store, scratch) == ({}, {("2031-04-01", "0074"): (1, "loaded")})
    assert store.read().where("station.station_id = '0074'").count() == 1


def test_nothing_staged(spark, store, scratch):
    assert load(spark, store, scratch) == ({}, {})
