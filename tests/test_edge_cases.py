"""Hand-written edge cases of the pivot, station matching and window limits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tributary.feeds import HYDRO, SENSOR_PARAMETERS, STATION_COLUMNS
from tributary.operators.reconcile import classify_stations
from tributary.operators.reshape import pivot_parameters
from tributary.plans import observations, stations
from tributary.plans.stations import stored_stations_of_type
from tributary.sources.store import SnapshotStore
from tributary.sources.tables import Tables

D = dt.date(2024, 1, 5)
LONG = "station_number string, station_name string, Date date, Value double, Parameter string"


def _pivot(spark, rows):
    df = spark.createDataFrame(rows, LONG)
    return pivot_parameters(df, ["station_number", "station_name", "Date"], "Parameter", "Value",
                            SENSOR_PARAMETERS, exclude=["Air Temperature"])


def test_pivot_keeps_absent_parameters_and_drops_null_labels(spark):
    rows = [("1", "a", D, 2.0, "Water Level"), ("1", "a", D, 3.0, "Water Level"),
            ("1", "a", D, float("nan"), "Pressure"), ("1", "a", D, 9.0, None),
            ("1", "a", D, 7.0, "Air Temperature"), ("1", "a ", D, 1.0, "Water Level")]
    got = {r["station_name"]: r.asDict() for r in _pivot(spark, rows).collect()}
    assert set(got) == {"a", "a "}
    assert got["a"]["water_level"] == 3.0 and got["a"]["pressure"] is None
    assert got["a"]["water_temperature"] is None and got["a"]["sensor_depth"] is None


def test_pivot_of_empty_input_is_empty(spark):
    assert _pivot(spark, []).count() == 0


def test_station_match_is_by_type_not_owner(spark):
    catalog = spark.createDataFrame(
        [("S1", "n", -120.0, 50.0, "ACTIVE"), ("S2", "n", -120.0, 50.0, "ACTIVE")],
        "station_id string, location_name string, longitude double, latitude double, "
        "monitoring_status string")
    stored = spark.createDataFrame(
        [(1, "S1", "CLIMATE", 8, "x", -120.0, 50.0, "BC", "ACTIVE"),
         (2, "S2", "SURFACE_WATER", 12, "y", -120.0, 50.0, "BC", "ACTIVE")],
        ", ".join(f"{c} {t}" for c, t in zip(STATION_COLUMNS, [
            "bigint", "string", "string", "bigint", "string", "double", "double", "string",
            "string"])))
    got = {r["station_id"]: r["action"] for r in classify_stations(
        catalog, stored_stations_of_type(stored, "SURFACE_WATER"), HYDRO).collect()}
    assert got == {"S1": "create", "S2": "unchanged"}


def test_station_sync_from_an_empty_store_converges(spark, tiny_dir, scratch):
    t = Tables(spark, tiny_dir)
    t.target_stations.limit(0).write.parquet(f"{scratch}/empty")
    store = SnapshotStore(spark, f"{scratch}/stations", f"{scratch}/empty")
    first = stations.sync_feed_stations(spark, t, HYDRO, store, "2024-12-31").changes
    assert {r["action"] for r in first.collect()} == {"create"}
    second = stations.sync_feed_stations(spark, t, HYDRO, store, "2024-12-31").changes
    assert {r["action"] for r in second.collect()} == {"unchanged"}
    snap = store.read()
    assert snap.select("id").distinct().count() == snap.count() == first.count()
    assert snap.where(F.col("prov_terr_state_lc") != "BC").count() == 0


def test_incoming_rows_outside_the_window_are_not_labelled(spark, tiny_dir, scratch):
    labelled = observations.sync_hydro_observations(spark, tiny_dir, "2024-06-01", "2024-06-30",
                                                    store_dir=scratch)
    bounds = labelled.agg(F.min("Date"), F.max("Date")).first()
    assert bounds[0] >= dt.date(2024, 6, 1) and bounds[1] <= dt.date(2024, 6, 30)
    assert labelled.count() > 0
