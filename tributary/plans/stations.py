"""Post phase: sync each feed's station catalog with the store's station table.

Every catalog station (one copy per id) is compared with the store's station
of the same id and monitoring type (the lowest id where the store holds
several, any owner): no match is a ``create``; a different status, rounded
longitude or rounded latitude is an ``update``; otherwise ``unchanged``.
Names are never compared.  The new station snapshot adds the creates with
fresh ids and overwrites status and coordinates of updates; nothing is
removed, so a second run on the new snapshot finds only unchanged stations.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.feeds import CLIMATE, HYDRO, SENSOR, STATION_COLUMNS, FeedSpec
from tributary.functions.expressions import (
    status_from_end_date,
    status_from_last_years,
)
from tributary.operators.dedupe import lowest_id_per_key, one_copy_per_key
from tributary.operators.ids import append_sequential_ids, next_id
from tributary.operators.reconcile import classify_stations
from tributary.plans.gather import (
    all_sources_latest,
    clean_climate_catalog,
    clean_hydro_catalog,
    clean_sensor_catalog,
)
from tributary.session import work_dir
from tributary.sources.store import SnapshotStore, run_key
from tributary.sources.tables import Tables, as_date


def hydro_station_rows(catalog: DataFrame, as_of) -> DataFrame:
    """Cleaned hydrometric catalog as (station_id, name, coordinates, status)."""
    return catalog.select(
        F.col("STATION_NUMBER").alias("station_id"),
        F.col("STATION_NAME").alias("location_name"),
        F.col("LONGITUDE").alias("longitude"), F.col("LATITUDE").alias("latitude"),
        F.col("STATION_STATUS").alias("monitoring_status"))


def sensor_station_rows(catalog: DataFrame, as_of) -> DataFrame:
    """Sensor sites with coordinates; status from the end date."""
    return catalog.select(
        "station_id", F.col("station_name").alias("location_name"),
        F.col("long").alias("longitude"), F.col("lat").alias("latitude"),
        status_from_end_date("end_date", as_of).alias("monitoring_status"))


def climate_station_rows(catalog: DataFrame, as_of) -> DataFrame:
    """Climate stations with an id; status from the daily or hourly last year."""
    return catalog.where(F.col("station_id").isNotNull()).select(
        "station_id", F.col("name").alias("location_name"),
        F.col("longitude_decimal").alias("longitude"),
        F.col("latitude_decimal").alias("latitude"),
        status_from_last_years(["dly_last_year", "hly_last_year"], as_of)
        .alias("monitoring_status"))


def catalog_rows(t: Tables, spec: FeedSpec, as_of) -> DataFrame:
    """One row per catalog station of the feed; a fixed copy where copies differ."""
    if spec is HYDRO:
        rows = hydro_station_rows(clean_hydro_catalog(t.hydro_stations), as_of)
    elif spec is SENSOR:
        rows = sensor_station_rows(clean_sensor_catalog(t.sensor_stations), as_of)
    else:
        rows = climate_station_rows(clean_climate_catalog(t.climate_stations), as_of)
    return one_copy_per_key(rows, ["station_id"])


def stored_stations_of_type(stations: DataFrame, monitoring_type: str) -> DataFrame:
    """The store's stations of one type, the lowest id per station id."""
    return lowest_id_per_key(stations.where(F.col("monitoring_type") == monitoring_type),
                             ["station_id"])


def new_station_snapshot(stations: DataFrame, changes: DataFrame, spec: FeedSpec) -> DataFrame:
    """Every stored station, updates applied, plus the creates with fresh ids."""
    updates = changes.where(F.col("action") == "update").select(
        F.col("id").alias("_uid"), F.col("monitoring_status").alias("_status"),
        F.col("longitude").alias("_lon"), F.col("latitude").alias("_lat"))
    joined = stations.join(updates, stations["id"] == updates["_uid"], "left")
    hit = F.col("_uid").isNotNull()
    kept = joined.select(*[
        (F.when(hit, F.col(src)).otherwise(stations[c]).alias(c) if src else stations[c])
        for c, src in ((c, {"monitoring_status": "_status", "longitude": "_lon",
                            "latitude": "_lat"}.get(c)) for c in STATION_COLUMNS)])
    creates = changes.where(F.col("action") == "create").select(
        "station_id", F.lit(spec.monitoring_type).alias("monitoring_type"),
        F.lit(spec.owner).cast("bigint").alias("owner"), "location_name", "longitude",
        "latitude", F.lit(spec.province).alias("prov_terr_state_lc"), "monitoring_status")
    created = append_sequential_ids(creates, ["station_id"], next_id(stations))
    return kept.unionByName(created.select(*STATION_COLUMNS))


@dataclass
class StationSync:
    changes: DataFrame
    snapshot_path: str


def sync_feed_stations(spark: SparkSession, t: Tables, spec: FeedSpec,
                       store: SnapshotStore, as_of) -> StationSync:
    """Classify a feed's catalog against the current station snapshot and commit the changes."""
    version, _ = store.current()
    key = run_key("stations", spec.name, as_of, version)
    folder = f"{store.root}/runs/{key}"
    stations = store.read()
    if store.committed_path(key) is None:
        changes = classify_stations(catalog_rows(t, spec, as_of),
                                    stored_stations_of_type(stations, spec.monitoring_type),
                                    spec)
        changes.write.mode("overwrite").parquet(f"{folder}/changes")
        changes = spark.read.parquet(f"{folder}/changes")
        if changes.where(F.col("action") != "unchanged").isEmpty():
            # Nothing to create or update: readers keep the current snapshot.
            path = store.current()[1]
        else:
            path = store.commit(new_station_snapshot(stations, changes, spec), key)
    else:
        changes = spark.read.parquet(f"{folder}/changes")
        path = store.committed_path(key)
    return StationSync(changes, path)


def _as_of(t: Tables, as_of):
    return as_date(as_of) if as_of is not None else all_sources_latest(t)


def run_station_sync(spark: SparkSession, data_dir: str, spec: FeedSpec, as_of=None,
                     store_dir: str | None = None) -> StationSync:
    t = Tables(spark, data_dir)
    root = store_dir or work_dir(spark, f"sync_{spec.name}_stations")
    store = SnapshotStore(spark, f"{root}/target_stations", t.path("target_stations"))
    return sync_feed_stations(spark, t, spec, store, _as_of(t, as_of))


def sync_hydro_stations(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Create, update or leave each hydrometric catalog station in the station table."""
    return run_station_sync(spark, data_dir, HYDRO, as_of).changes


def sync_sensor_stations(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Create, update or leave each sensor catalog site in the station table."""
    return run_station_sync(spark, data_dir, SENSOR, as_of).changes


def sync_climate_stations(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Create, update or leave each climate catalog station in the station table."""
    return run_station_sync(spark, data_dir, CLIMATE, as_of).changes


def apply_station_changes(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """The station snapshot after a hydrometric station sync."""
    return spark.read.parquet(run_station_sync(spark, data_dir, HYDRO, as_of).snapshot_path)


def default_as_of(t: Tables) -> dt.date:
    return all_sources_latest(t)
