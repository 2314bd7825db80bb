"""Publishing the store's observations for outside users."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.feeds import CLIMATE_MEASURES
from tributary.functions.expressions import blank_to_null, nan_to_null, record_day
from tributary.operators.dedupe import lowest_id_per_key
from tributary.plans.observations import WATER_MEASURES
from tributary.session import work_dir
from tributary.sources.store import SnapshotStore, run_key
from tributary.sources.tables import Tables

#: Each monitoring type's measures in the store, with the column of their flag, if any.
MEASURES = {"SURFACE_WATER": [(m, None) for m in WATER_MEASURES],
            "CLIMATE": [(target, flag) for _, target, flag in CLIMATE_MEASURES]}


def published_measures(records: DataFrame, stations: DataFrame, monitoring_type: str) -> DataFrame:
    """Published records as one row per measure, with the name and position of their station.

    Of several records of a station and day the lowest id counts, and of several stored
    stations of an id and type likewise.
    """
    measures = MEASURES[monitoring_type]
    flags = [flag for _, flag in measures if flag]
    day = records.where("published and station.station_id is not null").select(
        F.col("station.station_id").alias("station_id"), record_day("datetime").alias("day"), "id",
        *(m for m, _ in measures), *flags)
    first = lowest_id_per_key(day, ["station_id", "day"])
    known = lowest_id_per_key(stations.where(F.col("monitoring_type") == monitoring_type).select(
        "station_id", "id", "location_name", nan_to_null("longitude").alias("longitude"),
        nan_to_null("latitude").alias("latitude")), ["station_id"]).drop("id")
    rows = F.array(*(F.struct(
        F.lit(m).alias("variable"), nan_to_null(m).alias("value"),
        (blank_to_null(flag) if flag else F.lit(None).cast("string")).alias("flag")) for m, flag in measures))
    return first.join(known, "station_id", "left").select(
        F.lit(monitoring_type).alias("monitoring_type"), "station_id", "day", F.inline(rows), "location_name",
        "longitude", "latitude").where(F.col("value").isNotNull()).select(
        "monitoring_type", "station_id", "day", "variable", "value", "flag", "location_name", "longitude", "latitude")


def open_data_release(spark: SparkSession, data_dir: str, release_dir: str | None = None) -> DataFrame:
    """Release all published observations as one long table and return it.

    Each release is a version of the table in ``release_dir``.  Readers of that folder (see
    ``read_release``) see the one before until the new one is completely written.
    """
    t = Tables(spark, data_dir)
    rows = reduce(DataFrame.unionByName, [
        published_measures(t.water_records, t.target_stations, "SURFACE_WATER"),
        published_measures(t.climate_records, t.target_stations, "CLIMATE")])
    releases = SnapshotStore(spark, release_dir or work_dir(spark, "open_data_release"), "")
    releases.commit(rows, run_key("release", releases.current()[0]))
    return releases.read()


def read_release(spark: SparkSession, release_dir: str) -> DataFrame:
    """The latest complete release in ``release_dir``."""
    return SnapshotStore(spark, release_dir, "").read()
