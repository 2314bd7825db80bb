"""Audits of what the target store holds.

These jobs size the store's records per station, day and owner: how
complete it is against the sources, which stations dominate it, which have
several owners, and daily summaries of real-time stations that report many
times a day.  All are aggregations with map-side partial aggregation, so a
station holding a large share of the records costs one combined row per
task, not a hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions.expressions import month_start, nan_to_null, record_day
from tributary.plans.gather import hydro_history
from tributary.plans.prepare import prepared_hydro
from tributary.sources.tables import Tables


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).water_records


def subdaily_to_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per station, owner and day of the stored surface-water records."""
    rec = _records(spark, data_dir)
    flow = nan_to_null("water_flow_calibrated_mps")
    return rec.groupBy(F.col("station.station_id").alias("station_id"), "owner",
                       record_day("datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.avg(flow).alias("mean_flow"), F.min(flow).alias("min_flow"),
        F.max(flow).alias("max_flow"),
        F.avg("water_level_staff_gauge_calibrated").alias("mean_level"))


# Number of stations reported by the heavy-station audit.
HEAVY_STATIONS_K = 20


def heavy_station_records(spark: SparkSession, data_dir: str, k: int = HEAVY_STATIONS_K) -> DataFrame:
    """The k stations holding the most stored records, with exact counts.

    Counting is an aggregation with partial counts per task; the top k is
    taken with a per-partition top-k and one small merge, never a full sort.
    """
    counts = _records(spark, data_dir).groupBy(
        F.col("station.station_id").alias("station_id")).agg(F.count(F.lit(1)).alias("records"))
    return counts.orderBy(F.col("records").desc(), F.col("station_id")).limit(int(k))


def multi_owner_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and owner, for stations whose records come from two or more owners."""
    rec = _records(spark, data_dir)
    per_owner = rec.groupBy(F.col("station.station_id").alias("station_id"), "owner").agg(
        F.count(F.lit(1)).alias("records"),
        F.min(record_day("datetime")).alias("first_day"),
        F.max(record_day("datetime")).alias("last_day"))
    owners = F.count(F.lit(1)).over(Window.partitionBy("station_id"))
    return per_owner.withColumn("_owners", owners).where(F.col("_owners") >= 2).drop("_owners")


def store_completeness(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Per hydrometric station and month: source days, those the store holds, and the share."""
    t = Tables(spark, data_dir)
    window = hydro_history(t, start, end)
    source_days = prepared_hydro(t, window).select("STATION_NUMBER", "Date").distinct()
    stored_days = t.water_records.select(
        F.col("station.station_id").alias("STATION_NUMBER"),
        record_day("datetime").alias("Date")).distinct()
    held = source_days.join(stored_days.withColumn("_held", F.lit(True)),
                            ["STATION_NUMBER", "Date"], "left")
    out = held.groupBy("STATION_NUMBER", month_start("Date").alias("month")).agg(
        F.count(F.lit(1)).alias("source_days"),
        F.count_if(F.col("_held").isNotNull()).alias("stored_days"))
    return out.withColumn("share", F.col("stored_days") / F.col("source_days"))


# log2 of the sketch size of the distinct-station counts: about 0.8% relative error.
HLL_LG_K = 14


def approx_stations_reporting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct stations reporting per source table and day.

    Each (source, day) keeps a mergeable HyperLogLog sketch of its station
    ids, built with partial aggregation, so the estimate needs no shuffle of
    the ids themselves.  Small counts are kept exactly by the sketch.
    """
    t = Tables(spark, data_dir)
    out = None
    for source, df, station, day in (
        ("hydro_flow", t.hydro_flow, "STATION_NUMBER", "Date"),
        ("hydro_level", t.hydro_level, "STATION_NUMBER", "Date"),
        ("sensor_daily", t.sensor_daily, "station_number", "Date"),
        ("climate_daily", t.climate_daily, "ec_station_id", "datetime"),
    ):
        est = df.groupBy(F.col(day).alias("day")).agg(
            F.hll_sketch_estimate(F.hll_sketch_agg(F.col(station), HLL_LG_K)).alias("stations"))
        part = est.select(F.lit(source).alias("source"), "day",
                          F.col("stations").cast("bigint").alias("stations"))
        out = part if out is None else out.unionByName(part)
    return out
