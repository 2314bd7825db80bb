"""What the store took in over time: station changes, late deliveries and withdrawn values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.feeds import CLIMATE, HYDRO, SENSOR, FeedSpec
from tributary.functions.expressions import month_start, nan_to_null, record_day, round_places, rows_equal
from tributary.operators.reshape import hydro_daily
from tributary.plans.gather import sensor_daily_wide
from tributary.plans.params import TRAILING_DAYS
from tributary.sources.tables import Tables

STATION_STATE = ("monitoring_status", "longitude", "latitude")


def station_sync_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every creation and change of a station by the syncs, numbered, with the values before and after.

    A run changes a station if its status or rounded position differs from those in the last run
    that listed it.  Of several entries for a station in one run, the first read counts.
    """
    entries = Tables(spark, data_dir).sync_catalog_entries
    station = ["monitoring_type", "station_id"]
    listed = entries.groupBy(*station, "run_date").agg(
        F.min(F.struct("entry_id", *STATION_STATE)).alias("first")).select(
        *station, "run_date", "first.monitoring_status", round_places("first.longitude").alias("longitude"),
        round_places("first.latitude").alias("latitude"))
    # All windows share one partitioning and order, so the runs are shuffled and sorted once.
    runs = Window.partitionBy(*station).orderBy("run_date")
    old = {"monitoring_status": "old_status", "longitude": "old_longitude", "latitude": "old_latitude"}
    replayed = listed.withColumns(
        {name: F.lag(c).over(runs) for c, name in old.items()} | {"created": F.row_number().over(runs) == 1})
    same = rows_equal((F.col(c), F.col(name)) for c, name in old.items())
    changes = replayed.where(F.col("created") | ~same)
    return changes.select(
        *station, F.row_number().over(runs).cast("bigint").alias("change_no"), "run_date",
        F.when(F.col("created"), "create").otherwise("update").alias("action"), "old_status", "monitoring_status",
        "old_longitude", "longitude", "old_latitude", "latitude")


def store_delivery_delay(spark: SparkSession, data_dir: str, window_days: int = TRAILING_DAYS) -> DataFrame:
    """Per owner and month, how many days after their day records and their revisions reached the store.

    A record's earliest receipt delivers it, the others revise it.  ``late`` ones come more than
    ``window_days`` after the day, too late for a sync of that window.  Medians come from counts
    per delay, which are small however many records a month has.
    """
    t = Tables(spark, data_dir)
    records = t.water_records.select("id", "owner", record_day("datetime").alias("day"))
    received = t.record_receipts.where(F.col("received_at").isNotNull()).select(
        F.col("record_id").alias("id"), F.to_date("received_at").alias("received"))
    delay = F.date_diff("received", "day")
    each = records.join(received, "id", "left").groupBy("id", "owner", month_start("day").alias("month")).agg(
        F.min(delay).alias("delay"), F.count("received").alias("receipts"),
        F.count_if(delay > window_days).alias("late"))
    late = F.coalesce((F.col("delay") > window_days).cast("int"), F.lit(0))
    group = ["owner", "month"]
    per_delay = each.groupBy(*group, "delay").agg(
        F.count("*").alias("records"), F.sum(late).alias("late_records"),
        F.sum(F.greatest(F.col("receipts") - 1, F.lit(0))).alias("revisions"),
        F.sum(F.col("late") - late).alias("late_revisions"))
    delivered = F.when(F.col("delay").isNotNull(), F.col("records")).otherwise(0)
    until = F.sum(delivered).over(Window.partitionBy(*group).orderBy("delay"))
    total = F.sum(delivered).over(Window.partitionBy(*group))
    placed = per_delay.withColumns({"delivered": delivered, "half": until * 2 >= total})
    return placed.groupBy(*group).agg(
        F.sum("records").alias("records"), F.sum("delivered").alias("delivered"),
        F.min(F.when(F.col("half"), F.col("delay"))).alias("median_delay"),
        *(F.sum(c).alias(c) for c in ("late_records", "revisions", "late_revisions")))


def withdrawn_from_feed(records: DataFrame, source: DataFrame, spec: FeedSpec) -> DataFrame:
    """Stored measures of a feed's records for which ``source`` has no value on that day.

    ``source`` holds the feed's daily rows.  Records of other owners and those without a
    station are ignored, and so are values that merely differ.
    """
    measures = [c for c in spec.compared if c.kind == "double"]
    reported = source.groupBy(F.col(spec.station_col).alias("station_id"), F.col(spec.date_col).alias("day")).agg(
        *(F.count(nan_to_null(c.feed)).alias(f"_{c.feed}") for c in measures))
    stored = records.where((F.col("owner") == spec.owner) & F.col("station.station_id").isNotNull()).select(
        "owner", "id", F.col("station.station_id").alias("station_id"), record_day("datetime").alias("day"),
        *(nan_to_null(c.target).alias(c.target) for c in measures))
    left = F.array(*(F.struct(
        F.lit(c.target).alias("measure"),
        F.when(F.coalesce(F.col(f"_{c.feed}"), F.lit(0)) == 0, F.col(c.target)).alias("value")) for c in measures))
    return stored.join(reported, ["station_id", "day"], "left").select(
        "owner", "id", "station_id", "day", F.inline(left)).where(F.col("value").isNotNull()).select(
        "owner", "id", "measure", "station_id", "day", "value")


def withdrawn_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored values of all feeds that their sources no longer report, over all dates.

    Syncs never remove anything, so a reading that a source took back stays in the store.
    """
    t = Tables(spark, data_dir)
    return reduce(DataFrame.unionByName, [
        withdrawn_from_feed(t.water_records, hydro_daily(t.hydro_flow, t.hydro_level), HYDRO),
        withdrawn_from_feed(t.water_records, sensor_daily_wide(t.sensor_daily), SENSOR),
        withdrawn_from_feed(t.climate_records, t.climate_daily, CLIMATE)])
