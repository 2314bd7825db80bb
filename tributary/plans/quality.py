"""Data-quality checks on the source feeds and the store.

These jobs find what makes a sync go wrong before it runs: readings of
unknown stations, conflicting copies of a station-day, duplicate stored
stations, catalog entries the store lacks, late-arriving rows and values
whose rounding is a tie.  Validation jobs also split rows into a quarantine
table and the clean rows that pass on.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.feeds import CLIMATE_DAILY_COLUMNS
from tributary.functions.expressions import nan_to_null, station_id_text
from tributary.operators.spread import spread_by
from tributary.plans.gather import climate_history, hydro_history, sensor_history
from tributary.plans.params import DateWindow, latest_date
from tributary.plans.prepare import prepared_climate, prepared_hydro, prepared_sensor
from tributary.session import work_dir
from tributary.sources.tables import Tables, as_date


def _valid_value() -> F.Column:
    return nan_to_null("Value").isNotNull()


def stations_to_process(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """The stations each feed has incoming rows for in the window, with their row counts."""
    t = Tables(spark, data_dir)
    parts = [
        ("hydro", prepared_hydro(t, hydro_history(t, start, end)), "STATION_NUMBER"),
        ("sensor", prepared_sensor(t, sensor_history(t, start, end)), "station_number"),
        ("climate", prepared_climate(t, climate_history(t, start, end)), "ec_station_id"),
    ]
    out = None
    for feed, df, col in parts:
        counted = df.groupBy(F.col(col).alias("station_id")).agg(
            F.count(F.lit(1)).alias("rows")).select(F.lit(feed).alias("feed"), "station_id", "rows")
        out = counted if out is None else out.unionByName(counted)
    return out


def _source_rows(t: Tables) -> list[tuple[str, DataFrame, DataFrame]]:
    """(source name, rows as (station_id, day), catalog ids) for the four readings tables."""
    hydro_ids = t.hydro_stations.select(F.col("STATION_NUMBER").alias("station_id"))
    return [
        ("hydro_flow", t.hydro_flow.select(F.col("STATION_NUMBER").alias("station_id"),
                                           F.col("Date").alias("day")), hydro_ids),
        ("hydro_level", t.hydro_level.select(F.col("STATION_NUMBER").alias("station_id"),
                                             F.col("Date").alias("day")), hydro_ids),
        ("sensor_daily", t.sensor_daily.select(F.col("station_number").alias("station_id"),
                                               F.col("Date").alias("day")),
         t.sensor_stations.select("station_id")),
        ("climate_daily", t.climate_daily.select(F.col("ec_station_id").alias("station_id"),
                                                 F.col("datetime").alias("day")),
         t.climate_stations.select(station_id_text("station_id").alias("station_id"))),
    ]


def orphan_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings whose station is missing from the raw catalog, counted per source and station."""
    out = None
    for source, rows, ids in _source_rows(Tables(spark, data_dir)):
        orphans = rows.join(ids.where(F.col("station_id").isNotNull()), "station_id", "left_anti")
        counted = orphans.groupBy("station_id").agg(
            F.count(F.lit(1)).alias("rows"), F.min("day").alias("first_date"),
            F.max("day").alias("last_date")).select(
            F.lit(source).alias("source"), "station_id", "rows", "first_date", "last_date")
        out = counted if out is None else out.unionByName(counted)
    return out


def _pair_key() -> F.Column:
    """(Value, pub_status) as one comparable value; null and NaN each one value."""
    return F.struct(F.col("Value").isNull().alias("vn"), F.col("Value").alias("v"),
                    F.col("pub_status").isNull().alias("sn"), F.col("pub_status").alias("s"))


def conflicting_source_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-days held more than once with different (Value, pub_status) pairs."""
    t = Tables(spark, data_dir)
    out = None
    for source, df in (("flow", t.hydro_flow), ("level", t.hydro_level)):
        grouped = spread_by(df, "STATION_NUMBER", "Date").groupBy("STATION_NUMBER", "Date").agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct(_pair_key()).alias("variants"),
            F.min(nan_to_null("Value")).alias("min_value"),
            F.max(nan_to_null("Value")).alias("max_value"))
        rows = grouped.where(F.col("variants") > 1).select(
            F.lit(source).alias("source"), "STATION_NUMBER", "Date", "copies", "variants",
            "min_value", "max_value")
        out = rows if out is None else out.unionByName(rows)
    return out


def stored_station_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations stored more than once under one id and monitoring type."""
    stations = Tables(spark, data_dir).target_stations
    grouped = stations.groupBy("station_id", "monitoring_type").agg(
        F.count(F.lit(1)).alias("copies"), F.min("id").alias("kept_id"),
        F.count_distinct("owner").alias("owners"))
    return grouped.where(F.col("copies") >= 2)


# Monitoring types the feeds sync.
SYNCED_TYPES = ("SURFACE_WATER", "CLIMATE")


def catalog_store_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog stations the store lacks, and stored feed stations no catalog knows."""
    t = Tables(spark, data_dir)
    catalog = (
        t.hydro_stations.select(F.col("STATION_NUMBER").alias("station_id"),
                                F.lit("SURFACE_WATER").alias("monitoring_type"))
        .unionByName(t.sensor_stations.select(
            "station_id", F.lit("SURFACE_WATER").alias("monitoring_type")))
        .unionByName(t.climate_stations.select(
            station_id_text("station_id").alias("station_id"),
            F.lit("CLIMATE").alias("monitoring_type")))
        .where(F.col("station_id").isNotNull()).distinct())
    stored = t.target_stations.where(F.col("monitoring_type").isin(*SYNCED_TYPES)).select(
        "station_id", "monitoring_type").distinct()
    keys = ["station_id", "monitoring_type"]
    catalog_only = catalog.join(stored, keys, "left_anti").withColumn(
        "side", F.lit("catalog_only"))
    store_only = stored.join(catalog, keys, "left_anti").withColumn("side", F.lit("store_only"))
    return catalog_only.unionByName(store_only)


# Days before as_of, and as_of itself, that the backlog looks at.
BACKLOG_DAYS = 60


def provisional_backlog(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Per station, recent days not yet published, and the oldest of them."""
    import datetime as dt

    t = Tables(spark, data_dir)
    end = as_date(as_of) if as_of is not None else latest_date(
        [(t.hydro_flow, "Date"), (t.hydro_level, "Date")])
    window = DateWindow(end - dt.timedelta(days=BACKLOG_DAYS - 1), end)
    days = prepared_hydro(t, window).groupBy("STATION_NUMBER", "Date").agg(
        F.bool_or(F.col("pub_status")).alias("published"))
    unpublished = ~F.col("published")
    return days.groupBy("STATION_NUMBER").agg(
        F.count(F.lit(1)).alias("days"),
        F.count_if(unpublished).alias("unpublished_days"),
        F.min(F.when(unpublished, F.col("Date"))).alias("oldest_unpublished"))


# Catalog flag of the sensor that reports each parameter; depth is always fitted.
SENSOR_FLAGS = (
    ("water_temperature", "Water Temperature"),
    ("staff_gauge", "Water Level"),
    ("barometric_pressure", "Pressure"),
    (None, "Sensor Depth"),
)


def sensor_parameter_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site and parameter: whether the sensor is fitted and on how many days it reported."""
    t = Tables(spark, data_dir)
    flags = t.sensor_stations.groupBy("station_id").agg(*[
        (F.bool_or(F.coalesce(F.col(flag), F.lit(False))) if flag else F.lit(True)).alias(f"f{i}")
        for i, (flag, _) in enumerate(SENSOR_FLAGS)])
    fitted = flags.select("station_id", F.explode(F.array(*[
        F.struct(F.lit(label).alias("parameter"), F.col(f"f{i}").alias("fitted"))
        for i, (_, label) in enumerate(SENSOR_FLAGS)])).alias("p")).select(
        "station_id", "p.parameter", "p.fitted")
    labels = [label for _, label in SENSOR_FLAGS]
    reported = t.sensor_daily.where(F.col("Parameter").isin(*labels) & _valid_value()).groupBy(
        F.col("station_number").alias("station_id"), F.col("Parameter").alias("parameter")).agg(
        F.count_distinct("Date").alias("days"))
    joined = fitted.join(reported, ["station_id", "parameter"], "left")
    days = F.coalesce(F.col("days"), F.lit(0)).cast("bigint")
    return joined.select("station_id", "parameter", "fitted", days.alias("days"),
                         ((F.col("fitted") & (days == 0)) | (~F.col("fitted") & (days > 0)))
                         .alias("mismatch"))


@dataclass
class Validation:
    """``clean`` holds the passing rows of each source, with all its columns as they were."""

    failures: DataFrame
    clean: dict[str, DataFrame]
    counts: DataFrame


def _reasons(checks: list[tuple[str, F.Column]]) -> F.Column:
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                    lambda x: x.isNotNull())


def check_hydro_rows(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Raw flow or level rows with the list of reasons each fails (empty when clean)."""
    known = catalog.select(F.col("STATION_NUMBER").alias("_known")).where(
        F.col("_known").isNotNull()).distinct()
    w = Window.partitionBy("STATION_NUMBER", "Date")
    tagged = rows.join(known, rows["STATION_NUMBER"] == known["_known"], "left").withColumn(
        "_conflict", F.min(_pair_key()).over(w) != F.max(_pair_key()).over(w))
    return tagged.withColumn("reasons", _reasons([
        ("unknown_station", F.col("_known").isNull()),
        ("missing_value", nan_to_null("Value").isNull()),
        ("conflicting_copy", F.col("_conflict")),
    ])).drop("_known", "_conflict")


def _split(checked: dict[str, DataFrame], out_dir: str, cols: list[str]) -> Validation:
    """Part each source's checked rows; ``cols`` (and the source) are kept of those that fail."""
    failures, clean = [], {}
    for source, rows in checked.items():
        spark = rows.sparkSession
        rows.write.mode("overwrite").parquet(f"{out_dir}/checked/{source}")
        rows = spark.read.parquet(f"{out_dir}/checked/{source}")
        failures.append(rows.where(F.size("reasons") > 0).select(
            F.lit(source).alias("source"), *[F.col(f"`{c}`") for c in cols], F.explode("reasons").alias("reason")))
        rows.where(F.size("reasons") == 0).drop("reasons").write.mode("overwrite").parquet(f"{out_dir}/clean/{source}")
        clean[source] = spark.read.parquet(f"{out_dir}/clean/{source}")
    reduce(DataFrame.unionByName, failures).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    quarantine = spark.read.parquet(f"{out_dir}/quarantine")
    quarantine.groupBy("reason").count().write.mode("overwrite").parquet(f"{out_dir}/counts")
    return Validation(quarantine, clean, spark.read.parquet(f"{out_dir}/counts"))


def validate_hydro_rows(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> Validation:
    """Check raw flow and level rows; quarantine failures, pass clean rows on unchanged."""
    t = Tables(spark, data_dir)
    checked = {source: check_hydro_rows(rows, t.hydro_stations)
               for source, rows in (("flow", t.hydro_flow), ("level", t.hydro_level))}
    return _split(checked, out_dir or work_dir(spark, "validate_hydro_source"),
                  ["STATION_NUMBER", "Date", "Value", "pub_status"])


def validate_hydro_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per failing raw flow or level row and reason."""
    return validate_hydro_rows(spark, data_dir).failures


# Gust directions are recorded in tens of degrees, 1 to 36.
GUST_DIRECTION_RANGE = (1, 36)
NON_NEGATIVE_CLIMATE = ("total_rain", "total_snow", "total_precip", "snow_on_grnd",
                        "spd_of_max_gust")


def check_climate_rows(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    known = catalog.select(station_id_text("station_id").alias("_known")).where(
        F.col("_known").isNotNull()).distinct()
    tagged = rows.join(known, rows["ec_station_id"] == known["_known"], "left")
    mx, mn = nan_to_null("max_temp"), nan_to_null("min_temp")
    negative = F.lit(False)
    for c in NON_NEGATIVE_CLIMATE:
        negative = negative | F.coalesce(nan_to_null(c) < 0, F.lit(False))
    gust = nan_to_null("dir_of_max_gust")
    lo, hi = GUST_DIRECTION_RANGE
    return tagged.withColumn("reasons", _reasons([
        ("unknown_station", F.col("_known").isNull()),
        ("min_above_max", F.coalesce(mn > mx, F.lit(False))),
        ("negative_amount", negative),
        ("direction_range", F.coalesce((gust < lo) | (gust > hi), F.lit(False))),
    ])).drop("_known")


def validate_climate_rows(spark: SparkSession, data_dir: str,
                          out_dir: str | None = None) -> Validation:
    t = Tables(spark, data_dir)
    return _split({"climate": check_climate_rows(t.climate_daily, t.climate_stations)},
                  out_dir or work_dir(spark, "validate_climate_daily"), list(CLIMATE_DAILY_COLUMNS))


def validate_climate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per failing climate daily row and reason."""
    return validate_climate_rows(spark, data_dir).failures.select("ec_station_id", "datetime",
                                                                   "reason")


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source rows that arrived after a row of a later date of the same station.

    Arrival order is file order: the file and the row's position in it.
    For each station, a running maximum of the dates seen so far tells how
    many days behind each late row is.  Windows are per station, whose
    readings are at most a few rows per day.
    """
    t = Tables(spark, data_dir)
    out = None
    for source, df, station, day in (
        ("hydro_flow", t.hydro_flow, "STATION_NUMBER", "Date"),
        ("hydro_level", t.hydro_level, "STATION_NUMBER", "Date"),
        ("sensor_daily", t.sensor_daily, "station_number", "Date"),
        ("climate_daily", t.climate_daily, "ec_station_id", "datetime"),
    ):
        rows = df.select(F.col(station).alias("station_id"), F.col(day).alias("day"),
                         F.col("_metadata.file_path").alias("_file"),
                         F.col("_metadata.row_index").alias("_pos"))
        w = (Window.partitionBy("station_id").orderBy("_file", "_pos")
             .rowsBetween(Window.unboundedPreceding, -1))
        seen = spread_by(rows, "station_id").withColumn("latest_before", F.max("day").over(w))
        late = seen.where(F.col("day") < F.col("latest_before")).select(
            F.lit(source).alias("source"), "station_id", "day", "latest_before",
            F.datediff("latest_before", "day").alias("days_late"))
        out = late if out is None else out.unionByName(late)
    return out


def rounding_tie_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values whose scaling by 10^5 lands exactly halfway between two integers."""
    t = Tables(spark, data_dir)
    out = None
    for source, df in (("flow", t.hydro_flow), ("level", t.hydro_level)):
        scaled = F.col("Value") * F.lit(100000.0)
        ties = df.where(nan_to_null("Value").isNotNull()
                        & (scaled - F.floor(scaled) == F.lit(0.5))).select(
            F.lit(source).alias("source"), "STATION_NUMBER", "Date", "Value",
            (F.rint(scaled) / F.lit(100000.0)).alias("rounded"))
        out = ties if out is None else out.unionByName(ties)
    return out


def _catalog_attributes(t: Tables) -> list[tuple[str, DataFrame, list[str]]]:
    """(feed, catalog as station_id plus synced attributes, attribute names) per feed."""
    return [
        ("hydro", t.hydro_stations.select(
            F.col("STATION_NUMBER").alias("station_id"), F.col("STATION_NAME").alias("name"),
            nan_to_null("LATITUDE").alias("lat"), nan_to_null("LONGITUDE").alias("lon"),
            F.col("HYD_STATUS").alias("status")), ["name", "lat", "lon", "status"]),
        ("sensor", t.sensor_stations.select(
            "station_id", F.col("station_name").alias("name"), nan_to_null("lat").alias("lat"),
            nan_to_null("long").alias("lon"), F.col("end_date").cast("string").alias("status")),
         ["name", "lat", "lon", "status"]),
        ("climate", t.climate_stations.select(
            station_id_text("station_id").alias("station_id"), "name",
            nan_to_null("latitude_decimal").alias("lat"),
            nan_to_null("longitude_decimal").alias("lon"),
            F.concat_ws("/", nan_to_null("dly_last_year").cast("string"),
                        nan_to_null("hly_last_year").cast("string")).alias("status")),
         ["name", "lat", "lon", "status"]),
    ]


def catalog_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog stations listed more than once with differing synced attributes.

    The syncs keep one copy of such a station; this report shows which
    stations are affected and what differs (names, coordinates, status input).
    """
    out = None
    for feed, rows, _ in _catalog_attributes(Tables(spark, data_dir)):
        def variants(*cols):
            return F.count_distinct(F.struct(*[F.col(c) for c in cols]))

        grouped = rows.where(F.col("station_id").isNotNull()).groupBy("station_id").agg(
            F.count(F.lit(1)).alias("copies"),
            variants("name", "lat", "lon", "status").alias("variants"),
            variants("name").alias("names"), variants("lat", "lon").alias("locations"),
            variants("status").alias("statuses"))
        part = grouped.where(F.col("variants") > 1).select(
            F.lit(feed).alias("feed"), "station_id", "copies", "variants", "names", "locations",
            "statuses")
        out = part if out is None else out.unionByName(part)
    return out


# Days without any reading after which an active station counts as silent.
SILENT_DAYS = 60


def silent_active_stations(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Stations the store marks ACTIVE whose feeds sent no reading in the last 60 days.

    A station of type SURFACE_WATER is heard through the hydrometric and the
    sensor sources, a CLIMATE station through the climate source.  The check
    runs as of the latest reading unless a date is given.
    """
    import datetime as dt

    t = Tables(spark, data_dir)
    end = as_date(as_of) if as_of is not None else latest_date(
        [(t.hydro_flow, "Date"), (t.hydro_level, "Date"), (t.sensor_daily, "Date"),
         (t.climate_daily, "datetime")])
    heard = (
        t.hydro_flow.select(F.col("STATION_NUMBER").alias("station_id"), F.col("Date").alias("d"),
                            F.lit("SURFACE_WATER").alias("monitoring_type"))
        .unionByName(t.hydro_level.select(F.col("STATION_NUMBER").alias("station_id"),
                                          F.col("Date").alias("d"),
                                          F.lit("SURFACE_WATER").alias("monitoring_type")))
        .unionByName(t.sensor_daily.select(F.col("station_number").alias("station_id"),
                                           F.col("Date").alias("d"),
                                           F.lit("SURFACE_WATER").alias("monitoring_type")))
        .unionByName(t.climate_daily.select(F.col("ec_station_id").alias("station_id"),
                                            F.col("datetime").alias("d"),
                                            F.lit("CLIMATE").alias("monitoring_type")))
        .where(F.col("d") <= F.lit(end))
        .groupBy("station_id", "monitoring_type").agg(F.max("d").alias("last_reading")))
    active = t.target_stations.where(
        (F.col("monitoring_status") == "ACTIVE") & F.col("monitoring_type").isin(*SYNCED_TYPES)
    ).select("station_id", "monitoring_type").distinct()
    joined = active.join(heard, ["station_id", "monitoring_type"], "left")
    cutoff = F.lit(end - dt.timedelta(days=SILENT_DAYS - 1))
    return joined.where(F.col("last_reading").isNull() | (F.col("last_reading") < cutoff)).select(
        "station_id", "monitoring_type", "last_reading",
        F.datediff(F.lit(end), F.col("last_reading")).alias("days_silent"))
