"""Continuous versions of the feed jobs with Structured Streaming.

Source rows arrive as files; rows may arrive after rows of later dates and
copies of a key may arrive in different micro-batches.  The stateful jobs
keep one state entry per key in the state store (checkpointed with the
query) and emit changed keys in update mode to a ``KeyedChangelog``; the
current result is the latest version of every key, whatever the batch
boundaries or arrival order.  Restarting a query from its checkpoint
resumes it without losing or repeating rows.

With ``available_now`` the query processes everything present and stops,
which is how a scheduled run or a test drives it; without it the query runs
continuously and is returned to the caller.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.feeds import CLIMATE, SENSOR_EXCLUDED_PARAMETERS, SENSOR_PARAMETERS
from tributary.functions.expressions import nan_to_null, published_flag, station_id_text
from tributary.operators.reconcile import classify_observations
from tributary.plans.observations import stored_flat, stored_in_window
from tributary.plans.params import DateWindow
from tributary.plans.prepare import normalize_climate_daily
from tributary.session import work_dir
from tributary.sources.tables import Tables, as_date, table_path
from tributary.streaming.changelog import KeyedChangelog


@dataclass
class StreamRun:
    query: StreamingQuery
    changelog: KeyedChangelog | None
    sink_path: str | None = None


def read_stream(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder (or single file) as a stream of its files, in arrival order.

    The file source watches folders; a table stored as one file is streamed
    from its folder with a file-name filter.
    """
    batch = spark.read.parquet(path)
    reader = spark.readStream.schema(batch.schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    files = batch.inputFiles()
    clean = path.rstrip("/")
    if len(files) == 1 and files[0].rstrip("/").endswith(clean.split("/")[-1]) \
            and clean.endswith(".parquet"):
        folder, name = clean.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def _window(df: DataFrame, col: str, start, end) -> DataFrame:
    if start is not None:
        df = df.where(F.col(col) >= F.lit(as_date(start)))
    if end is not None:
        df = df.where(F.col(col) <= F.lit(as_date(end)))
    return df


def _start(stream: DataFrame, name: str, checkpoint: str, sink, mode: str,
           available_now: bool) -> StreamingQuery:
    writer = (stream.writeStream.queryName(name).outputMode(mode)
              .option("checkpointLocation", checkpoint).foreachBatch(sink))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# ---------------------------------------------------------------- hydro daily


HYDRO_DAILY_KEYS = ["STATION_NUMBER", "Date"]


def start_hydro_daily(spark: SparkSession, flow_path: str, level_path: str, root: str, *,
                      start=None, end=None, files_per_trigger: int | None = None,
                      available_now: bool = True) -> StreamRun:
    """Keep the joined flow-and-level table current as source files arrive.

    Each (station, day) keeps the flow and level rows seen so far as state;
    on every change its complete joined rows (k flow x m level rows, or one
    side alone) are re-emitted, so late rows and copies join correctly.
    """
    def side(path: str, name: str) -> DataFrame:
        s = _window(read_stream(spark, path, files_per_trigger), "Date", start, end)
        return s.select(*HYDRO_DAILY_KEYS, F.lit(name).alias("side"),
                        F.struct(nan_to_null("Value").alias("v"),
                                 F.col("pub_status").alias("s")).alias("r"))

    rows = side(flow_path, "flow").unionByName(side(level_path, "level"))
    state = rows.groupBy(*HYDRO_DAILY_KEYS).agg(
        F.collect_list(F.when(F.col("side") == "flow", F.col("r"))).alias("flows"),
        F.collect_list(F.when(F.col("side") == "level", F.col("r"))).alias("levels"))
    log = KeyedChangelog(root, HYDRO_DAILY_KEYS)

    def sink(batch: DataFrame, batch_id: int) -> None:
        log.write_batch(expand_hydro_daily(batch), batch_id)

    query = _start(state, "hydro_daily", f"{root}/checkpoint", sink, "update", available_now)
    return StreamRun(query, log)


def expand_hydro_daily(state: DataFrame) -> DataFrame:
    """Joined rows of each key from its lists of flow and level rows."""
    none = F.array(F.lit(None).cast("struct<v:double,s:string>"))
    flows = F.when(F.size("flows") > 0, F.col("flows")).otherwise(none)
    levels = F.when(F.size("levels") > 0, F.col("levels")).otherwise(none)
    pairs = state.select(*HYDRO_DAILY_KEYS, F.explode(flows).alias("f"),
                         levels.alias("_levels")).select(
        *HYDRO_DAILY_KEYS, "f", F.explode("_levels").alias("l"))
    return pairs.select(*HYDRO_DAILY_KEYS, F.col("f.v").alias("flow"), F.col("l.v").alias("level"),
                        published_flag(F.col("f.s"), F.col("l.s")).alias("pub_status"))


HYDRO_DAILY_SCHEMA = "STATION_NUMBER string, Date date, flow double, level double, pub_status boolean"


def stream_hydro_daily(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """The joined daily flow-and-level table, kept by a stream over the source files."""
    root = work_dir(spark, "stream_hydro_daily")
    run = start_hydro_daily(spark, table_path(data_dir, "hydro_flow"),
                            table_path(data_dir, "hydro_level"), root, start=start, end=end)
    return run.changelog.current(spark).select(*HYDRO_DAILY_KEYS, "flow", "level", "pub_status")


# ---------------------------------------------------------------- sensor pivot


SENSOR_KEYS = ["station_number", "station_name", "datetime"]


def start_sensor_pivot(spark: SparkSession, long_path: str, root: str, *, start=None, end=None,
                       files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamRun:
    """Keep the wide sensor table current: the largest value per parameter and key."""
    s = _window(read_stream(spark, long_path, files_per_trigger), "Date", start, end)
    s = s.where(F.col("Parameter").isNotNull()
                & ~F.col("Parameter").isin(*SENSOR_EXCLUDED_PARAMETERS))
    value = nan_to_null("Value")
    wide = s.groupBy("station_number", "station_name", F.col("Date").alias("datetime")).agg(*[
        F.max(F.when(F.col("Parameter") == p, value)).alias(p.lower().replace(" ", "_"))
        for p in SENSOR_PARAMETERS])
    log = KeyedChangelog(root, SENSOR_KEYS)
    query = _start(wide, "sensor_pivot", f"{root}/checkpoint", log.write_batch, "update",
                   available_now)
    return StreamRun(query, log)


def stream_sensor_pivot(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """The wide sensor table, kept by a stream over the long readings."""
    root = work_dir(spark, "stream_sensor_pivot")
    run = start_sensor_pivot(spark, table_path(data_dir, "sensor_daily"), root,
                             start=start, end=end)
    return run.changelog.current(spark).select(
        *SENSOR_KEYS, "water_level", "water_temperature", "sensor_depth", "pressure")


# ---------------------------------------------------------------- latest reading


def start_latest_reading(spark: SparkSession, level_path: str, root: str, *,
                         files_per_trigger: int | None = None,
                         available_now: bool = True) -> StreamRun:
    """Latest reported level per station by date (not arrival), with the rows seen."""
    s = read_stream(spark, level_path, files_per_trigger).where(nan_to_null("Value").isNotNull())
    latest = s.groupBy("STATION_NUMBER").agg(
        F.max(F.struct(F.col("Date").alias("d"), F.col("Value").alias("v"))).alias("m"),
        F.count(F.lit(1)).alias("rows"))
    out = latest.select("STATION_NUMBER", F.col("m.d").alias("last_date"),
                        F.col("m.v").alias("last_value"), "rows")
    log = KeyedChangelog(root, ["STATION_NUMBER"])
    query = _start(out, "latest_reading", f"{root}/checkpoint", log.write_batch, "update",
                   available_now)
    return StreamRun(query, log)


def stream_latest_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest level per hydrometric station, kept by a stream."""
    root = work_dir(spark, "stream_latest_reading")
    run = start_latest_reading(spark, table_path(data_dir, "hydro_level"), root)
    return run.changelog.current(spark)


# ---------------------------------------------------------------- watermark counts

# How long a day stays open for late rows before its count is final.
WATERMARK_DELAY = "7 days"


def start_daily_counts(spark: SparkSession, flow_path: str, root: str, *,
                       files_per_trigger: int | None = None,
                       available_now: bool = True) -> StreamRun:
    """Readings per day, emitted once the watermark (latest date - 7 days) closes the day.

    Rows for a day already closed are dropped by the watermark; state is
    kept only for open days.
    """
    s = read_stream(spark, flow_path, files_per_trigger).withColumn(
        "event_time", F.col("Date").cast("timestamp"))
    counts = (s.withWatermark("event_time", WATERMARK_DELAY)
              .groupBy(F.window("event_time", "1 day")).agg(F.count(F.lit(1)).alias("readings"))
              .select(F.to_date(F.col("window.start")).alias("day"), "readings"))
    sink_path = f"{root}/counts"
    query = (counts.writeStream.queryName("daily_counts").outputMode("append")
             .format("parquet").option("path", sink_path)
             .option("checkpointLocation", f"{root}/checkpoint"))
    query = query.trigger(availableNow=True) if available_now else query
    q = query.start()
    if available_now:
        q.awaitTermination()
    return StreamRun(q, None, sink_path)


def stream_daily_counts_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed days of the flow stream with their reading counts."""
    root = work_dir(spark, "stream_daily_counts_watermark")
    run = start_daily_counts(spark, table_path(data_dir, "hydro_flow"), root)
    try:
        return spark.read.parquet(run.sink_path)
    except Exception:
        return spark.createDataFrame([], "day date, readings bigint")


# ---------------------------------------------------------------- classification


CLIMATE_KEYS = [CLIMATE.station_col, CLIMATE.date_col]


def start_observation_classification(spark: SparkSession, daily_path: str, catalog: DataFrame,
                                     records: DataFrame, root: str, *, start=None, end=None,
                                     files_per_trigger: int | None = None,
                                     available_now: bool = True) -> StreamRun:
    """Classify climate readings against a fixed store snapshot as they arrive.

    Each (station, day) keeps one chosen copy in state (the smallest by the
    compared columns, as the batch sync chooses), so the final label does
    not depend on arrival order.  Changed keys are labelled against the
    stored records of their days in every micro-batch.
    """
    ids = catalog.select(station_id_text("station_id").alias(CLIMATE.station_col)).where(
        F.col(CLIMATE.station_col).isNotNull()).distinct()
    s = _window(read_stream(spark, daily_path, files_per_trigger), "datetime", start, end)
    s = normalize_climate_daily(s).join(ids, CLIMATE.station_col, "left_semi")
    order = CLIMATE.compared_feed + [CLIMATE.name_col]
    ranked = []
    for i, c in enumerate(order):
        ranked += [F.col(c).isNull().alias(f"_n{i}"), F.col(c).alias(f"_v{i}")]
    chosen = s.groupBy(*CLIMATE_KEYS).agg(F.min(F.struct(*ranked)).alias("_pick")).select(
        *CLIMATE_KEYS, *[F.col(f"_pick._v{i}").alias(c) for i, c in enumerate(order)])
    log = KeyedChangelog(root, CLIMATE_KEYS)

    def sink(batch: DataFrame, batch_id: int) -> None:
        # Only stored records of the batch's days are read: the day range is
        # pushed into the store's scan as a text range on its datetime column.
        bounds = batch.agg(F.min(CLIMATE.date_col).alias("lo"),
                           F.max(CLIMATE.date_col).alias("hi")).first()
        if bounds is None or bounds["lo"] is None:
            return
        window = DateWindow(bounds["lo"], bounds["hi"])
        stored = stored_flat(stored_in_window(records, window), CLIMATE)
        # The batch feeds both joins of the labelling, so it is written once
        # (replaced if the batch is replayed) and read back.
        path = f"{root}/batches/batch_id={int(batch_id)}"
        batch.write.mode("overwrite").parquet(path)
        labelled = classify_observations(spark.read.parquet(path), stored, CLIMATE)
        log.write_batch(labelled.select(*CLIMATE_KEYS, "action", "id"), batch_id)

    query = _start(chosen, "observation_classification", f"{root}/checkpoint", sink, "update",
                   available_now)
    return StreamRun(query, log)


def stream_observation_classification(spark: SparkSession, data_dir: str, start=None,
                                      end=None) -> DataFrame:
    """Climate station-days labelled insert/update/unchanged by a stream."""
    t = Tables(spark, data_dir)
    root = work_dir(spark, "stream_observation_classification")
    run = start_observation_classification(
        spark, table_path(data_dir, "climate_daily"), t.climate_stations, t.climate_records,
        root, start=start, end=end)
    return run.changelog.current(spark)
