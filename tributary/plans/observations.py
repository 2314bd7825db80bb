"""Post phase: sync daily observations of a feed with the store.

For one window, all stations at once:

1. incoming rows: the prepared feed limited to the window, one row per
   (station, day) (where copies differ a fixed copy is kept);
2. stored rows: the store's records whose day lies in the window widened by
   one day on each side, flattened to the feed's shape;
3. one join on (station, day) labels every incoming row insert, update or
   unchanged; the labelled frame is written once to shared storage and
   feeds everything below;
4. patches: for every update, the lowest-id stored record of that day with
   its compared fields replaced;
5. a new records snapshot with the patches in place, switched to only after
   it is completely written;
6. inserts staged as one CSV per station and run date;
7. a per-station count of each action.

Every write is keyed by the run's parameters, so a rerun after a failure
finishes the run and a rerun after success changes nothing twice.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.feeds import CLIMATE, HYDRO, SENSOR, CLIMATE_MEASURES, FeedSpec
from tributary.functions.expressions import record_day
from tributary.operators import reconcile
from tributary.operators.dedupe import lowest_id_per_key, one_copy_per_key
from tributary.operators.reshape import stored_observations
from tributary.plans.gather import climate_history, hydro_history, sensor_history
from tributary.plans.params import DateWindow
from tributary.plans.prepare import (
    HYDRO_DAILY_SCHEMA,
    prepared_climate,
    prepared_hydro,
    prepared_sensor,
)
from tributary.session import work_dir
from tributary.sources.files import read_staged, stage_per_station
from tributary.sources.store import Ledger, SnapshotStore, in_months, months_between, run_key
from tributary.sources.tables import Tables, as_date, scan_day_text_range

WATER_MEASURES = (
    "water_flow_calibrated_mps", "water_level_staff_gauge_calibrated",
    "water_level_compensated_m", "barometric_pressure_m", "temperature_c",
)
CLIMATE_TARGETS = tuple(t for _, t, _ in CLIMATE_MEASURES)


def measure_columns(spec: FeedSpec) -> tuple[str, ...]:
    return CLIMATE_TARGETS if spec.records_table == "climate_records" else WATER_MEASURES


def stored_in_window(records: DataFrame, window: DateWindow) -> DataFrame:
    """Records whose day lies in the padded window; the text range reaches the scan."""
    return scan_day_text_range(records, "datetime", window.padded_start, window.padded_end)


def in_padded_window(window: DateWindow):
    day = record_day("datetime")
    return day.between(F.lit(window.padded_start), F.lit(window.padded_end))


def stored_flat(records_in_window: DataFrame, spec: FeedSpec) -> DataFrame:
    return stored_observations(records_in_window, measure_columns(spec))


def incoming_one_per_key(incoming: DataFrame, spec: FeedSpec) -> DataFrame:
    """One incoming row per (station, day); a fixed copy where copies differ.

    ``_first_name`` is the first station name of the day's copies in code-point order, null
    if they have none or the feed has no names.
    """
    keys = [spec.station_col, spec.date_col]
    names = [spec.name_col] if spec.name_col else []
    first = F.min(spec.name_col) if names else F.lit(None).cast("string")
    return one_copy_per_key(incoming.select(*keys, *spec.compared_feed, *names), keys,
                            order=spec.compared_feed + names, _first_name=first)


def classify(incoming: DataFrame, records: DataFrame, spec: FeedSpec,
             window: DateWindow) -> DataFrame:
    """The labelled incoming rows of the window (lazy); ``incoming`` has one row per key."""
    stored = stored_flat(stored_in_window(records, window), spec)
    return reconcile.classify_observations(incoming, stored, spec)


def label_once(incoming: DataFrame, records: DataFrame, spec: FeedSpec, window: DateWindow,
               folder: str) -> tuple[DataFrame, DataFrame]:
    """The labelled rows of the window and its inserts with station names, from one reading of the feed.

    The one-per-key incoming rows and the labels are written to ``folder``; all later steps
    read them there.
    """
    spark = incoming.sparkSession
    incoming_one_per_key(incoming, spec).write.mode("overwrite").parquet(f"{folder}/incoming")
    one = spark.read.parquet(f"{folder}/incoming")
    classify(one, records, spec, window).write.mode("overwrite").parquet(f"{folder}/classified")
    classified = spark.read.parquet(f"{folder}/classified")
    inserts = classified.where(F.col("action") == "insert")
    if spec.name_col:
        keys = [spec.station_col, spec.date_col]
        names = one.select(*keys, F.col("_first_name").alias(spec.name_col))
        inserts = inserts.join(names, keys, "left")
    return classified, inserts


def write_patches(patches: DataFrame, folder: str) -> DataFrame:
    """The patches, written to ``folder`` once: a new version reads their ids and their rows."""
    patches.write.mode("overwrite").parquet(f"{folder}/patches")
    return patches.sparkSession.read.parquet(f"{folder}/patches")


def staged_columns(spec: FeedSpec) -> list[str]:
    """The columns of a feed's staged files: its own and the constant fields of the upload."""
    names = [spec.name_col] if spec.name_col else []
    published = ["published"] if spec.published_constant is not None else []
    return [spec.station_col, spec.date_col, *names, *spec.compared_feed, "owner", "comments", *published]


def staged_rows(inserts: DataFrame, spec: FeedSpec) -> DataFrame:
    """Insert rows as staged."""
    return inserts.withColumns({
        "owner": F.lit(spec.owner).cast("bigint"), "comments": F.lit(""),
        "published": F.lit(spec.published_constant)}).select(*staged_columns(spec))


@dataclass
class SyncResult:
    classified: DataFrame
    snapshot_path: str
    stage_root: str
    summary: DataFrame
    patches: DataFrame
    run_date: str
    snapshot: DataFrame


def sync_feed_observations(spark: SparkSession, spec: FeedSpec, incoming: DataFrame,
                           store: SnapshotStore, window: DateWindow, run_date,
                           stage_root: str) -> SyncResult:
    """Classify, patch, snapshot and stage one feed's observations for one window."""
    version, _ = store.current()
    key = run_key("observations", spec.name, window.start, window.end, run_date, version)
    records = store.read()
    run_path = f"{store.root}/runs/{key}"
    classified, inserts = label_once(incoming, records, spec, window, run_path)
    reconcile.summarize_actions(classified, spec.station_col).write.mode(
        "overwrite").parquet(f"{run_path}/summary")
    summary = spark.read.parquet(f"{run_path}/summary")

    stage_per_station(staged_rows(inserts, spec), stage_root, spec.station_col,
                      str(as_date(run_date)))
    updates = classified.where(F.col("action") == "update")
    patches = reconcile.patch_records(updates, stored_in_window(records, window), spec)
    path = store.current()[1]
    # The commit comes last: a run that stops before it changed nothing and is done
    # again in full.  Only the months of the padded window can hold patched records,
    # so only they are rewritten; without updates there is nothing to commit.
    if not updates.isEmpty():
        patches = write_patches(patches, run_path)
        months = months_between(window.padded_start, window.padded_end)
        month_rows = reconcile.replace_records(records.where(in_months(months)), patches)
        path = store.commit_months(month_rows, months, key)
    return SyncResult(classified, path, stage_root, summary, patches, str(as_date(run_date)),
                      store.read())


# ---------------------------------------------------------------- per-feed setup


def _feed_inputs(spark: SparkSession, data_dir: str, spec: FeedSpec, start, end):
    t = Tables(spark, data_dir)
    if spec is HYDRO:
        window = hydro_history(t, start, end)
        incoming = prepared_hydro(t, window)
    elif spec is SENSOR:
        window = sensor_history(t, start, end)
        incoming = prepared_sensor(t, window)
    else:
        window = climate_history(t, start, end)
        incoming = prepared_climate(t, window)
    return t, window, incoming


def run_feed_sync(spark: SparkSession, data_dir: str, spec: FeedSpec, start=None, end=None,
                  run_date=None, store_dir: str | None = None,
                  stage_dir: str | None = None) -> SyncResult:
    """Sync one feed for a window (whole source history by default).

    ``store_dir`` holds the records store's snapshots; it starts from the
    records table in ``data_dir``.  ``run_date`` names the staged files and
    defaults to the window's end.
    """
    t, window, incoming = _feed_inputs(spark, data_dir, spec, start, end)
    root = store_dir or work_dir(spark, f"sync_{spec.name}_observations")
    store = SnapshotStore(spark, f"{root}/{spec.records_table}", t.path(spec.records_table))
    stage = stage_dir or f"{root}/staged/{spec.name}"
    return sync_feed_observations(spark, spec, incoming, store, window,
                                  run_date or window.end, stage)


def _output(result: SyncResult, spec: FeedSpec) -> DataFrame:
    return result.classified.select(spec.station_col, spec.date_col, *spec.compared_feed,
                                    "action", "id")


def sync_hydro_observations(spark: SparkSession, data_dir: str, start=None, end=None,
                            run_date=None, store_dir: str | None = None) -> DataFrame:
    """Label hydrometric station-days insert/update/unchanged; patch and stage."""
    return _output(run_feed_sync(spark, data_dir, HYDRO, start, end, run_date, store_dir), HYDRO)


def sync_sensor_observations(spark: SparkSession, data_dir: str, start=None, end=None,
                             run_date=None, store_dir: str | None = None) -> DataFrame:
    """Label sensor station-days insert/update/unchanged; patch and stage."""
    return _output(run_feed_sync(spark, data_dir, SENSOR, start, end, run_date, store_dir), SENSOR)


def sync_climate_observations(spark: SparkSession, data_dir: str, start=None, end=None,
                              run_date=None, store_dir: str | None = None) -> DataFrame:
    """Label climate station-days insert/update/unchanged; patch and stage."""
    return _output(run_feed_sync(spark, data_dir, CLIMATE, start, end, run_date, store_dir),
                   CLIMATE)


# ---------------------------------------------------------------- views of one sync


def patch_hydro_records(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """The patched water records of changed hydrometric station-days."""
    return run_feed_sync(spark, data_dir, HYDRO, start, end).patches


def patch_sensor_records(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """The patched water records of changed sensor station-days."""
    return run_feed_sync(spark, data_dir, SENSOR, start, end).patches


def patch_climate_records(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """The patched climate records of changed climate station-days."""
    return run_feed_sync(spark, data_dir, CLIMATE, start, end).patches


def apply_observation_patches(spark: SparkSession, data_dir: str, start=None,
                              end=None) -> DataFrame:
    """The new water records snapshot after a hydrometric sync: every record, patched ones replaced."""
    return run_feed_sync(spark, data_dir, HYDRO, start, end).snapshot


def stage_hydro_inserts(spark: SparkSession, data_dir: str, start=None, end=None,
                        run_date=None) -> DataFrame:
    """The staged hydrometric inserts read back by name, with their file names."""
    result = run_feed_sync(spark, data_dir, HYDRO, start, end, run_date)
    staged = read_staged(spark, result.stage_root, HYDRO_DAILY_SCHEMA, result.run_date)
    return staged.select("file_name", "STATION_NUMBER", "Date", "flow", "level", "pub_status")


def observation_sync_summary(spark: SparkSession, data_dir: str, start=None,
                             end=None) -> DataFrame:
    """Per hydrometric station, rows updated, inserted and unchanged by a sync."""
    return run_feed_sync(spark, data_dir, HYDRO, start, end).summary


def first_load_rows(spark: SparkSession, data_dir: str, start=None, end=None) -> DataFrame:
    """Incoming hydrometric rows, unrounded, of stations with nothing stored in the padded window."""
    t = Tables(spark, data_dir)
    window = hydro_history(t, start, end)
    incoming = prepared_hydro(t, window)
    stored = stored_flat(stored_in_window(t.water_records, window), HYDRO)
    return reconcile.first_load_rows(incoming, stored, HYDRO)


def map_inserts_to_target(spark: SparkSession, data_dir: str, start=None,
                          end=None) -> DataFrame:
    """Climate inserts under the store's column names with the upload's constant fields."""
    t = Tables(spark, data_dir)
    window = climate_history(t, start, end)
    incoming = incoming_one_per_key(prepared_climate(t, window), CLIMATE)
    labelled = classify(incoming, t.climate_records, CLIMATE, window)
    inserts = labelled.where(F.col("action") == "insert").join(
        incoming.select(CLIMATE.station_col, CLIMATE.date_col, CLIMATE.name_col),
        [CLIMATE.station_col, CLIMATE.date_col])
    return map_feed_to_target(inserts, CLIMATE)


def map_feed_to_target(rows: DataFrame, spec: FeedSpec) -> DataFrame:
    """Feed columns under their store names plus owner, empty comments and published."""
    cols = [F.col(spec.station_col).alias("station_id"), F.col(spec.date_col).alias("datetime")]
    if spec.name_col:
        cols.append(F.col(spec.name_col).alias("location_name"))
    cols += [F.col(f"`{c.feed}`").alias(c.target) for c in spec.compared
             if c.target != "published"]
    cols += [F.lit(spec.owner).cast("bigint").alias("owner"), F.lit("").alias("comments")]
    if spec.published_constant is not None:
        cols.append(F.lit(spec.published_constant).alias("published"))
    else:
        cols.append(F.col("pub_status").alias("published"))
    return rows.select(*cols)


def first_stored_record_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lowest-id water record of every station and day, with the day's record count."""
    records = Tables(spark, data_dir).water_records
    keyed = records.select(F.col("station.station_id").alias("station_id"),
                           record_day("datetime").alias("day"), "id")
    return lowest_id_per_key(keyed, ["station_id", "day"], count_as="n").select(
        "station_id", "day", "id", "n")


def stored_water_observations(spark: SparkSession, data_dir: str, start=None,
                              end=None) -> DataFrame:
    """Water records of the padded window as flat, feed-shaped rows with a day column."""
    t = Tables(spark, data_dir)
    window = hydro_history(t, start, end)
    flat = stored_observations(stored_in_window(t.water_records, window), WATER_MEASURES)
    return flat.select("id", "station_id", "location_name", "day", *WATER_MEASURES,
                       "owner", "comments", "published")


def month_windows(history: DateWindow) -> list[DateWindow]:
    """The calendar months of a window, each cut to the window."""
    import datetime as dt

    out = []
    month = history.start.replace(day=1)
    while month <= history.end:
        nxt = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        out.append(DateWindow(max(month, history.start),
                              min(nxt - dt.timedelta(days=1), history.end)))
        month = nxt
    return out


# Months of a backfill labelled at the same time, as concurrent Spark jobs.
CONCURRENT_MONTHS = 4


def backfill_feed(spark: SparkSession, t: Tables, spec: FeedSpec, history: DateWindow,
                  root: str, prepare) -> tuple[DataFrame, str]:
    """Sync a feed's history one calendar month at a time.

    Each month's labels, patches and staged inserts are written under a key
    of (feed, month, store version) and recorded in a ledger once complete,
    so a restart skips finished months.  Months only touch their own days,
    so they are labelled against the same store version, and the patches of
    all months go into one new snapshot at the end instead of one full
    rewrite per month.
    """
    store = SnapshotStore(spark, f"{root}/{spec.records_table}", t.path(spec.records_table))
    ledger = Ledger(spark, f"{root}/_months")
    version, _ = store.current()
    records = store.read()
    done = ledger.frame()
    finished = set() if done is None else {r["run_key"] for r in done.collect()}

    def run_month(window: DateWindow) -> str:
        key = run_key("backfill-month", spec.name, window.start, window.end, version)
        folder = f"{root}/runs/{key}"
        if key in finished:
            return folder
        classified, inserts = label_once(prepare(t, window), records, spec, window, folder)
        patches = reconcile.patch_records(classified.where(F.col("action") == "update"),
                                          stored_in_window(records, window), spec)
        write_patches(patches, folder)
        stage_per_station(staged_rows(inserts, spec),
                          f"{root}/staged/{spec.name}", spec.station_col, str(window.end))
        ledger.mark(key, folder)
        return folder

    # Months are independent, so a few run as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=CONCURRENT_MONTHS) as pool:
        labelled_paths = list(pool.map(run_month, month_windows(history)))
    classified = spark.read.parquet(*[f"{p}/classified" for p in labelled_paths])
    patches = spark.read.parquet(*[f"{p}/patches" for p in labelled_paths])
    if not patches.isEmpty():
        months = months_between(history.padded_start, history.padded_end)
        month_rows = reconcile.replace_records(records.where(in_months(months)), patches,
                                               in_padded_window(history))
        store.commit_months(month_rows, months, run_key("backfill", spec.name, history.start,
                                                        history.end, version))
    return classified, store.read()


def backfill_hydro_observations(spark: SparkSession, data_dir: str, start=None, end=None,
                                store_dir: str | None = None) -> DataFrame:
    """Reconcile the whole hydrometric history month by month; every month's labels."""
    t = Tables(spark, data_dir)
    history = hydro_history(t, start, end)
    root = store_dir or work_dir(spark, "backfill_hydro_observations")
    classified, _ = backfill_feed(spark, t, HYDRO, history, root, prepared_hydro)
    return classified.select(HYDRO.station_col, HYDRO.date_col, *HYDRO.compared_feed,
                             "action", "id")


def revision_rate_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month of the backfill, inserts, updates, unchanged and the update share."""
    labelled = backfill_hydro_observations(spark, data_dir)
    counts = labelled.groupBy(F.trunc("Date", "month").alias("month")).agg(
        F.count_if(F.col("action") == "insert").alias("inserts"),
        F.count_if(F.col("action") == "update").alias("updates"),
        F.count_if(F.col("action") == "unchanged").alias("unchanged"))
    denom = F.col("updates") + F.col("unchanged")
    return counts.withColumn(
        "update_share",
        F.when(denom > 0, F.col("updates") / denom).otherwise(F.lit(None).cast("double")))
