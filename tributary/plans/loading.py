"""Loading staged insert files into the records store, whatever their run date.

Syncs stage new observations as one CSV file per station and run date.  A load takes every
file that is still waiting: those never tried, those that failed before, and those replaced
since they were loaded.  A ledger beside the store tells which files are loaded.  It is
written after the store's commit, so a load that stops in between is repeated and finds its
rows stored already.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.feeds import CLIMATE_RECORD_COLUMNS, WATER_RECORD_COLUMNS, FeedSpec
from tributary.functions.expressions import record_day
from tributary.operators.ids import append_sequential_ids, next_id
from tributary.plans.observations import staged_columns
from tributary.session import work_dir
from tributary.sources.files import CSV_OPTIONS, path_missing
from tributary.sources.small_files import list_files_per_key, read_files
from tributary.sources.store import SnapshotStore, in_months, months_between, record_month, run_key

SPARK_TYPES = {"double": "double", "text": "string", "boolean": "boolean"}
FILE_COLUMNS = ["feed", "run_date", "file_name", "path", "modified"]
LEDGER_SCHEMA = ("feed string, run_date string, file_name string, path string, modified timestamp, "
                 "rows bigint, status string")


@dataclass
class LoadResult:
    """``added``: the new records.  ``files``: every file tried, its data rows and status."""

    added: DataFrame
    files: DataFrame


def record_columns(spec: FeedSpec) -> tuple[str, ...]:
    return CLIMATE_RECORD_COLUMNS if spec.records_table == "climate_records" else WATER_RECORD_COLUMNS


def staged_as_records(rows: DataFrame, spec: FeedSpec, keep: list[str]) -> DataFrame:
    """Staged feed rows in the store records' shape (ids not yet assigned).

    Measures and flags take their store names; measures the feed does not
    carry are null, and so is the station's name where the feed has none.  Columns
    named in ``keep`` are kept.
    """
    targets = {c.feed: c.target for c in spec.compared}
    kinds = {c.target: c.kind for c in spec.compared}
    values = {targets[k]: F.col(k) for k in targets if targets[k] != "published"}
    published = (F.lit(spec.published_constant) if spec.published_constant is not None
                 else F.col(next(c.feed for c in spec.compared if c.target == "published")))
    location_name = F.col(spec.name_col) if spec.name_col else F.lit(None)
    cols = []
    for name in record_columns(spec):
        if name == "id":
            continue
        if name == "datetime":
            cols.append(F.date_format(spec.date_col, "yyyy-MM-dd").alias(name))
        elif name == "station":
            cols.append(F.struct(F.col(spec.station_col).alias("station_id"),
                                 location_name.cast("string").alias("location_name")).alias(name))
        elif name == "owner":
            cols.append(F.lit(spec.owner).cast("bigint").alias(name))
        elif name == "comments":
            cols.append(F.lit("").alias(name))
        elif name == "published":
            cols.append(published.alias(name))
        else:
            kind = "string" if kinds.get(name) == "text" else "double"
            cols.append(values.get(name, F.lit(None)).cast(kind).alias(name))
    return rows.select(*keep, *cols)


def waiting_files(spark: SparkSession, stage_root: str, feed: str, ledger: DataFrame) -> DataFrame:
    """The staged files of a feed that no ledger entry calls loaded as they are now.

    Only the folders are listed; no file is opened.
    """
    listed = list_files_per_key(spark, stage_root, ["run_date", "file_name"])
    files = listed.where(F.col("path").endswith(".csv")).select(F.lit(feed).alias("feed"), *FILE_COLUMNS[1:])
    done = ledger.where(F.col("status") == "loaded").select("path", "modified")
    return files.join(done, ["path", "modified"], "left_anti").select(*FILE_COLUMNS)


def _parse(text: Column, kind: str) -> tuple[Column, Column]:
    """A typed value, and whether the text holds something that is not of its type."""
    typed = text.try_cast(kind)
    return typed, F.coalesce(F.trim(text) != "", F.lit(False)) & typed.isNull()


def read_waiting(spark: SparkSession, stage_root: str, spec: FeedSpec, waiting: DataFrame) -> DataFrame:
    """Every line of the waiting files as a store record, with its file and two flags.

    ``_header`` marks the line that names the columns as this feed stages them, ``_bad`` a line
    with a value that does not parse or with too few or too many values.  Only waiting
    files are opened.
    """
    names = staged_columns(spec)
    declared = ", ".join(f"`{n}` string" for n in [*names, "_corrupt"])
    lines = read_files(waiting, stage_root).select(
        *FILE_COLUMNS, F.explode(F.split("text", "\r\n|\n|\r")).alias("line"))
    lines = lines.where(F.col("line").rlike(r"[^\x00-\x20]"))
    lines = lines.select(*FILE_COLUMNS, F.from_csv(
        "line", declared, CSV_OPTIONS | {"header": "false", "columnNameOfCorruptRecord": "_corrupt"}).alias("_v"))
    lines = lines.select(*FILE_COLUMNS, "_v.*")
    kinds = {spec.date_col: "date"} | {c.feed: SPARK_TYPES[c.kind] for c in spec.compared}
    parsed = {n: _parse(F.col(f"`{n}`"), kinds[n]) for n in names if n in kinds}
    bad = F.col("_corrupt").isNotNull() | F.col(spec.station_col).isNull() | parsed[spec.date_col][0].isNull()
    for _, wrong in parsed.values():
        bad = bad | wrong
    header = F.lit(True)
    for n in names:
        header = header & F.col(f"`{n}`").eqNullSafe(n)
    # A line that starts with the name of the station column names columns, rightly or not.
    named = F.coalesce(F.col(spec.station_col) == spec.station_col, F.lit(False))
    flagged = lines.withColumns({"_header": header, "_named": named, "_bad": bad})
    typed = flagged.withColumns({n: value for n, (value, _) in parsed.items()})
    return staged_as_records(typed, spec, [*FILE_COLUMNS, "_header", "_named", "_bad"])


def load_backlog(spark: SparkSession, store: SnapshotStore, staged: dict[FeedSpec, str],
                 ledger_dir: str) -> LoadResult:
    """Load every waiting file of ``staged`` (feeds of the store's table and their folders).

    A file with a value that does not parse, or without the header its feed stages, fails as a
    whole and stays for the next load.  The rows of all others become records with new ids,
    unless their station and day are stored.  A station-day that a feed staged more than once is
    added once, as its latest run date has it.  Only the months of new records are rewritten.
    A load without waiting files changes nothing.
    """
    try:
        ledger = spark.read.schema(LEDGER_SCHEMA).parquet(ledger_dir)
    except AnalysisException as err:
        if not path_missing(err):
            raise
        ledger = spark.createDataFrame([], LEDGER_SCHEMA)
    lines = None
    for spec, root in staged.items():
        root = root.rstrip("/")
        part = read_waiting(spark, root, spec, waiting_files(spark, root, spec.name, ledger))
        lines = part if lines is None else lines.unionByName(part)
    columns = record_columns(next(iter(staged)))
    records = store.read()
    # Written once, so that statuses and records come from one reading of the files.
    folder = work_dir(spark, "staged_lines")
    lines.write.parquet(folder)
    lines = spark.read.parquet(folder)
    if lines.isEmpty():
        return LoadResult(records.limit(0), ledger.limit(0))
    tried = lines.groupBy(*FILE_COLUMNS).agg(
        F.count_if(~F.col("_named")).alias("rows"),
        F.when(F.bool_or("_header") & ~F.bool_or(F.col("_bad") & ~F.col("_named")), "loaded")
        .otherwise("failed").alias("status"))
    good = lines.where(~F.col("_named")).join(
        tried.where(F.col("status") == "loaded").select("path"), "path", "left_semi")
    key = ["owner", F.col("station.station_id").alias("_station"), record_day("datetime").alias("_day")]
    latest = good.groupBy(*key).agg(F.max(F.struct(
        "run_date", *[c for c in columns if c != "id"])).alias("_row"))
    first, last = latest.agg(F.min("_day"), F.max("_day")).first()
    added = records.limit(0)
    if first is not None:
        # Only the staged months can hold the same days; the range reaches the scan.
        stored = records.where(in_months(months_between(first, last))).select(
            F.col("station.station_id").alias("_station"), record_day("datetime").alias("_day")).distinct()
        fresh = latest.join(stored, ["_station", "_day"], "left_anti").select("owner", "_station", "_day", "_row")
        numbered = append_sequential_ids(fresh, ["owner", "_station", "_day"], next_id(records))
        added = numbered.select(*["id" if c == "id" else f"_row.{c}" for c in columns]).checkpoint()
        months = sorted(r[0] for r in added.select(record_month()).distinct().collect())
        if months:
            rows = records.where(in_months(months)).unionByName(added)
            store.commit_months(rows, months, run_key("load", store.current()[0]))
    tried.write.mode("append").parquet(ledger_dir)
    return LoadResult(added, tried)
