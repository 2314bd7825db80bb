"""CSV exports, typed CSV reads and per-station staging files.

CSV is the hand-over format between the gather and the post phase and the
format the store's bulk loader takes.  Files are written with a header and
RFC 4180 quoting (quotes doubled, not backslash-escaped), and read back by
column name, never by position, so a reordered file is still read correctly.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tributary.sources.small_files import write_file_per_key

# Header line, RFC 4180 quoting, and text kept exactly: Spark trims leading and
# trailing spaces of unquoted values unless told not to.
CSV_OPTIONS = {
    "header": "true", "escape": '"', "quote": '"',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def write_csv_snapshot(df: DataFrame, path: str) -> None:
    """Replace the CSV at ``path`` with ``df``, header included, even when empty."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def write_csv_if_nonempty(df: DataFrame, path: str) -> bool:
    """Write ``df`` only when it has rows; an empty frame leaves the old file.

    Returns whether it wrote.
    """
    if df.isEmpty():
        return False
    write_csv_snapshot(df, path)
    return True


def path_missing(err: AnalysisException) -> bool:
    """Whether a read failed because its folder does not exist or holds no file yet."""
    cls = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    name = cls() if cls else None
    return (name in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
            or "Path does not exist" in str(err))


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def read_csv_typed(spark: SparkSession, path: str, schema: StructType, *,
                   missing_ok: bool = False, extra_columns: bool = True) -> DataFrame:
    """Read a CSV written with a header and give its columns the declared types.

    Every column is read as text and cast by name, so column order in the
    file does not matter and ids such as '007' keep their leading zeros.  A
    value that does not parse fails the job.  With ``missing_ok`` a missing
    path gives an empty frame of the declared schema instead of an error.
    Columns the schema does not declare are kept as text when
    ``extra_columns`` is set.
    """
    try:
        raw = spark.read.options(**CSV_OPTIONS).option("mode", "FAILFAST").csv(path)
        columns = raw.columns
    except AnalysisException as err:
        if missing_ok and path_missing(err):
            return empty_frame(spark, schema)
        raise
    if not columns:
        return empty_frame(spark, schema)
    declared = [f.name for f in schema.fields]
    missing = [n for n in declared if n not in columns]
    if missing:
        raise ValueError(f"{path}: columns {missing} are missing")
    selected = [F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields]
    if extra_columns:
        selected += [F.col(f"`{c}`") for c in columns if c not in declared]
    return raw.select(*selected)


def stage_per_station(df: DataFrame, stage_root: str, station_col: str,
                      run_date: str) -> None:
    """Write rows to one CSV per station for one run date.

    Layout: ``<stage_root>/run_date=<day>/file_name=<station>_<day>.csv/part-*.csv``.
    The station id stays inside the file; the file name is a separate copy,
    so ids such as '007' are never re-typed.  The run date's folder is
    replaced as a whole, so a rerun replaces that date's files only and other
    dates are untouched.  Stations without rows get no file.
    """
    day = str(run_date)[:10]
    folder = f"{stage_root.rstrip('/')}/run_date={day}"
    lines = df.select(F.concat(F.col(station_col), F.lit(f"_{day}.csv")).alias("file_name"),
                      F.to_csv(F.struct(*df.columns), CSV_OPTIONS).alias("line"))
    # Writing no rows takes away what the run date had.
    (lines.limit(0).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("file_name").csv(folder))
    write_file_per_key(lines, folder, "csv", header=",".join(df.columns) + "\n")


def read_staged(spark: SparkSession, stage_root: str, schema: StructType,
                run_date: str | None = None, *, missing_ok: bool = True) -> DataFrame:
    """Read staged files back with their ``file_name`` (and ``run_date``) columns.

    Partition values are read as text, so file names keep leading zeros.
    """
    path = stage_root.rstrip("/")
    if run_date is not None:
        path = f"{path}/run_date={str(run_date)[:10]}"
    try:
        raw = (spark.read.options(**CSV_OPTIONS).option("mode", "FAILFAST")
               .option("basePath", path).csv(path))
        columns = raw.columns
    except AnalysisException as err:
        if missing_ok and path_missing(err):
            columns = []
        else:
            raise
    if "file_name" not in columns:
        return empty_frame(spark, StructType(
            [StructField("file_name", StringType())] + list(schema.fields)))
    # File names always hold '_' and '.csv', so partition discovery keeps them as text.
    return raw.select(
        F.col("file_name").cast("string").alias("file_name"),
        *[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema.fields])
