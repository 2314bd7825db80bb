"""Reading source and store tables.

Tables are read lazily by name from a folder of Parquet files (one per table)
or from a relational database over JDBC.  Callers select columns and filter
dates on the returned frames; Catalyst pushes both into the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A whole table; column names come from the source."""
    return spark.read.parquet(table_path(data_dir, name))


def scan_jdbc_table(spark: SparkSession, url: str, table: str, *,
                    properties: dict | None = None,
                    partition_column: str | None = None,
                    lower_bound=None, upper_bound=None,
                    num_partitions: int | None = None) -> DataFrame:
    """A whole relational table over JDBC, read in parallel when a partition column is given."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound))
                  .option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    return reader.load()


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value)[:10])


def scan_date_range(df: DataFrame, date_col: str, start, end) -> DataFrame:
    """Rows with start <= date_col <= end, both ends included.

    The filter is on the raw column, so it reaches the scan as a pushed filter.
    """
    return df.where(F.col(date_col).between(F.lit(as_date(start)), F.lit(as_date(end))))


def scan_day_text_range(df: DataFrame, text_col: str, start, end) -> DataFrame:
    """Rows whose ISO datetime text starts with a day in [start, end].

    ISO texts sort by their leading date, so a string range on the raw column
    selects them and is pushed into the Parquet scan.  Texts in that range that do
    not start with a date are then left out; the others need no second comparison.
    """
    from tributary.functions.expressions import record_day

    lo = as_date(start).isoformat()
    hi = (as_date(end) + dt.timedelta(days=1)).isoformat()
    return df.where((F.col(text_col) >= F.lit(lo)) & (F.col(text_col) < F.lit(hi))).where(
        record_day(text_col).isNotNull())


class Tables:
    """Lazy access to the feed and store tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return scan_table(self.spark, self.data_dir, name)

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)
