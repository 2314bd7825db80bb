"""Assigning new surrogate ids without a single-task global sort.

New rows get consecutive ids after the largest id in use, in the order of a
natural key, so a rerun over the same rows assigns the same ids.  The rows
are range-sorted and checkpointed to the shared checkpoint folder; each
partition's row count (one small row per partition) gives its offset, and
rows are numbered inside their partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.session import checkpoint_root


def append_sequential_ids(df: DataFrame, order_cols: list[str], start: int,
                          id_col: str = "id") -> DataFrame:
    """``df`` with ``id_col`` = start, start + 1, ... in ``order_cols`` order."""
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order_cols).checkpoint(eager=True)
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id())
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"),
                                       F.min("_mid").alias("_first"))
    # One row per partition: small and bounded by the partition count.
    offsets = sizes.withColumn(
        "_offset",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    numbered = tagged.join(F.broadcast(offsets.select("_pid", "_offset", "_first")), "_pid")
    new_id = (F.lit(int(start)) + F.col("_offset") + F.col("_mid") - F.col("_first")).cast("bigint")
    return numbered.withColumn(id_col, new_id).drop("_pid", "_mid", "_offset", "_first", "_n")


def next_id(df: DataFrame, id_col: str = "id") -> int:
    """One past the largest id in use (1 for an empty table)."""
    row = df.agg(F.max(id_col).alias("m")).first()
    return 1 if row is None or row["m"] is None else int(row["m"]) + 1
