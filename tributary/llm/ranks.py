"""Gapless numbering of rows within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def unused(name: str, columns: list[str]) -> str:
    """``name``, or a longer one if a column has it already."""
    while name.lower() in (c.lower() for c in columns):
        name = f"_{name}"
    return name


def numbered_within(df: DataFrame, group: str, spread: Column, order: list[str],
                    name: str, pieces: int = 1024) -> DataFrame:
    """Add ``name``: 0, 1, 2 ... without gaps within each value of ``group``.

    A group is dealt over up to ``pieces`` pieces by ``spread``, a value of the
    row; rows are numbered inside a piece in the order of ``order``, and each
    piece starts where the ones before it end.  So one group holding most rows
    does not land in one task.  Rows equal in ``spread`` and ``order`` may
    swap numbers, so these should tell rows apart as far as that matters.  ``group``
    must not be null.
    """
    piece, count, start, inside = (unused(n, df.columns) for n in ("_piece", "_rows", "_start", "_inside"))
    dealt = df.withColumn(piece, F.pmod(F.xxhash64(spread), F.lit(pieces)).cast("int"))
    sizes = dealt.groupBy(group, piece).agg(F.count("*").alias(count))
    before = Window.partitionBy(group).orderBy(piece).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(group, piece, F.coalesce(F.sum(count).over(before), F.lit(0)).alias(start))
    place = F.row_number().over(Window.partitionBy(group, piece).orderBy(*order))
    # The join is on the window's own partitioning, so the rows are dealt out once.
    return (dealt.withColumn(inside, place).join(starts, [group, piece])
            .withColumn(name, F.col(start) + F.col(inside) - 1)
            .drop(piece, inside, start))
