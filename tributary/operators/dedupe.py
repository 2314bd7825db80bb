"""Choosing one row per key.

Both pickers are aggregations, not windows: Spark combines partial results
map-side before the shuffle, so a key with very many rows never has to be
sorted or held whole in one task.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def one_copy_per_key(df: DataFrame, keys: Iterable[str],
                     order: Iterable[str] | None = None, **more: Column) -> DataFrame:
    """One row per key; where copies differ, a fixed copy is kept.

    The kept copy is the smallest by ``order`` (default: all non-key
    columns, in order), each compared ascending with nulls last.  The choice
    depends only on the rows, not on partitioning or arrival.  ``more`` are further
    columns, aggregated over all copies of the key.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    order = list(order) if order is not None else rest
    ranked = []
    for i, c in enumerate(order):
        ranked += [F.col(f"`{c}`").isNull().alias(f"_n{i}"), F.col(f"`{c}`").alias(f"_v{i}")]
    # Ordered values are carried once; the row is put together again from them.
    place = {c: f"_v{i}" for i, c in enumerate(order)}
    payload = [F.col(f"`{c}`").alias(f"_p{i}") for i, c in enumerate(rest) if c not in place]
    place |= {c: f"_p{i}" for i, c in enumerate(rest) if c not in place}
    picked = df.groupBy(*keys).agg(F.min(F.struct(*ranked, *payload)).alias("_pick"),
                                   *(column.alias(name) for name, column in more.items()))
    return picked.select(*[F.col(f"`{c}`") if c in keys else F.col(f"_pick.{place[c]}").alias(c)
                           for c in df.columns], *more)


def lowest_id_per_key(df: DataFrame, keys: Iterable[str], id_col: str = "id",
                      count_as: str | None = None) -> DataFrame:
    """The row with the smallest id for each key, optionally with the key's row count."""
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != id_col]
    aggs = [F.min(F.struct(F.col(id_col).alias("_id"),
                           *[F.col(f"`{c}`").alias(c) for c in rest])).alias("_pick")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    picked = df.groupBy(*keys).agg(*aggs)
    cols = [*keys, F.col("_pick._id").alias(id_col),
            *[F.col(f"_pick.`{c}`").alias(c) for c in rest]]
    if count_as:
        cols.append(count_as)
    return picked.select(*cols)
