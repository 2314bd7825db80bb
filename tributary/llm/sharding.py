"""Rendezvous hashing of stable record keys over weighted shards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.ranks import numbered_within
from tributary.sources.tables import scan_table

SHARDS = 24


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, counted from 0, that bids highest for ``key``.

    A shard's bid depends on the key, its own number and its own weight alone.
    So a further shard takes over only the keys for which it outbids all
    others, and shards receive keys in proportion to their weights.  A shard
    of weight 0 gets nothing.  A null key is a key like any other.
    """
    if not any(w > 0 for w in weights) or min(weights) < 0:
        raise ValueError("weights must not be negative, and one must be above 0")
    known = F.coalesce(key.cast("string"), F.lit("\0"))
    bids = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            drawn = F.shiftrightunsigned(F.xxhash64(known, F.lit(shard)), 11)
            share = (drawn.cast("double") + 0.5) / float(1 << 53)
            bids.append(F.struct((F.log(share) / F.lit(float(weight))).alias("bid"),
                                 F.lit(shard).alias("shard")))
    return (F.greatest(*bids) if len(bids) > 1 else bids[0])["shard"]


def assign_shards(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Place the rows of ``docs`` (doc_id, text) on shards by their doc_id.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 8), ``text_crc32``,
    ``shard``, ``slot`` (the row's place in its shard, gapless from 0) and
    ``grown_shard`` (its shard if one more of weight 1 is added).  Equal doc_ids
    share a shard; a null text counts as empty.  Other columns are ignored.
    """
    raw = F.coalesce("text", F.lit("")).cast("binary")
    placed = docs.select(
        "doc_id", (F.octet_length(raw) + F.lit(8)).cast("long").alias("size"),
        F.crc32(raw).alias("text_crc32"),
        rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [*weights, 1.0]).alias("grown_shard"))
    return numbered_within(placed, "shard", F.struct("doc_id", "text_crc32"),
                           ["doc_id", "text_crc32", "size"], "slot")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents over 24 equal shards, decided by doc_id and shard count alone."""
    placed = assign_shards(scan_table(spark, data_dir, "documents"), [1.0] * SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"),
                         "shard", "slot", "grown_shard")
