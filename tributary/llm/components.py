"""Connected components of a links table by alternating large-star and small-star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.staging import stored


def _large_star(links: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node at the node's smallest neighbour."""
    both = links.unionAll(links.select(F.col("high").alias("low"), F.col("low").alias("high")))
    near = both.select(F.col("low").alias("node"), F.col("high").alias("other"))
    least = near.groupBy("node").agg(F.min("other").alias("least"))
    least = least.withColumn("least", F.least("least", "node"))
    return (near.filter("other > node").join(least, "node")
            .select(F.col("least").alias("low"), F.col("other").alias("high")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Point a node and its smaller neighbours at the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = (links.join(least, "high").filter("low > least")
             .select(F.col("least").alias("low"), F.col("low").alias("high")))
    return (moved.unionAll(least.select(F.col("least").alias("low"), "high"))
            .filter("low < high").distinct())


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has columns ``low`` and ``high`` of one orderable type.  Returns ``node`` and ``component`` for every node of a link,
    except the smallest ones themselves.  No links give an empty table.  Each
    step touches a node's links only through aggregates and equi-joins, and is
    stored, so neither a very large component nor a lost executor matters.
    """
    links = links.select(F.least("low", "high").alias("low"), F.greatest("low", "high").alias("high"))
    links = stored(links.distinct(), "components")
    tally = None
    while not links.isEmpty():
        links = stored(_small_star(_large_star(links)), "components")
        now = links.agg(F.count("*"), F.sum(F.hash("low", "high").cast("long"))).first()
        if now == tally:
            break
        tally = now
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))
