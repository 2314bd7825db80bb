"""How quality filters interact: what each removes, for every order in which they may run.

Each document passes or fails every filter on its own, so the documents of a part are a table
of counts with one axis of length two per filter.  What a filter removes at a step is a
contraction of that table: earlier filters are set to pass, the filter itself to fail, and
all others are summed over.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.staging import stored
from tributary.sources.tables import scan_table

LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 2
FILTERS = "ABCDE"

#: What a contraction takes along an axis: passing documents, failing ones, or both.
PASS, FAIL, BOTH = np.array([1, 0]), np.array([0, 1]), np.array([1, 1])


def text_failures(text: Column) -> Column:
    """Filters A to D that a text fails, as bits 1, 2, 4 and 8.

    A: fewer than 200 words.  B: under half of the words are distinct.  C: over 2 % of the
    characters are capitals A to Z.  D: any of # $ % & * | stands in the text.
    """
    words = F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))
    fails = [F.size(words) < LEAST_WORDS,
             100 * F.size(F.array_distinct(words)) < LEAST_DISTINCT_PERCENT * F.size(words),
             100 * capitals.cast("long") > MOST_CAPITALS_PERCENT * F.length(text),
             text.rlike("[#$%&*|]")]
    return sum((F.when(fail, 1 << i).otherwise(0) for i, fail in enumerate(fails)), F.lit(0))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents of each part by the filters they fail: part, fails (bits), n, good, toxic.

    Filter E (bit 16) fails documents whose text stands in one of a smaller doc_id.  All
    documents of a text fail the same other filters, so first all count as copies; then the
    first document of each text is moved to those that pass, so texts are never joined.
    Of rows that repeat a doc_id and its text, one is the first; rows without doc_id come last.
    """
    marks = labels.filter(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.coalesce(F.max((F.col("quality") == 1).cast("int")), F.lit(0)).alias("good"),
        F.coalesce(F.max((F.col("toxic") == 1).cast("int")), F.lit(0)).alias("toxic"))
    text = F.coalesce("text", F.lit(""))
    judged = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"),
                         text_failures(text).alias("fails"), F.unhex(F.sha2(text, 256)).alias("digest"))
    judged = stored(judged.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]), "judged_documents")
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "part", "fails", "good", "toxic")
    firsts = judged.groupBy("digest").agg(F.min(row).alias("first")).select("first.*")

    def counted(rows: DataFrame, fails: Column, sign: int) -> DataFrame:
        return rows.groupBy("part", fails.alias("fails")).agg(
            (sign * F.count("*")).alias("n"), (sign * F.sum("good")).alias("good"),
            (sign * F.sum("toxic")).alias("toxic"))

    moved = counted(judged, F.col("fails") + 16, 1).unionByName(counted(firsts, F.col("fails") + 16, -1))
    return moved.unionByName(counted(firsts, F.col("fails"), 1)).groupBy("part", "fails").agg(
        *(F.sum(c).alias(c) for c in ("n", "good", "toxic")))


def contract(table: np.ndarray, *axes: np.ndarray) -> np.ndarray:
    """Counts (..., 2, 2, 2, 2, 2) summed over the five axes with the weights of ``axes``."""
    return np.einsum("...abcde,a,b,c,d,e->...", table, *axes)


def all_orders(table: np.ndarray) -> Iterator[tuple[str, int, list[np.ndarray]]]:
    """What each step of each order does to the documents counted in ``table``.

    ``table`` has the shape (parts, 3, 2, 2, 2, 2, 2): all, good and toxic documents by whether
    they pass (0) or fail (1) each filter.  Yields order, step and, for every part, kept, removed,
    redundant, unique_fails, good_lost, toxic_lost and shapley.
    """
    places = range(len(FILTERS))

    def lost(own: int, before: frozenset, after: np.ndarray = BOTH) -> np.ndarray:
        return contract(table, *(FAIL if i == own else PASS if i in before else after for i in places))

    removed = {}
    for order in permutations(places):
        for step, own in enumerate(order):
            key = own, frozenset(order[:step])
            if key not in removed:
                removed[key] = lost(*key)
    failing = [lost(own, frozenset()) for own in places]
    alone = [lost(own, frozenset(), PASS) for own in places]
    # A set of earlier filters stands before a filter in so many orders.
    shapley = [sum(found[:, 0] * factorial(len(before)) * factorial(len(FILTERS) - 1 - len(before))
                   for (of, before), found in removed.items() if of == own) for own in places]
    for order in permutations(places):
        kept = contract(table[:, 0], *[BOTH] * len(FILTERS))
        for step, own in enumerate(order):
            gone = removed[own, frozenset(order[:step])]
            kept = kept - gone[:, 0]
            yield "".join(FILTERS[i] for i in order), step + 1, [
                kept, gone[:, 0], failing[own][:, 0] - gone[:, 0], alone[own][:, 0],
                gone[:, 1], gone[:, 2], shapley[own]]


COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def filter_interaction(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What five filters remove from ``docs`` (doc_id, text, source) at each step of all 120 orders.

    Returns one row per part (the source), order and step, with counts of the part's documents:
    ``kept`` after the step, ``removed`` by it, ``redundant`` (fail its filter but were removed
    before), ``unique_fails`` (fail only its filter), ``good_lost`` and ``toxic_lost`` (removed,
    and marked by ``labels``: doc_id, quality, toxic), and ``shapley``, what its filter removes in
    all orders together.  A null text or source is an empty one, a document with several labels
    has a mark if any gives it, and an empty table gives no rows.  Other columns are ignored.
    """
    cells = failure_counts(docs, labels).groupBy("part").agg(
        F.collect_list(F.struct("fails", "n", "good", "toxic")).alias("cells"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("cells")
            part = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
            fails, *counts = (c.to_numpy() for c in lists.flatten().flatten())
            flat = np.zeros((len(lists), 3, 1 << len(FILTERS)), dtype=np.int64)
            for kind, count in enumerate(counts):
                flat[part, kind, fails] = count
            # Bit 1 is filter A, which is the first axis once the axes are turned around.
            table = flat.reshape(len(lists), 3, 2, 2, 2, 2, 2).transpose(0, 1, 6, 5, 4, 3, 2)
            for order, step, found in all_orders(table):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("part"), pa.array([order] * len(lists)),
                     pa.array([step] * len(lists), pa.int32()), *map(pa.array, found)],
                    ["part", "filter_order", "step", *COUNTS])

    return cells.mapInArrow(run, "part string, filter_order string, step int, "
                            + ", ".join(f"{c} long" for c in COUNTS))


def document_filter_interaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the five filters interact on every source of ``documents``."""
    return filter_interaction(scan_table(spark, data_dir, "documents"), scan_table(spark, data_dir, "labels"))
