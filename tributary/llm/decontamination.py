"""Benchmark items contained in documents: size-partitioned MinHash containment search.

Items are partitioned by the size of their shingle sets.  Each partition has a table of
its items' minima, with as many for each item as its size calls for.  A minimum is one of
the item's own shingles, so a document is looked up by its shingles, and how long it is
makes no difference.  The items found are verified by exact containment in the document's
full shingle set.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.shingles import mix, shingles, slices
from tributary.sources.tables import scan_table

#: Chance to miss an item contained to just the wanted share.
MISS = 1e-6
#: Benchmark items, and shingles of them, sent to the executors at once.
BLOCK_ITEMS = 10_000
BLOCK_SHINGLES = 2_000_000

_FOUND = "doc_id long, item_id long, n_shingles long, n_shared long, containment double"


class SizePartition(NamedTuple):
    """Items whose sets are of similar size: their minima in order, and the item of each."""

    smallest: int
    minima: np.ndarray
    items: np.ndarray


class ItemIndex:
    """Benchmark items as shingle sets, with a table of minima for each size partition."""

    def __init__(self, items: list[tuple[int, np.ndarray]], share: float):
        self.ids = [i for i, _ in items]
        self.sets = [s for _, s in items]
        self.share = share
        self.known = np.unique(np.concatenate(self.sets))
        by_size = defaultdict(list)
        for at, found in enumerate(self.sets):
            by_size[len(found).bit_length()].append(at)
        self.partitions = [self._partition(by_size[k]) for k in sorted(by_size)]

    def _partition(self, members: list[int]) -> SizePartition:
        minima = [self._minima(self.sets[at]) for at in members]
        owners = np.repeat(members, [len(m) for m in minima])
        flat = np.concatenate(minima)
        order = np.argsort(flat, kind="stable")
        return SizePartition(min(len(self.sets[at]) for at in members), flat[order], owners[order])

    def _minima(self, found: np.ndarray) -> np.ndarray:
        """The shingles with the smallest hashes, enough for a document to hold one of them.

        A document that contains the item lacks at most ``lacking`` of its shingles, so one
        more than that always suffices.  In a large set, far fewer miss it with chance MISS.
        """
        lacking = len(found) - math.ceil(self.share * len(found) - 1e-9)
        enough = math.ceil(math.log(MISS) / math.log(max(1 - self.share, MISS)))
        count = min(lacking + 1, enough, len(found))
        return found[np.argsort(mix(found), kind="stable")[:count]]

    def candidates(self, met: np.ndarray) -> np.ndarray:
        """The items of which a minimum is among a document's shingles."""
        out = [np.zeros(0, dtype=np.int64)]
        for part in self.partitions:
            if len(met) < self.share * part.smallest:
                break
            low, high = (np.searchsorted(part.minima, met, side) for side in ("left", "right"))
            out.extend(part.items[a:b] for a, b in zip(low[low < high], high[low < high]))
        return np.unique(np.concatenate(out))

    def search(self, found: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Items (id, shingles, shared shingles) contained in a document's shingle set."""
        at = np.searchsorted(self.known, found)
        at[at == len(self.known)] = 0
        met = found[self.known[at] == found]
        if not len(met):
            return
        for i in self.candidates(met):
            item = self.sets[i]
            shared = len(np.intersect1d(item, met, assume_unique=True))
            if shared >= self.share * len(item):
                yield self.ids[i], len(item), shared


def _item_blocks(benchmark: DataFrame, words: int) -> Iterator[list[tuple[int, np.ndarray]]]:
    """The benchmark's items as shingle sets, in blocks of bounded size."""
    block, size = [], 0
    rows = benchmark.select("item_id", "text").filter("text is not null").toLocalIterator()
    for item_id, text in rows:
        found = next(shingles(pa.array([text]), words))
        if len(found):
            block.append((item_id, found))
            size += len(found)
        if len(block) >= BLOCK_ITEMS or size >= BLOCK_SHINGLES:
            yield block
            block, size = [], 0
    if block:
        yield block


def contained_items(docs: DataFrame, benchmark: DataFrame, words: int = 5,
                    share: float = 0.8) -> DataFrame:
    """The benchmark items whose text stands in a document of ``docs``.

    An item is contained when at least ``share`` of its distinct shingles of
    ``words`` words occur in the document, wherever they stand.  Returns one row
    for each such pair: ``doc_id``, ``item_id``, ``n_shingles`` of the item,
    ``n_shared`` and ``containment``.  An item of fewer words than a shingle is one
    shingle, found only in documents that consist of just these words.  Texts
    that are null or without words match nothing.  Repeated rows on either side
    give repeated pairs.  Other columns are ignored.

    The benchmark is a stated query set: it is sent to the executors in blocks of
    bounded size, one pass over ``docs`` for each block.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    out = spark.createDataFrame([], _FOUND)
    for items in _item_blocks(benchmark, words):
        sent = spark.sparkContext.broadcast(items)

        def run(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(sent.value, share)
            for part in (p for b in batches for p in slices(b, "text")):
                rows = [(doc_id, item, size, shared, shared / size)
                        for doc_id, found in zip(part.column("doc_id").to_pylist(),
                                                 shingles(part.column("text"), words))
                        for item, size, shared in index.search(found)]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(
                            zip(*rows), [pa.int64()] * 4 + [pa.float64()])],
                        ["doc_id", "item_id", "n_shingles", "n_shared", "containment"])

        out = out.unionAll(docs.mapInArrow(run, _FOUND))
    return out


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return contained_items(scan_table(spark, data_dir, "documents"),
                           scan_table(spark, data_dir, "benchmark"))
