"""Near-duplicate documents: MinHash bands, verification and connected components.

Documents with the same set of word shingles form a class.  Each class has many
universal hash minima; classes whose minima agree on one band meet in a bucket.  In a
bucket, members are compared with a few hubs rather than with each other, first by
their signatures, then by their full shingle sets.  Only buckets whose members are still in
different components go on to further hubs, until in the last step every such pair
has been compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.components import components
from tributary.llm.shingles import mix, shingles, slices
from tributary.llm.staging import stored
from tributary.sources.tables import scan_table

#: A pair at similarity 0.8 shares no band with probability (1 - 0.8 ** 6) ** 32, about 6e-5.
BANDS = 32
ROWS_PER_BAND = 6
#: One bit is kept of each of so many minima; pairs that miss the similarity by more than
#: the slack in these bits (over 4 standard deviations) are not compared in full.
BITS = 320
SLACK = 0.15
#: Bits of the parity sketches, which tell near misses from links.
PARITY_BITS = 4096
#: Of a bucket's members, one in so many is a hub in each further step.
HUB_STEPS = (64, 8, 1)

_WORDS = [f"bits_{k}" for k in range(BITS // 64)]
_SKETCH = ("doc_id long, text_hash long, n_shingles long, node long, bands array<long>, "
           + ", ".join(f"{name} long" for name in _WORDS))
_SIGNATURE = ["node", "n_shingles", *_WORDS]


def _minima(found: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    narrow = (found >> np.uint64(32)).astype(np.uint32)
    out = np.full(len(factors), 0xFFFFFFFF, dtype=np.uint32)
    for low in range(0, len(narrow), 256):
        part = np.multiply.outer(narrow[low:low + 256], factors)
        part += shifts
        np.minimum(out, part.min(axis=0), out=out)
    return out


def _band_names(minima: np.ndarray) -> np.ndarray:
    """One 64-bit name for each band of each row of minima."""
    bands = minima[:, :BANDS * ROWS_PER_BAND].astype(np.uint64).reshape(-1, BANDS, ROWS_PER_BAND)
    name = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
    for k in range(ROWS_PER_BAND):
        name = mix(name + bands[:, :, k])
    return name.view(np.int64)


def sketch(docs: DataFrame, words: int) -> DataFrame:
    """Size and name of the shingle set, band names and signature bits, for every row."""
    rng = np.random.default_rng(20)
    factors = rng.integers(0, 1 << 31, BITS, dtype=np.uint32) * 2 + 1
    shifts = rng.integers(0, 1 << 32, BITS, dtype=np.uint32)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            found = list(shingles(part.column("text"), words))
            minima = np.array([_minima(f, factors, shifts) for f in found])
            node = np.array([mix(f ^ np.uint64(len(f))).sum() for f in found], dtype=np.uint64)
            edges = pa.array(np.arange(len(found) + 1) * BANDS, pa.int32())
            bands = pa.ListArray.from_arrays(edges, pa.array(_band_names(minima).ravel()))
            bits = np.packbits((minima >> np.uint32(16) & np.uint32(1)).astype(bool), axis=1)
            bits = np.ascontiguousarray(bits).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_hash"),
                 pa.array([len(f) for f in found], pa.int64()), pa.array(node.view(np.int64)), bands,
                 *(pa.array(np.ascontiguousarray(column)) for column in bits.T)],
                ["doc_id", "text_hash", "n_shingles", "node", "bands", *_WORDS])

    return docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).mapInArrow(run, _SKETCH)


def _plausible(one: str, other: str, similarity: float) -> Column:
    """Whether two signatures allow the similarity: by set sizes, then by differing bits."""
    sizes = [F.col(f"{side}.n_shingles") for side in (one, other)]
    differing = reduce(lambda a, b: a + b, (
        F.bit_count(F.col(f"{one}.{name}").bitwiseXOR(F.col(f"{other}.{name}"))) for name in _WORDS))
    return ((100 * F.least(*sizes) >= round(100 * similarity) * F.greatest(*sizes))
            & (differing <= int((1 - similarity + SLACK) / 2 * BITS)))


def _parity_sketches(texts: DataFrame, words: int) -> DataFrame:
    """For each class one bit per place: whether an odd number of its shingles falls there.

    Two sketches differ in about as many bits as the sets differ in shingles.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            odd = [np.bincount((f >> np.uint64(52)).astype(np.int64), minlength=PARITY_BITS) & 1
                   for f in shingles(part.column("text"), words)]
            flat = pa.array(np.packbits(np.array(odd, dtype=bool), axis=1).view(np.int64).ravel())
            edges = pa.array(np.arange(len(odd) + 1) * (PARITY_BITS // 64), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part.column("node"), pa.ListArray.from_arrays(edges, flat)], ["node", "parity"])

    return texts.select("node", "text").mapInArrow(run, "node long, parity array<long>")


def _close(one: str, other: str, similarity: float) -> Column:
    """Whether two parity sketches differ in no more bits than the similarity allows.

    The allowance is over 4 standard deviations above what sets at just that similarity give.
    """
    apart = ((F.col(f"{one}.n_shingles") + F.col(f"{other}.n_shingles"))
             * ((1 - similarity) / (1 + similarity)))
    expected = PARITY_BITS / 2 * (1 - F.exp(-2 * apart / PARITY_BITS))
    spread = F.least(F.sqrt(F.lit(PARITY_BITS / 4)), apart * (2 / PARITY_BITS) ** 0.5)
    differing = F.aggregate(
        F.zip_with(f"{one}.parity", f"{other}.parity", lambda a, b: F.bit_count(a.bitwiseXOR(b))),
        F.lit(0), lambda total, more: total + more)
    return differing <= expected + 4.5 * spread + 1


def _confirmed(pairs: DataFrame, texts: DataFrame, words: int, similarity: float) -> DataFrame:
    """The pairs (low, high) whose full shingle sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for q in slices(b, "low_text") for p in slices(q, "high_text")):
            alike = []
            for one, other in zip(*(shingles(part.column(c), words) for c in ("low_text", "high_text"))):
                shared = len(np.intersect1d(one, other, assume_unique=True))
                alike.append(100 * shared >= round(100 * similarity) * (len(one) + len(other) - shared))
            yield part.select(["low", "high"]).filter(pa.array(alike, pa.bool_()))

    both = (pairs.join(texts.toDF("low", "low_text"), "low").join(texts.toDF("high", "high_text"), "high"))
    return both.select("low", "high", "low_text", "high_text").mapInArrow(run, "low long, high long")


def _unsettled(members: DataFrame, found: DataFrame) -> DataFrame:
    """The buckets whose members are not all in one component, with those components."""
    labelled = (members.join(found, "node", "left")
                .select("bucket", "node", F.coalesce("component", "node").alias("component")))
    mixed = (labelled.groupBy("bucket")
             .agg(F.min("component").alias("a"), F.max("component").alias("b"))
             .filter("a < b").select("bucket"))
    return labelled.join(mixed, "bucket", "left_semi")


def _merged(found: DataFrame, links: DataFrame) -> DataFrame:
    """Components after further links between components (low, high)."""
    more = components(links)
    moved = more.select(F.col("node").alias("component"), F.col("component").alias("moved"))
    renamed = found.join(moved, "component", "left").select(
        "node", F.coalesce("moved", "component").alias("component"))
    return stored(renamed.unionAll(more), "near_duplicate_components")


def _class_components(classes: DataFrame, docs: DataFrame, words: int, similarity: float) -> DataFrame:
    """The component of every class that is linked with another."""
    signatures = classes.select(_SIGNATURE)
    buckets = classes.select("node", "first_id", F.explode("bands").alias("bucket"))
    shared = (buckets.groupBy("bucket").agg(F.min_by("node", "first_id").alias("hub"), F.count("*").alias("n"))
              .filter("n > 1").select("bucket", "hub"))
    members = stored(buckets.select("bucket", "node").join(shared, "bucket"), "near_duplicate_buckets")
    # Each text that may have to be compared in full is fetched once.
    wanted = (classes.join(members.select("node").distinct(), "node", "left_semi")
              .select("node", F.col("first_id").alias("id"), F.col("text_hash").alias("hash")))
    same = F.col("doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("text") == F.col("hash"))
    texts = stored(docs.join(wanted, same).select("node", "text").dropDuplicates(["node"]),
                   "near_duplicate_texts")

    pairs = members.filter("node != hub").select("node", "hub").distinct()
    pairs = (pairs.join(signatures.alias("a"), "node")
             .join(signatures.withColumnRenamed("node", "hub").alias("b"), "hub")
             .filter(_plausible("a", "b", similarity)).select(F.col("hub").alias("low"), F.col("node").alias("high")))
    found = components(_confirmed(pairs, texts, words, similarity))
    members = members.select("bucket", "node")
    for step in HUB_STEPS:
        left = stored(_unsettled(members, found), "near_duplicate_buckets")
        if left.isEmpty():
            break
        nodes = left.select("node").distinct()
        parity = _parity_sketches(texts.join(nodes, "node", "left_semi"), words)
        known = left.join(signatures, "node").join(stored(parity, "near_duplicate_parities"), "node")
        hubs = known.filter(F.pmod(F.xxhash64("node"), F.lit(step)) == 0)
        cross = ((F.col("a.bucket") == F.col("b.bucket")) & (F.col("a.component") != F.col("b.component"))
                 & _plausible("a", "b", similarity) & _close("a", "b", similarity))
        # On the last step every member is a hub, and each pair need come up only once.
        cross &= (F.col("a.node") < F.col("b.node")) if step == 1 else F.lit(True)
        pairs = known.alias("a").join(hubs.alias("b"), cross).select(
            F.least("a.node", "b.node").alias("low"), F.greatest("a.node", "b.node").alias("high"))
        links = _confirmed(pairs.distinct(), texts, words, similarity)
        of = left.select("node", "component").distinct()
        links = links.join(of.toDF("low", "one"), "low").join(of.toDF("high", "other"), "high")
        found = _merged(found, links.select(F.least("one", "other").alias("low"),
                                            F.greatest("one", "other").alias("high")))
        members = left.select("bucket", "node")
    return found


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) into components of near duplicates.

    Two documents are linked when the Jaccard similarity of their sets of
    ``words``-word shingles is at least ``similarity`` (in whole hundredths).
    Returns, for every input row, ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest doc_id reachable over links) and ``kept`` (whether doc_id is
    that smallest).  Texts that are null or without words have no shingles and
    are linked with nothing; a text of fewer words than a shingle counts as one
    shingle.  Rows that repeat a doc_id are judged by their own texts.  A row
    without doc_id takes part, but if no other row of its component has an id,
    ``component_id`` is null and the row is kept.  Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    sketches = stored(sketch(docs, words), "near_duplicate_sketches")
    first = F.min_by(F.struct("text_hash", "bands", *_SIGNATURE[1:]), F.coalesce("doc_id", F.lit((1 << 63) - 1)))
    classes = (sketches.filter("n_shingles > 0").groupBy("node")
               .agg(F.min("doc_id").alias("first_id"), first.alias("first"))
               .select("node", "first_id", "first.*"))
    classes = stored(classes, "near_duplicate_classes")
    found = _class_components(classes, docs, words, similarity)

    ids = classes.select("node", "first_id")
    labelled = ids.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = labelled.join(lowest, "component").select("node", "component_id")
    out = sketches.select("doc_id", "n_shingles", "node").join(named, "node", "left")
    component = F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id"),
                      F.col("doc_id").eqNullSafe(component).alias("kept"))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents, by pairs of words."""
    return near_duplicates(scan_table(spark, data_dir, "documents"), words=2)
