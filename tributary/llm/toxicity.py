"""Toxicity of texts by a factorization machine over hashed terms.

A term is a word or the beginning of one, so that inflected forms of an insult share
terms.  Beside a weight for each term, the machine learns a short vector for each; the
products of these vectors weigh every pair of terms in a text.  An insult together with
the mention of a group, or a second insult, thus counts for more than its parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.shingles import mix, slices, text_bytes, word_hashes, word_spans
from tributary.sources.tables import scan_table

#: Labelled documents of either label that a model is fitted on, at most.
SAMPLE_DOCUMENTS = 4096
#: Terms are hashed into so many buckets.
BUCKETS = 1 << 20
#: Lengths in bytes at which the beginning of a longer word is a term of its own.
BEGINNINGS = (4, 5, 6, 7, 8)
#: A term is learned if this many standard errors lie between its shares of toxic and of other documents.
LEAST_CONTRAST = 4.0
FACTORS = 4
THRESHOLD = 0.7

_LETTERS = np.full(256, 32, dtype=np.uint8)
_LETTERS[65:91] = np.arange(65, 91)
_LETTERS[97:123] = np.arange(97, 123)
_LETTERS[128:] = np.arange(128, 256)


def text_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct terms of each text: their buckets and weights in a row, and where each text begins.

    Words are runs of letters, without regard to the case of A to Z.  A word counts once for
    each different word before it, so that repeated lines say no more than one.  A term weighs
    the root of its share in the words so counted.
    """
    data, offsets = text_bytes(texts)
    data = _LETTERS[data]
    starts, ends = word_spans(data, offsets)
    words = word_hashes(data, starts, ends)
    owner = np.searchsorted(offsets, starts, "right") - 1
    before = np.zeros_like(words)
    before[1:] = np.where(owner[1:] == owner[:-1], words[:-1], 0)
    _, one = np.unique(mix(mix(before) + words) + mix(owner.astype(np.uint64)), return_index=True)
    one.sort()
    starts, ends, owner = starts[one], ends[one], owner[one]
    found, of = [words[one] * np.uint64(2)], [owner]
    for size in BEGINNINGS:
        longer = ends - starts > size
        found.append(word_hashes(data, starts[longer], starts[longer] + size) * np.uint64(2) + np.uint64(1))
        of.append(owner[longer])
    key = np.concatenate(of).astype(np.uint64) * np.uint64(BUCKETS) + np.concatenate(found) % np.uint64(BUCKETS)
    key, count = np.unique(key, return_counts=True)
    text = (key // np.uint64(BUCKETS)).astype(np.int64)
    counted = np.bincount(owner, minlength=len(texts))
    weight = np.sqrt(count / counted[text]).astype(np.float32)
    edges = np.searchsorted(text, np.arange(len(texts) + 1))
    return (key % np.uint64(BUCKETS)).astype(np.int32), weight, edges


def telling_terms(bucket: np.ndarray, edges: np.ndarray, label: np.ndarray) -> np.ndarray:
    """The buckets whose share of texts differs clearly between label 1 and label 0."""
    toxic = np.bincount(bucket[np.repeat(label, np.diff(edges)) == 1], minlength=BUCKETS)
    other = np.bincount(bucket, minlength=BUCKETS) - toxic
    ones = max(int(label.sum()), 1)
    zeros = max(len(label) - ones, 1)
    share = (toxic + other) / (ones + zeros)
    error = np.sqrt(share * (1 - share) * (1 / ones + 1 / zeros))
    return np.flatnonzero(np.abs(toxic / ones - other / zeros) > LEAST_CONTRAST * error)


class FactorizationMachine:
    """Log odds from weights of terms and from products of the factors of every pair of terms.

    It is fitted on texts as ``text_terms`` gives them, with a label of 0 or 1 for each.
    """

    def __init__(self, bucket: np.ndarray, weight: np.ndarray, edges: np.ndarray, label: np.ndarray):
        terms = telling_terms(bucket, edges, label)
        self.row = np.full(BUCKETS, -1, dtype=np.int32)
        self.row[terms] = np.arange(len(terms))
        self.bias = 0.0
        self.weight = np.zeros(len(terms))
        self.factor = np.random.default_rng(7).normal(0, 0.1, (len(terms), FACTORS))
        self._fit(*self._known(bucket, weight, edges), label)

    def _known(self, bucket, weight, edges):
        """The learned terms of each text."""
        row = self.row[bucket]
        known = row >= 0
        return row[known], weight[known], np.concatenate([[0], np.cumsum(known)])[edges]

    def _odds(self, row, x, edges):
        """Log odds of each text and the sum of its weighed factors."""
        v = self.factor[row] * x[:, None]
        both = np.concatenate([v, (v * v).sum(axis=1, keepdims=True), (self.weight[row] * x)[:, None]], axis=1)
        until = np.zeros((len(row) + 1, both.shape[1]))
        np.cumsum(both, axis=0, out=until[1:])
        total = until[edges[1:]] - until[edges[:-1]]
        pairs = ((total[:, :-2] ** 2).sum(axis=1) - total[:, -2]) / 2
        return self.bias + total[:, -1] + pairs, total[:, :-2]

    def score(self, bucket: np.ndarray, weight: np.ndarray, edges: np.ndarray) -> np.ndarray:
        """The chance that each text is toxic."""
        odds, _ = self._odds(*self._known(bucket, weight, edges))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))

    def _fit(self, row, x, edges, label, passes: int = 20, batch: int = 64,
             rate: float = 0.3, shrink: float = 1e-4) -> None:
        """Stochastic descent in a fixed random order; a term's steps shrink as they add up."""
        past_weight, past_factor = np.full(self.weight.shape, 1e-6), np.full(self.factor.shape, 1e-6)
        past_bias = 1e-6
        rng = np.random.default_rng(7)
        for low in range(0, passes * len(label), batch):
            if low % len(label) < batch:
                order = rng.permutation(len(label))
            docs = order[np.arange(low, low + batch) % len(label)]
            size = edges[docs + 1] - edges[docs]
            cuts = np.concatenate([[0], np.cumsum(size)])
            at = np.arange(cuts[-1]) + np.repeat(edges[docs] - cuts[:-1], size)
            r, w = row[at], x[at]
            odds, total = self._odds(r, w, cuts)
            miss = 1 / (1 + np.exp(-np.clip(odds, -30, 30))) - label[docs]
            push = np.repeat(miss, size) * w
            pull = push[:, None] * (np.repeat(total, size, axis=0) - self.factor[r] * w[:, None])
            met, which = np.unique(r, return_inverse=True)
            for known, past, part in ((self.weight, past_weight, push), (self.factor, past_factor, pull)):
                step = shrink * known[met]
                np.add.at(step, which, part)
                past[met] += step ** 2
                known[met] -= rate * step / np.sqrt(past[met])
            past_bias += miss.sum() ** 2
            self.bias -= rate * miss.sum() / np.sqrt(past_bias)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: one in three by its doc_id, and those without one."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(True))


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> FactorizationMachine | None:
    """Fit a model on ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) marks and that are not held out.

    At most ``SAMPLE_DOCUMENTS`` documents of either label are taken, picked by a hash of
    their doc_id.  A document that has both labels counts as toxic; a null label is none.
    Without labelled documents there is no model.
    """
    marked = (labels.filter(F.col("toxic").isin(0, 1) & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    drawn = Window.partitionBy("toxic").orderBy(F.xxhash64("doc_id"), "doc_id")
    sample = (marked.withColumn("place", F.row_number().over(drawn))
              .filter(F.col("place") <= SAMPLE_DOCUMENTS).select("doc_id", "toxic"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text")):
            bucket, weight, edges = text_terms(part.column("text"))
            cuts = pa.array(edges, pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("toxic"),
                 pa.ListArray.from_arrays(cuts, pa.array(bucket)), pa.ListArray.from_arrays(cuts, pa.array(weight))],
                ["doc_id", "toxic", "bucket", "weight"])

    # The sample's size is bounded, so it can go to every executor.
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    found = texts.mapInArrow(run, "doc_id long, toxic int, bucket array<int>, weight array<float>").toArrow()
    if not len(found):
        return None
    found = found.sort_by("doc_id").combine_chunks()
    bucket, weight = found["bucket"].combine_chunks(), found["weight"].combine_chunks()
    edges = np.concatenate([[0], np.cumsum(pc.list_value_length(bucket).to_numpy())])
    return FactorizationMachine(bucket.flatten().to_numpy(), weight.flatten().to_numpy(), edges,
                                found["toxic"].to_numpy())


def score_toxicity(docs: DataFrame, model: FactorizationMachine | None) -> DataFrame:
    """Score every row of ``docs`` from its whole text alone.

    Adds ``score``, from 0 to 1, higher for texts that are more likely toxic.  A null or empty
    text gets the score of a text without any learned term; without a model every score is 0.
    All columns are kept, except an earlier one of this name.
    """
    docs = docs.drop("score")
    if model is None:
        return docs.withColumn("score", F.lit(0.0))
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        parts = slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text")
        scores = [sent.value.score(*text_terms(p.column("text"))) for p in parts]
        return pa.array(np.concatenate(scores) if scores else np.zeros(0))

    return docs.withColumn("score", score("text"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from the labelled ones that are not held out."""
    docs = scan_table(spark, data_dir, "documents").select("doc_id", "text")
    found = score_toxicity(docs, learn_toxicity(docs, scan_table(spark, data_dir, "labels")))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
