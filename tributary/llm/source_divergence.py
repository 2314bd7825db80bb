"""How much the sources of each language differ in the words they use.

Counts of a language's words are laid out as one column per source.  The words are put in
an order in which equal counts stand together, so that each column is a few runs of equal
counts.  Two sources are compared run by run where their runs overlap, and the difference of
a run counts as often as it has words.  All arithmetic is on whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.shingles import slices, text_bytes, word_hashes, word_spans
from tributary.llm.staging import stored
from tributary.sources.tables import scan_table

#: A word is compared if at least so many documents of its language hold it.
LEAST_DOCUMENTS = 10
#: The most telling words that are listed for each source.
TOP_TERMS = 10
#: Shares are whole parts of this number; every count is raised by ``RAISE`` first.
SCALE = 1_000_000_000
RAISE = 2
#: Counts (words times sources) that are compared in one piece, about.
PIECE_CELLS = 1 << 22
#: Text whose words are counted at once, in bytes.
SLICE_BYTES = 1 << 23

_LOWER = np.full(256, 32, dtype=np.uint8)
_LOWER[65:91] = np.arange(97, 123)
_LOWER[97:123] = np.arange(97, 123)
_LOWER[128:] = np.arange(128, 256)


def _word_texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    size = ends - starts
    edges = np.concatenate([[0], np.cumsum(size)])
    at = np.arange(edges[-1]) + np.repeat(starts - edges[:-1], size)
    return pa.LargeStringArray.from_buffers(
        len(size), pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(data[at]))


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word stands in ``docs`` (lang, source, text), and in how many documents.

    Words are runs of letters and of characters beyond ASCII; only A to Z are lower-cased.
    Returns lang, source, word, count and documents; a null text has no words, null in the
    other two columns counts as an empty text.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for b in batches for p in slices(b, "text", SLICE_BYTES)):
            langs, sources = (part.column(c).dictionary_encode() for c in ("lang", "source"))
            code = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
            data, offsets = text_bytes(part.column("text"))
            data = _LOWER[data]
            starts, ends = word_spans(data, offsets)
            words = word_hashes(data, starts, ends)
            doc = np.searchsorted(offsets, starts, "right") - 1
            # Pairs are told apart by whole numbers: sums of hashes are equal for some short words.
            word = np.unique(words, return_inverse=True)[1]
            _, first, count = np.unique(word * len(part) + doc, return_index=True, return_counts=True)
            keys = word[first] * (len(langs.dictionary) * len(sources.dictionary)) + code[doc[first]]
            _, one, which = np.unique(keys, return_index=True, return_inverse=True)
            at = first[one]
            lang, source = (part.column(c).take(pa.array(doc[at])) for c in ("lang", "source"))
            yield pa.RecordBatch.from_arrays(
                [lang, source, _word_texts(data, starts[at], ends[at]).cast(pa.string()),
                 pa.array(np.bincount(which, count, len(one)).astype(np.int64)),
                 pa.array(np.bincount(which, minlength=len(one)))],
                ["lang", "source", "word", "count", "documents"])

    named = docs.select(F.coalesce("lang", F.lit("")).alias("lang"),
                        F.coalesce("source", F.lit("")).alias("source"), "text")
    found = named.mapInArrow(run, "lang string, source string, word string, count long, documents long")
    return found.groupBy("lang", "source", "word").agg(
        F.sum("count").alias("count"), F.sum("documents").alias("documents"))


def _whole_share(count: Column, total: Column, words: Column) -> Column:
    """A raised count's share of all raised counts, in whole parts of ``SCALE``, and one."""
    raised = (count + RAISE).cast("decimal(28,0)") * F.lit(SCALE).cast("decimal(10,0)")
    return 1 + F.call_function("div", raised, (total + RAISE * words).cast("decimal(28,0)"))


def _difference(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def whole_shares(count: np.ndarray, total: int, words: int) -> np.ndarray:
    """``_whole_share`` for arrays: the division in two steps keeps products below 2 ** 63."""
    first, rest = np.divmod((count + RAISE) * 100_000, total + RAISE * words)
    return 1 + first * 10_000 + rest * 10_000 // (total + RAISE * words)


def _compared(key: tuple, counts: pa.Table, groups: pa.Table) -> pa.Table:
    """The summed difference of every two sources over one piece of a language's words."""
    groups = groups.sort_by([("total", "ascending"), ("source", "ascending")]).combine_chunks()
    names = groups["source"].combine_chunks()
    totals, words = groups["total"].to_pylist(), groups["words"][0].as_py()
    word = counts["word"].combine_chunks().dictionary_encode()
    table = np.zeros((len(names), len(word.dictionary)), dtype=np.int64)
    column = pc.index_in(counts["source"].combine_chunks(), names).to_numpy(zero_copy_only=False)
    table[column, word.indices.to_numpy()] = counts["count"].to_numpy()
    # Equal counts stand together, longest for the sources with the fewest words.
    table = table[:, np.lexsort(table[::-1])]
    runs = [np.flatnonzero(np.diff(row, prepend=-1)) for row in table]
    shares = [whole_shares(row[at], total, words) for row, at, total in zip(table, runs, totals)]
    one, other, value = [], [], []
    for i in range(len(names)):
        for j in range(i + 1, len(names)):
            cuts = np.union1d(runs[i], runs[j])
            p = shares[i][np.searchsorted(runs[i], cuts, "right") - 1]
            q = shares[j][np.searchsorted(runs[j], cuts, "right") - 1]
            length = np.diff(cuts, append=table.shape[1])
            one.append(i)
            other.append(j)
            value.append(int(((p - q) ** 2 // (p + q) * length).sum()))
    return pa.table({"lang": pa.array([key[0].as_py()] * len(one), pa.string()),
                     "source": names.take(pa.array(one, pa.int64())),
                     "item": names.take(pa.array(other, pa.int64())), "value": pa.array(value, pa.int64())})


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", place.alias("rank"))


def source_divergence(docs: DataFrame) -> DataFrame:
    """Compare the sources of each language in ``docs`` (lang, source, text).

    Only words that at least ``LEAST_DOCUMENTS`` documents of the language hold are compared.
    Returns lang, source, part, item, value and rank.  Part ``pair`` has every other source of
    the language, the most different first; part ``term`` the ``TOP_TERMS`` words that the source
    uses most above the language's share.  Ties go by item.  A null text, language or source is
    an empty one, repeated rows count each, a language without such words has pairs of value
    0, and an empty table gives no rows.  Other columns are ignored.
    """
    counts = stored(word_counts(docs), "word_counts")
    words = counts.groupBy("lang", "word").agg(
        F.sum("count").alias("lang_count"), F.sum("documents").alias("documents"))
    words = stored(words.filter(F.col("documents") >= LEAST_DOCUMENTS).drop("documents"), "compared_words")
    kept = stored(counts.join(words, ["lang", "word"]), "compared_counts")

    groups = docs.select(F.coalesce("lang", F.lit("")).alias("lang"),
                         F.coalesce("source", F.lit("")).alias("source")).distinct()
    totals = groups.join(kept.groupBy("lang", "source").agg(F.sum("count").alias("total")),
                         ["lang", "source"], "left").fillna(0, "total")
    langs = totals.groupBy("lang").agg(F.count("*").alias("sources")).join(
        words.groupBy("lang").agg(F.count("*").alias("words"), F.sum("lang_count").alias("lang_total")),
        "lang", "left").fillna(0, ["words", "lang_total"])
    pieces = 1 + F.call_function("div", F.col("words") * F.col("sources"), F.lit(PIECE_CELLS))
    totals = stored(totals.join(langs.withColumn("pieces", pieces), "lang"), "source_totals")

    known = kept.join(totals, ["lang", "source"])
    cut = known.select("lang", F.pmod(F.xxhash64("word"), F.col("pieces")).alias("piece"), "source", "word", "count")
    spread = totals.select("lang", F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)).alias("piece"),
                           "source", "total", "words")
    halves = cut.groupBy("lang", "piece").cogroup(spread.groupBy("lang", "piece")).applyInArrow(
        _compared, "lang string, source string, item string, value long")
    halves = stored(halves.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), "source_pairs")
    turned = halves.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")

    p = _whole_share(F.col("count"), F.col("total"), F.col("words"))
    q = _whole_share(F.col("lang_count"), F.col("lang_total"), F.col("words"))
    telling = known.withColumns({"p": p, "q": q}).filter("p > q").select(
        "lang", "source", F.col("word").alias("item"), _difference(F.col("p"), F.col("q")).alias("value"))
    return _ranked(halves.unionByName(turned), "pair").unionByName(
        _ranked(telling, "term").filter(F.col("rank") <= TOP_TERMS))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The differences between the sources of every language in ``documents``."""
    return source_divergence(scan_table(spark, data_dir, "documents"))
