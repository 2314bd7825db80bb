"""Language identification by cross-parsing with suffix automata.

For each language a suffix automaton holds a sample of labelled text.  A text is
parsed from left to right into the longest phrases that occur in that sample; the
language that needs the fewest phrases, weighted by the bits it takes to point
into its sample, wins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.llm.ranks import unused
from tributary.llm.shingles import slices
from tributary.sources.tables import scan_table

UNDETERMINED = "und"
#: Labelled documents per language, and symbols taken from each, that a model is fitted on.
SAMPLE_DOCUMENTS = 64
SAMPLE_SYMBOLS = 400
#: Long texts are parsed in stretches of this many symbols, side by side.
STRETCH = 1024
#: Text that is parsed at once, in bytes.
SLICE_BYTES = 1 << 20

_PLANE = 1 << 16


def suffix_automaton(text: np.ndarray) -> list[dict[int, int]]:
    """The transitions of the smallest automaton that accepts every substring of ``text``."""
    steps, link, length = [{}], [-1], [0]
    last = 0
    for symbol in text.tolist():
        new = len(steps)
        steps.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in steps[at]:
            steps[at][symbol] = new
            at = link[at]
        if at >= 0:
            old = steps[at][symbol]
            if length[old] == length[at] + 1:
                link[new] = old
            else:
                copy = len(steps)
                steps.append(dict(steps[old]))
                length.append(length[at] + 1)
                link.append(link[old])
                link[old] = link[new] = copy
                while at >= 0 and steps[at].get(symbol) == old:
                    steps[at][symbol] = copy
                    at = link[at]
        last = new
    return steps


class CrossParser:
    """Phrase counts of texts against the labelled samples of several languages."""

    def __init__(self, samples: dict[str, list[str]]):
        self.languages = sorted(samples)
        letters = sorted({c for texts in samples.values() for t in texts for c in t.lower()
                          if c.isalpha() and ord(c) < _PLANE})
        # Symbol 0 stands for anything between words, 1 for letters of no sample.
        number = {c: i + 2 for i, c in enumerate(letters)}
        every = (chr(i) for i in range(_PLANE))
        self.symbol = np.array(
            [number.get(c.lower(), 1) if c.isalpha() else 0 for c in every], dtype=np.int32)
        self.width = len(letters) + 2
        tables, self.base, self.bits = [], [], []
        for language in self.languages:
            parts = [self.symbols(t)[0][:SAMPLE_SYMBOLS] for t in samples[language]]
            text = np.concatenate(parts)
            self.base.append(sum(len(t) for t in tables))
            self.bits.append(np.log2(len(text) + 2))
            tables.append(self._table(suffix_automaton(text)))
        self.table = np.concatenate(tables)

    def _table(self, steps: list[dict[int, int]]) -> np.ndarray:
        """Next state, already times the width; inverted where a phrase ends and the next begins.

        A symbol that the sample lacks is a phrase of its own: it leads to a further state.
        """
        fresh = np.full(self.width, len(steps) * self.width, dtype=np.int32)
        for symbol, state in steps[0].items():
            fresh[symbol] = state * self.width
        table = np.repeat(~fresh[None, :], len(steps) + 1, axis=0)
        table[0] = fresh
        for row, known in zip(table, steps):
            for symbol, state in known.items():
                row[symbol] = state * self.width
        return table.ravel()

    def symbols(self, *texts: str) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of all texts in a row, each text led by a gap, and where each begins."""
        joined = " " + " ".join(texts)
        points = np.frombuffer(joined.encode("utf-32-le", "replace"), dtype=np.uint32)
        out = self.symbol[np.minimum(points, _PLANE - 1)]
        for i in np.flatnonzero(points >= _PLANE):
            out[i] = int(chr(points[i]).isalpha())
        starts = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
        keep = np.ones(len(out), dtype=bool)
        keep[1:] = (out[1:] != 0) | (out[:-1] != 0)
        keep[starts[:-1]] = True
        return out[keep], np.concatenate([[0], np.cumsum(keep)])[starts]

    def phrases(self, text: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """How many phrases each text needs in each language."""
        pieces = -(-np.diff(starts) // STRETCH)
        owner = np.repeat(np.arange(len(pieces)), pieces)
        turn = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        begin = starts[owner] + turn * STRETCH
        size = np.minimum(begin + STRETCH, starts[owner + 1]) - begin
        order = np.argsort(-size, kind="stable")
        begin, size, owner = begin[order], size[order], owner[order]
        base = np.array(self.base, dtype=np.int64)[:, None]
        state = np.zeros((len(base), len(begin)), dtype=np.int64)
        count = np.ones((len(base), len(begin)), dtype=np.int32)
        for step in range(int(size.max(initial=0))):
            live = int(np.searchsorted(-size, -step, "left"))
            now = self.table[state[:, :live] + (text[begin[:live] + step] + base)]
            ended = now < 0
            count[:, :live] += ended
            state[:, :live] = np.where(ended, ~now, now)
        out = np.zeros((len(base), len(pieces)))
        for row, found in zip(out, count):
            row[:] = np.bincount(owner, weights=found, minlength=len(pieces))
        return out

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The language of each text and the share of probability it takes."""
        text, starts = self.symbols(*texts)
        letters = np.concatenate([[0], np.cumsum(text != 0)])
        spoken = letters[starts[1:]] > letters[starts[:-1]]
        cost = self.phrases(text, starts) * np.array(self.bits)[:, None]
        best = cost.argmin(axis=0)
        ahead = np.minimum(cost - cost.min(axis=0), 60)
        share = 1 / np.exp2(-ahead).sum(axis=0)
        return ([self.languages[b] if s else UNDETERMINED for b, s in zip(best, spoken)],
                np.where(spoken, share, 0.0))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: one in five by its doc_id, and those without one."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def learn_languages(docs: DataFrame) -> CrossParser | None:
    """Fit a model on labelled documents (doc_id, text, lang) that are not held out.

    The sample is at most ``SAMPLE_DOCUMENTS`` documents per language, picked by a
    hash of their doc_id, and ``SAMPLE_SYMBOLS`` symbols of each.  Without labelled
    text there is no model.
    """
    labelled = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
                           & ~held_out(F.col("doc_id")))
    drawn = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    picked = (labelled.select("doc_id", "lang").withColumn("place", F.row_number().over(drawn))
              .filter(F.col("place") <= SAMPLE_DOCUMENTS).select("doc_id", "lang").distinct())
    ids: dict[str, list[int]] = {}
    for doc_id, lang in picked.collect():
        ids.setdefault(lang, []).append(doc_id)
    wanted = [i for found in ids.values() for i in found]
    samples: dict[str, list[str]] = {}
    if wanted:
        head = F.substring("text", 1, 4 * SAMPLE_SYMBOLS).alias("text")
        rows = labelled.filter(F.col("doc_id").isin(wanted)).select("lang", "doc_id", head)
        for lang, _, text in sorted(rows.collect()):
            samples.setdefault(lang, []).append(text)
    samples = {lang: texts[:SAMPLE_DOCUMENTS] for lang, texts in samples.items()}
    return CrossParser(samples) if samples else None


def identify_languages(docs: DataFrame, model: CrossParser | None) -> DataFrame:
    """Predict the language of every row of ``docs`` from its whole text alone.

    Adds ``lang_pred`` (a learned language, or ``und`` if the text is null or has no
    letter, or nothing was learned) and ``score`` (0 to 1; 0 for ``und``).  A tie
    goes to the language first in alphabetical order.  All columns are kept, except
    earlier ones of these two names.
    """
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    docs = docs.drop("lang_pred", "score")
    sent = docs.sparkSession.sparkContext.broadcast(model)

    # Only the answers come back from Python; the texts stay where they are.
    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        found, shares = [], []
        for part in slices(pa.RecordBatch.from_arrays([texts], ["text"]), "text", SLICE_BYTES):
            names, share = sent.value.predict([t or "" for t in part.column("text").to_pylist()])
            found += names
            shares.append(share)
        share = np.concatenate(shares) if shares else np.zeros(0)
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(share)],
                                          ["lang_pred", "score"])

    answer = unused("_answer", docs.columns)
    return docs.withColumn(answer, predict("text")).select(
        *docs.columns, f"{answer}.lang_pred", f"{answer}.score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = scan_table(spark, data_dir, "documents")
    found = identify_languages(docs.select("doc_id", "text"), learn_languages(docs))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
