"""Best-fit packing of tokenized documents into training sequences.

Documents in order of length and open sequences in order of their gaps meet in
bulk: every document of a length takes the smallest gap that holds it, conflicts
are settled by rank, the gaps are updated, and the sweep goes on.  Lengths and
gaps are whole numbers up to the capacity, so both sorted orders are held as runs of equal
values.  A sweep over runs does not grow with the corpus; tokenizing, ranking and
placing the documents is spread over all executors.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tributary.llm.ranks import numbered_within, unused
from tributary.llm.shingles import slices, text_bytes, word_hashes, word_spans
from tributary.llm.staging import stored
from tributary.sources.tables import scan_table

CAPACITY = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
#: Words whose ids a Python worker remembers before it starts afresh; each takes about 30 bytes.
REMEMBERED_WORDS = 1 << 18
#: Words that are tokenized in one call, whose answers take far more memory than their ids.
WORDS_AT_ONCE = 2048


class WordEncoder:
    """Token ids of texts under a tokenizer that drops white space and ignores case.

    No token of such a tokenizer reaches over white space, nor from a letter to the
    punctuation beside it, so each distinct word is tokenized once and a text's ids are
    those of its words in a row.  (Apostrophes, and the signs that special tokens are
    written with, stay with their words.)
    """

    LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
    MARK = np.isin(np.arange(256), [*b",.;:!?#%&$*()"])

    def __init__(self, tokenizer: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self._forget()

    def _forget(self) -> None:
        # Hashes in order, and the row of ``ends`` where the ids of each begin.
        self.known = np.zeros(0, dtype=np.uint64)
        self.row = np.zeros(0, dtype=np.int64)
        self.ids = np.array([END_ID], dtype=np.uint32)
        self.ends = np.array([0, 1], dtype=np.int64)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        sizes, flat = [], [self.ids]
        for low in range(0, len(words), WORDS_AT_ONCE):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(
                words[low:low + WORDS_AT_ONCE], add_special_tokens=False)]
            sizes += map(len, found)
            flat.append(np.fromiter((i for ids in found for i in ids), dtype=np.uint32))
        row = np.arange(len(hashes)) + len(self.ends) - 1
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate(flat)
        at = np.searchsorted(self.known, hashes)
        self.known, self.row = np.insert(self.known, at, hashes), np.insert(self.row, at, row)

    def _unknown(self, hashes: np.ndarray) -> np.ndarray:
        """Places of those among ``hashes`` (distinct, in order) that are not remembered."""
        if not len(self.known):
            return np.arange(len(hashes))
        at = np.minimum(np.searchsorted(self.known, hashes), len(self.known) - 1)
        return np.flatnonzero(self.known[at] != hashes)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, an end id after each, and where each begins."""
        data, offsets = text_bytes(texts)
        letter, mark = self.LETTER[data], self.MARK[data]
        cuts = np.zeros(len(data), dtype=bool)
        cuts[1:] = letter[:-1] & mark[1:] | mark[:-1] & letter[1:]
        starts, ends = word_spans(data, offsets, cuts)
        distinct, first, which = np.unique(
            word_hashes(data, starts, ends), return_index=True, return_inverse=True)
        new = self._unknown(distinct)
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self._forget()
            new = np.arange(len(distinct))
        if len(new):
            at = first[new]
            self._learn(distinct[new], [data[a:b].tobytes().decode()
                                        for a, b in zip(starts[at].tolist(), ends[at].tolist())])
        rows = self.row[np.searchsorted(self.known, distinct)][which]
        last = np.searchsorted(starts, offsets[1:])
        rows = np.insert(rows, last, 0)
        sizes = self.ends[rows + 1] - self.ends[rows]
        until = np.cumsum(sizes)
        ids = self.ids[np.arange(until[-1] if len(until) else 0)
                       + np.repeat(self.ends[rows] - until + sizes, sizes)]
        return ids, np.concatenate([[0], until[last + np.arange(len(last))]])


@lru_cache(maxsize=2)
def _encoder(tokenizer: str) -> WordEncoder:
    return WordEncoder(tokenizer)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY,
                 with_ids: bool = True) -> DataFrame:
    """Tokenize ``docs`` (doc_id, text) and cut what exceeds ``capacity`` tokens.

    ``tokenizer`` is the content of a tokenizer file of the kind that drops white
    space and ignores case.  Each document is its text's ids followed by ``END_ID``;
    a null or empty text is the end id alone.  Returns one row per piece: ``doc_id``,
    ``piece`` (from 0), ``start`` (ids of the document before it), ``length``,
    ``ids_crc32`` (of the ids as little-endian 32-bit integers) and, if wanted, the
    ``ids``.  Other columns are ignored.
    """
    sent = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(sent.value)
        for part in (p for b in batches for p in slices(b, "text")):
            ids, edges = encoder.encode(part.column("text"))
            count = -(-np.diff(edges) // capacity)
            owner = np.repeat(np.arange(len(count)), count)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
            begin = edges[owner] + piece * capacity
            end = np.minimum(begin + capacity, edges[owner + 1])
            sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(begin, end)]
            columns = [part.column("doc_id").take(pa.array(owner)), pa.array(piece, pa.int32()),
                       pa.array(piece * capacity), pa.array(end - begin), pa.array(sums, pa.int64())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                edge = pa.array(np.append(begin, len(ids)), pa.int32())
                columns.append(pa.ListArray.from_arrays(edge, pa.array(ids.view(np.int32))))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return docs.select("doc_id", "text").mapInArrow(
        run, schema + (", ids array<int>" if with_ids else ""))


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Place ``counts`` documents of each length into as few sequences as best fit needs.

    Longest first, each document goes to the smallest gap that holds it.  Returns
    (length, rank, documents, sequence, offset): from ``rank`` on, so many documents of
    that length stand at ``offset`` of the sequences from ``sequence`` on, one in each.
    """
    placed, gaps, runs, opened = [], [], {}, 0
    for length in sorted(counts, reverse=True):
        left, rank = counts[length], 0
        while left:
            at = bisect_left(gaps, length)
            if at == len(gaps):
                fresh = -(-left // (capacity // length))
                insort(gaps, capacity)
                runs[capacity] = [(opened, fresh)]
                opened += fresh
                continue
            gap = gaps[at]
            sequence, size = runs[gap].pop()
            taken = min(size, left)
            if taken < size:
                runs[gap].append((sequence + taken, size - taken))
            if not runs[gap]:
                del runs[gap], gaps[at]
            placed.append((length, rank, taken, sequence, capacity - gap))
            rest = gap - length
            if rest:
                if rest not in runs:
                    insort(gaps, rest)
                    runs[rest] = []
                runs[rest].append((sequence, taken))
            left, rank = left - taken, rank + taken
    return placed


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (doc_id, piece, length, ...).

    Lengths run from 1 to ``capacity``.  A sequence's pieces stand without gaps from
    offset 0 and fill at most ``capacity``.  Earlier columns of these names are replaced.
    ``pieces`` is read twice, so it should be a stored table.  An empty table stays empty.
    """
    pieces = pieces.drop("sequence_id", "offset")
    counts = {n: c for n, c in pieces.groupBy("length").agg(F.count("*")).collect()}
    placed = sorted(best_fit(counts, capacity))
    table = np.array(placed, dtype=np.int64).reshape(-1, 5)
    # One number orders places by length, then rank.
    top = max(counts.values(), default=0) + 1
    starts = table[:, 0] * top + table[:, 1]
    rank_name = unused("_rank", pieces.columns)
    ranked = numbered_within(pieces, "length", F.struct("doc_id", "piece"), ["doc_id", "piece"], rank_name)

    # Only lengths and ranks go to Python; ids and other columns stay where they are.
    @F.arrow_udf("sequence_id long, offset long")
    def place(length: pa.Array, rank: pa.Array) -> pa.Array:
        length, rank = length.to_numpy(), rank.to_numpy()
        at = np.searchsorted(starts, length * top + rank, "right") - 1
        return pa.StructArray.from_arrays(
            [pa.array(table[at, 3] + rank - table[at, 1]), pa.array(table[at, 4])], ["sequence_id", "offset"])

    found = unused("_place", ranked.columns)
    return ranked.withColumn(found, place("length", rank_name)).select(
        *pieces.columns, f"{found}.sequence_id", f"{found}.offset")


def read_tokenizer(folder: str | None = None) -> str:
    """The tokenizer file's content, from ``folder`` or the one that TOKENIZER_DIR names."""
    return (Path(folder or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE).read_text()


def packed_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of at most 4096 tokens."""
    docs = scan_table(spark, data_dir, "documents")
    pieces = token_pieces(docs, read_tokenizer(tokenizer_dir), with_ids=False)
    return pack(stored(pieces, "token_pieces"))
