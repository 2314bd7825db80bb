"""Document fingerprints from prefix polynomial hashes.

The prefix hashes of a text answer whether any two spans are equal in constant
time.  A fingerprint keeps them at cuts that the content itself chooses, so that equal
passages are cut alike wherever they stand.  Cuts are equally dense in texts of any
length, so a changed word costs the same few characters in all of them.  Two fingerprints
are compared by the longest common extensions of equal spans, found by binary search.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.shingles import slices
from tributary.sources.tables import scan_table

PRIME = (1 << 31) - 1
BASES = (1_103_515_245, 1_664_525_017)
INVERSE = pow(BASES[0], -1, PRIME)
#: Code points that decide whether a cut follows them.
WINDOW = 12
#: One place in so many is a cut.
SPACING = 8
#: Chunks between cuts that must be equal in a row: single ones are often mere common words.
ROW = 4
#: Near either end of a text, spans from that end are kept in steps, since a short text has few cuts.
EDGE = 128
EDGE_STEP = 4
#: Ranges of documents in order, one to a task, hold about so many bytes of text.
RANGE_BYTES = 32 << 20
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], dtype=np.uint64)

_EDITED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
           "edited_fingerprint string, near_edited double, near_next double")


def _reduce(x: np.ndarray) -> np.ndarray:
    """Remainders modulo the Mersenne prime, without division."""
    x = (x & PRIME) + (x >> 31)
    x = (x & PRIME) + (x >> 31)
    return np.where(x >= PRIME, x - PRIME, x)


@lru_cache(maxsize=None)
def _remembered_powers(base: int, doublings: int) -> np.ndarray:
    out = np.ones(1, dtype=np.int64)
    for k in range(doublings):
        out = np.concatenate([out, _reduce(out * pow(base, 1 << k, PRIME))])
    return out


def _powers(base: int, doublings: int) -> np.ndarray:
    """The first 2 ** doublings powers; those for very long texts are not kept."""
    return (_remembered_powers if doublings <= 20 else _remembered_powers.__wrapped__)(base, doublings)


def _terms(points: np.ndarray, base: int) -> np.ndarray:
    return _reduce(points * _powers(base, len(points).bit_length())[:len(points)])


def prefix_hashes(points: np.ndarray, base: int) -> np.ndarray:
    """Sums of code point times power of the base over every prefix, modulo the prime."""
    out = np.zeros(len(points) + 1, dtype=np.int64)
    np.cumsum(_terms(points, base), out=out[1:])
    return _reduce(out)


def spans(prefixes: np.ndarray, starts: np.ndarray, hashes_end: np.ndarray, base: int) -> np.ndarray:
    """Hashes of spans, the same wherever a span stands.

    ``prefixes`` and ``hashes_end`` are the prefix hashes where each span begins and ends.
    """
    inverse = _powers(pow(base, -1, PRIME), int(starts.max(initial=0)).bit_length())
    return _reduce(_reduce(hashes_end - prefixes + PRIME) * inverse[starts])


def _steps(at: np.ndarray) -> np.ndarray:
    """Distances between rising places as bytes: as many 255 as fit, then the rest."""
    full, rest = np.divmod(np.diff(at, prepend=0), 255)
    ends = np.cumsum(full + 1)
    out = np.full(int(ends[-1]) if len(ends) else 0, 255, dtype=np.uint8)
    out[ends - 1] = rest
    return out


def fingerprint(text: str) -> str:
    """The text's length, its hashes, its cuts with their prefix hashes, and hashes from both ends."""
    points = np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32).astype(np.int64) + 1
    n = len(points)
    prefix = prefix_hashes(points, BASES[0])
    whole = [int(prefix[-1]), int(_terms(points, BASES[1]).sum()) % PRIME]
    places = np.arange(max(0, n - WINDOW), dtype=np.int64)
    drawn = spans(prefix[:len(places)], places, prefix[WINDOW:WINDOW + len(places)], BASES[0])
    at = places[_reduce(drawn * BASES[1]) % SPACING == 0] + WINDOW
    kept = prefix[at].astype("<u4").tobytes() + _steps(at).tobytes()
    near = np.arange(EDGE_STEP, min(n, EDGE) + 1, EDGE_STEP)
    edges = np.concatenate([prefix[near], spans(prefix[n - near], n - near, prefix[-1:], BASES[0])]).astype("<u4")
    coded = ":".join(base64.b64encode(part).decode() for part in (kept, edges.tobytes()))
    return f"{n}:{len(at)}:{whole[0]:08x}{whole[1]:08x}:{coded}"


class _Cuts:
    """The cuts of a fingerprint, with the ends of the text, and the chunks between them."""

    def __init__(self, kept: str):
        n, count, whole, coded, edges = kept.split(":")
        #: Hashes of ever longer spans from the start, and from the end.
        self.edges = np.frombuffer(base64.b64decode(edges), "<u4").reshape(2, -1)
        raw = base64.b64decode(coded)
        steps = np.frombuffer(raw, dtype=np.uint8, offset=4 * int(count))
        at = np.cumsum(steps, dtype=np.int64)[steps < 255]
        self.at = np.concatenate([[0], at, [int(n)]])
        self.prefix = np.concatenate([[0], np.frombuffer(raw, "<u4", int(count)), [int(whole[:8], 16)]]).astype(np.int64)
        chunks = spans(self.prefix[:-1], self.at[:-1], self.prefix[1:], BASES[0])
        chunks = np.append(chunks + (np.diff(self.at) << 31), [0] * (ROW - 1)).astype(np.uint64)
        self.count = len(self.at) - 1
        #: For each chunk, one number for it and those after it in a row.
        self.rows = sum(chunks[k:k + self.count] * _MIX[k] for k in range(ROW)).tolist()

    def span(self, i: int, k: int) -> tuple[int, int]:
        """Length and hash of the k chunks from the i-th on."""
        begin = int(self.at[i])
        return (int(self.at[i + k]) - begin,
                (int(self.prefix[i + k]) - int(self.prefix[i])) * pow(INVERSE, begin, PRIME) % PRIME)


@lru_cache(maxsize=4)
def _cuts(kept: str) -> _Cuts:
    """The cuts of a fingerprint; in a row of documents each is compared several times."""
    return _Cuts(kept)


def _extension(a: _Cuts, i: int, b: _Cuts, j: int) -> int:
    """How many chunks from i of ``a`` and j of ``b`` on are equal."""
    low, high = 1, min(a.count - i, b.count - j)
    while low < high:
        middle = (low + high + 1) // 2
        if a.span(i, middle) == b.span(j, middle):
            low = middle
        else:
            high = middle - 1
    return low


def _common_edge(a: _Cuts, b: _Cuts, side: int) -> int:
    """How many code points, in steps, are equal from the start (0) or the end (1) of both texts on."""
    size = min(a.edges.shape[1], b.edges.shape[1])
    differing = np.flatnonzero(a.edges[side, :size] != b.edges[side, :size])
    return EDGE_STEP * int(differing[0] if len(differing) else size)


def likeness(one: str, other: str) -> float:
    """The share of two texts that they have in common, by their fingerprints: 0 to 1.

    Equal texts give 1; an empty text has nothing in common with any other.
    """
    if one == other:
        return 1.0
    a, b = _cuts(one), _cuts(other)
    where: dict[int, list[int]] = {}
    for j in reversed(range(b.count)):
        where.setdefault(b.rows[j], []).append(j)
    # What both texts begin or end with is shared however short it is; the chunks between are matched.
    sizes = int(a.at[-1]), int(b.at[-1])
    head = _common_edge(a, b, 0)
    if a.span(0, 1) == b.span(0, 1):
        head = max(head, int(a.at[_extension(a, 0, b, 0)]))
    tail = min(_common_edge(a, b, 1), min(sizes) - head)
    free = (b.at[:-1] >= head) & (b.at[1:] <= sizes[1] - tail)
    shared, i = head + tail, int(np.searchsorted(a.at, head))
    while i < a.count and a.at[i] < sizes[0] - tail:
        found = where.get(a.rows[i])
        while found and not free[found[-1]]:
            found.pop()
        if not found:
            i += 1
            continue
        j = found[-1]
        run = free[j:j + _extension(a, i, b, j)]
        taken = len(run) if run.all() else int(run.argmin())
        run[:taken] = False
        shared += min(int(a.at[i + taken]), sizes[0] - tail) - int(a.at[i])
        i += taken
    return min(1.0, 2 * shared / max(1, sum(sizes)))


def with_successor(docs: DataFrame) -> DataFrame:
    """Deal ``docs`` (doc_id, text) so that each row is followed by the next by doc_id.

    The ids are cut into ranges at ids that occur, each a task of its own: as many as
    there are shuffle partitions, or more where the texts' size calls for it.
    A range's rows stand together in order, and the first row of the next range
    follows them with ``guest`` set; the first range follows the last.  Rows without
    doc_id come first; rows of one doc_id are in the order of their texts.
    """
    lowest = -(1 << 63)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.coalesce("doc_id", F.lit(lowest)).alias("place"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // RANGE_BYTES))
    steps = [k / ranges for k in range(1, ranges)] or [0.5]
    least, inner = docs.agg(F.min("place"), F.percentile_approx("place", steps, 20 * ranges)).first()
    firsts = np.array(sorted({least, *(inner or [])} - {None}), dtype=np.int64)

    @F.pandas_udf("array<int>")
    def ranges_of(place: pd.Series) -> pd.Series:
        own = np.searchsorted(firsts, place, "right") - 1
        leads = firsts[own] == place
        return pd.Series([[o, (o - 1) % len(firsts)] if first else [o]
                          for o, first in zip(own.tolist(), leads)])

    return (docs.select("*", F.posexplode(ranges_of("place")).alias("guest", "range"))
            .repartitionById(len(firsts) or 1, F.col("range")).sortWithinPartitions("range", "guest", "place", "text")
            .select("doc_id", "text", (F.col("guest") == 1).alias("guest"), "range"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text of ``docs`` (doc_id, text), and a version with its end replaced.

    In the edited text the last half of the code points (rounded down) gives way to as many
    from the start of the next document, or all that it has.  Returns ``doc_id``,
    ``n_chars``, ``edited_sha256``, both fingerprints, and the likeness of the
    document's own to the edited text's (``near_edited``) and to the next document's
    (``near_next``).  A null text is empty.  See ``with_successor`` for repeated and
    missing ids.  Other columns are ignored.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for part in (p for b in batches for p in slices(b, "text")):
            yield from zip(*(c.to_pylist() for c in part.columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(),
                 pa.float64()]
        names = [field.split()[0] for field in _EDITED.split(", ")]
        out, last, last_print = [], None, ""
        for row in rows(batches):
            _, text, guest, part = row
            own = fingerprint(text)
            if last is not None and last[3] == part and not last[2]:
                half = len(last[1]) // 2
                edited = last[1][:len(last[1]) - half] + text[:half]
                changed = fingerprint(edited)
                out.append((last[0], len(last[1]), hashlib.sha256(edited.encode()).hexdigest(),
                            last_print, changed, likeness(last_print, changed),
                            likeness(last_print, own)))
            last, last_print = row, own
            if len(out) == 1000:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)
                out = []
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    return with_successor(docs).mapInArrow(run, _EDITED)


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited versions."""
    return edited_fingerprints(scan_table(spark, data_dir, "documents"))
