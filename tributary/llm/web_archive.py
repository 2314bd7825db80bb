"""WARC archives with a two-level capture index.

Pages are written as WARC records, one gzip member each, so that any record can be
read by its range.  The index lists captures by reversed-host URL key in compressed
blocks; a sparse directory names the first and last key of each block.  A lookup
searches the directory, reads the blocks that may hold the key, and reads the
records' ranges.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.staging import stored
from tributary.llm.urls import url_key
from tributary.session import work_dir
from tributary.sources.tables import scan_table

#: Payloads below this size are always written in full.
REVISIT_BYTES = 100
ARCHIVE_BYTES = 1 << 30
BLOCK_CAPTURES = 3000
CAPTURE_DATE = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CAPTURES = "url_key string, page_id long, archive string, start long, size long"
_DIRECTORY = "first_key string, last_key string, part string, start long, size long"
_RECORD = {"page_id": pa.int64(), "url": pa.string(), "record_type": pa.string(),
           "refers_to": pa.int64(), "payload_bytes": pa.int64(), "payload_digest": pa.string(),
           "payload": pa.binary()}
_RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
            "payload_digest string, payload binary")


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str,
            refers_to: int | None, revisit: bool) -> bytes:
    """One WARC record; a revisit keeps the headers of the response but not its payload."""
    name = "none" if page_id is None else page_id
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if revisit else http + payload
    fields = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
              f"WARC-Record-ID: <urn:page:{name}>", f"WARC-Date: {CAPTURE_DATE}",
              f"WARC-Payload-Digest: sha256:{digest}",
              "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        fields.append(f"WARC-Target-URI: {json.dumps(url)[1:-1]}")
    if revisit:
        fields += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {REVISIT_PROFILE}"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(raw: bytes) -> tuple:
    """Page id, url, type, page referred to, payload size and digest, payload of a record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    kind = fields["WARC-Type"]
    page = lambda name: int(n) if (n := fields[name][10:-1]) != "none" else None
    url = json.loads(f'"{fields["WARC-Target-URI"]}"') if "WARC-Target-URI" in fields else None
    if kind == "revisit":
        size = int(http.rsplit(b": ", 1)[1])
        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        return page("WARC-Record-ID"), url, kind, page("WARC-Refers-To"), size, digest, None
    digest = hashlib.sha256(payload).hexdigest()
    return page("WARC-Record-ID"), url, kind, None, len(payload), digest, payload


def _part_name(extension: str) -> str:
    """A name of its own for each attempt at a task, so that attempts never share a file."""
    return f"{uuid.uuid4().hex}.{extension}"


def _open_folder(folder: str) -> fs.FileSystem:
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    return fs.SubTreeFileSystem(path, store)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files and return the captures.

    Of pages with the same payload of at least ``REVISIT_BYTES`` bytes, the one with the
    smallest page_id is written in full; the others become revisits of it.  A null
    html is an empty payload.  Rows that repeat a page_id and its payload are all
    written as that page is.  Only files named in the result belong to the archive: a
    lost or repeated task may leave others behind.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    first = (pages.filter(F.octet_length("payload") >= REVISIT_BYTES).groupBy("digest")
             .agg(F.min("page_id").alias("refers_to"), F.count("*").alias("captures"))
             .filter("captures > 1").select("digest", "refers_to"))
    pages = (pages.join(first, "digest", "left")
             .withColumn("revisit", F.coalesce(F.col("page_id") != F.col("refers_to"),
                                               F.col("refers_to").isNotNull())))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = _open_folder(folder)
        name, out, at = None, None, 0
        for batch in batches:
            places = []
            for row in zip(*(c.to_pylist() for c in batch.columns[1:])):
                if out is None or at >= ARCHIVE_BYTES:
                    if out:
                        out.close()
                    name, at = _part_name("warc.gz"), 0
                    out = store.open_output_stream(name, compression=None)
                member = gzip.compress(_record(*row), compresslevel=5, mtime=0)
                out.write(member)
                places.append((name, at, len(member)))
                at += len(member)
            if places:
                columns = [pa.array(c, t) for c, t in zip(zip(*places), [pa.string(), pa.int64(), pa.int64()])]
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns],
                                                 ["url_key", "page_id", "archive", "start", "size"])
        if out:
            out.close()

    rows = pages.select(url_key(F.col("url")).alias("url_key"), "page_id", "url", "payload", "digest",
                        "refers_to", "revisit")
    return stored(rows.mapInArrow(run, _CAPTURES), "captures")


@dataclass(frozen=True)
class CaptureIndex:
    """Where an archive, the blocks of its index, and their directory are."""

    folder: str
    directory: DataFrame


def build_index(captures: DataFrame, folder: str, block_captures: int = BLOCK_CAPTURES) -> CaptureIndex:
    """Write the captures, sorted by key, as compressed blocks in ``folder``, with a directory."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (list(row) for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        part, entries, at = _part_name("index"), [], 0
        block = list(islice(lines, block_captures))
        if not block:
            return
        with _open_folder(folder).open_output_stream(part, compression=None) as out:
            while block:
                raw = zlib.compress("\n".join(map(json.dumps, block)).encode())
                out.write(raw)
                entries.append((block[0][0], block[-1][0], part, at, len(raw)))
                at += len(raw)
                block = list(islice(lines, block_captures))
        yield pa.RecordBatch.from_pandas(pd.DataFrame(
            entries, columns=["first_key", "last_key", "part", "start", "size"]))

    ordered = captures.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    return CaptureIndex(folder, stored(ordered.mapInArrow(run, _DIRECTORY), "capture_directory"))


#: Directory entries that are searched at once.
DIRECTORY_ENTRIES = 200_000


def _directory_parts(directory: DataFrame) -> Iterator[list]:
    """The directory in order, in parts of bounded size."""
    entries = []
    for entry in directory.orderBy("first_key", "last_key").toLocalIterator():
        entries.append(tuple(entry))
        if len(entries) == DIRECTORY_ENTRIES:
            yield entries
            entries = []
    if entries:
        yield entries


def _look_up_part(keys: DataFrame, entries: list[tuple], folder: str, payloads: bool) -> DataFrame:
    """The records of ``keys`` in the index blocks that one part of the directory names."""
    sent = keys.sparkSession.sparkContext.broadcast(entries)

    @F.pandas_udf("array<int>")
    def blocks_of(key: pd.Series) -> pd.Series:
        firsts, lasts = ([e[i] for e in sent.value] for i in (0, 1))
        return pd.Series([list(range(bisect_left(lasts, k), bisect_right(firsts, k))) for k in key])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, files = _open_folder(folder), {}

        def read(name: str, start: int, size: int) -> bytes:
            if name not in files:
                if len(files) == 64:
                    files.pop(next(iter(files))).close()
                files[name] = store.open_input_file(name)
            return files[name].read_at(size, start)

        def wanted() -> Iterator[list]:
            at, lines, starts = None, [], []
            for batch in batches:
                for block, key in zip(*(c.to_pylist() for c in batch.columns)):
                    if block != at:
                        at = block
                        raw = zlib.decompress(read(*sent.value[block][2:]))
                        lines = [json.loads(line) for line in raw.split(b"\n")]
                        starts = [line[0] for line in lines]
                    yield from lines[bisect_left(starts, key):bisect_right(starts, key)]

        out, size = [], 0
        for _, _, archive, start, length in wanted():
            out.append(parse_record(gzip.decompress(read(archive, start, length))))
            size += out[-1][4]
            if not payloads:
                out[-1] = (*out[-1][:-1], None)
            if len(out) == 2000 or size > 1 << 24:
                yield _batch(out)
                out, size = [], 0
        if out:
            yield _batch(out)

    return (keys.select(F.explode(blocks_of("url_key")).alias("block"), "url_key")
            .repartition("block").sortWithinPartitions("block", "url_key").mapInArrow(run, _RECORDS))


def look_up(index: CaptureIndex, keys: DataFrame, payloads: bool = True) -> DataFrame:
    """The records of every capture whose key is in ``keys`` (url_key).

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``, ``payload_bytes``,
    ``payload_digest`` and, if wanted, the ``payload`` (null for revisits).  Repeated keys
    count once; unknown keys find nothing.
    """
    keys = keys.select("url_key").distinct()
    found = keys.sparkSession.createDataFrame([], _RECORDS)
    for entries in _directory_parts(index.directory):
        found = found.unionAll(_look_up_part(keys, entries, index.folder, payloads))
    return found if payloads else found.drop("payload")


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, t in zip(zip(*rows), _RECORD.values())], list(_RECORD))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, then look every one of them up by its url and read it back."""
    pages = scan_table(spark, data_dir, "pages")
    folder = work_dir(spark, "web_archive")
    captures = write_archives(pages, folder)
    records = look_up(build_index(captures, folder), captures, payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
