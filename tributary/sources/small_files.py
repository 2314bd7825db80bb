"""Many small text files, one per key, written and read by tasks.

Spark's writers commit every file on the driver, and its readers list them all there.  For
hundreds of thousands of small files that takes longer than the work itself, so here each task
writes, lists and reads its own files.  Folders are named as Spark names partitions.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from itertools import groupby
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NO_VALUE = "__HIVE_DEFAULT_PARTITION__"
#: Text that a task passes on at once, about.
BATCH_CHARS = 1 << 22


def open_folder(folder: str) -> fs.FileSystem:
    store, path = fs.FileSystem.from_uri(folder)
    return fs.SubTreeFileSystem(path, store)


def partition_folder(name: str, value) -> str:
    """``name=value`` with the characters escaped that Spark escapes in a partition's folder."""
    text = "" if value is None else str(value)
    escaped = re.sub(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", text)
    return f"{name}={escaped or NO_VALUE}"


def write_file_per_key(rows: DataFrame, root: str, extension: str, header: str = "") -> None:
    """Write the last column's lines, one file for each value of the other columns.

    A file appears under its name once it is complete; a repeated task replaces it.
    """
    keys = rows.columns[:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = open_folder(root)
        lines = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for values, group in groupby(lines, key=lambda row: row[:-1]):
            folder = "/".join(map(partition_folder, keys, values))
            store.create_dir(folder, recursive=True)
            part = f"{folder}/.{uuid.uuid4().hex}"
            with store.open_output_stream(part, compression=None, buffer_size=1 << 16) as out:
                out.write(header.encode())
                for row in group:
                    out.write(f"{row[-1]}\n".encode())
            store.move(part, f"{folder}/part-0.{extension}")
        yield from ()

    dealt = rows.repartition(*keys).sortWithinPartitions(*keys)
    dealt.mapInArrow(run, "written long").write.format("noop").mode("overwrite").save()


def _visible(store: fs.FileSystem, folder: str, kind: fs.FileType) -> list[fs.FileInfo]:
    """The files or folders in a folder, without hidden ones and markers."""
    found = store.get_file_info(fs.FileSelector(folder, allow_not_found=True))
    return [f for f in found if f.type == kind and f.base_name[0] not in "._"]


def list_files_per_key(spark: SparkSession, root: str, keys: list[str]) -> DataFrame:
    """The files below ``root``: the values of their folders as text, ``path`` and ``modified``.

    Each level of folders is dealt over the tasks, which list the next one.  A missing
    root has no files.
    """
    root = root.rstrip("/")

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = open_folder(root)
        for batch in batches:
            names = [f.path for folder in batch.column(0).to_pylist()
                     for f in _visible(store, folder, fs.FileType.Directory) if "=" in f.base_name]
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], ["folder"])

    def list_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = open_folder(root)
        for batch in batches:
            rows = []
            for folder in batch.column(0).to_pylist():
                values = [unquote(part.partition("=")[2]) for part in folder.split("/")]
                rows += [(*(None if v == NO_VALUE else v for v in values), f"{root}/{f.path}", f.mtime_ns // 1000)
                         for f in _visible(store, folder, fs.FileType.File)]
            if rows:
                *texts, modified = zip(*rows)
                yield pa.RecordBatch.from_arrays([*(pa.array(c, pa.string()) for c in texts), pa.array(modified)],
                                                 [*keys, "path", "modified"])

    tasks = 4 * spark.sparkContext.defaultParallelism
    folders = spark.range(0, 1, 1, 1).selectExpr("'' AS folder")
    for _ in keys:
        folders = folders.mapInArrow(list_folders, "folder string").repartition(tasks)
    files = folders.mapInArrow(list_files, ", ".join(f"`{c}` string" for c in [*keys, "path"]) + ", modified long")
    return files.withColumn("modified", F.timestamp_micros("modified"))


def read_files(files: DataFrame, root: str) -> DataFrame:
    """``files`` listed below ``root``, with the ``text`` of each."""
    root = root.rstrip("/")
    names = [*files.columns, "text"]
    at = names.index("path")

    def with_text(batch: pa.RecordBatch, texts: list[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = open_folder(root)
        for batch in batches:
            texts, start, size = [], 0, 0
            for path in batch.column(at).to_pylist():
                with store.open_input_stream(path.removeprefix(f"{root}/")) as source:
                    texts.append(source.read().decode(errors="replace"))
                size += len(texts[-1])
                if size >= BATCH_CHARS:
                    yield with_text(batch.slice(start, len(texts)), texts)
                    start, texts, size = start + len(texts), [], 0
            if texts:
                yield with_text(batch.slice(start), texts)

    return files.mapInArrow(read, files.withColumn("text", F.lit("")).schema)
