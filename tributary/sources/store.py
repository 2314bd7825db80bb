"""The target store's tables as immutable snapshots with an append-only manifest.

Plain Parquet has no MERGE and a path cannot be overwritten while it is being
read, so every change is written to a fresh folder and then switched to by
writing one manifest entry.  Readers always see either the old or the new
version, never a half-written one:

* a job that dies while writing leaves a folder the manifest never names;
* a rerun with the same run key overwrites that folder and commits it;
* a rerun after a successful commit finds the key in the manifest and
  returns the committed version instead of writing again.

A version is either a full snapshot or a set of replaced months.  A sync only
changes records of the days in its window, so it writes the complete new
content of those months only, one folder per month, and the manifest entry
names the months it replaces and those that still hold records.  A reader takes
each month from the newest version that replaced it, all in one scan, and every
other month from the last full snapshot.

The first version is the table the store was started from, which is never
written to.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

MANIFEST_SCHEMA = StructType([
    StructField("version", LongType(), False),
    StructField("run_key", StringType(), False),
    StructField("path", StringType(), False),
    StructField("months", ArrayType(StringType()), True),
    StructField("filled", ArrayType(StringType()), True),
])

# Partition column of month-level versions.
MONTH_COL = "_month"


def run_key(*parts) -> str:
    """A stable key for one run, from its job name and parameters."""
    text = json.dumps([str(p) for p in parts])
    return hashlib.sha1(text.encode()).hexdigest()[:16]


def record_month(col: str = "datetime") -> Column:
    """The month ('YYYY-MM') written at the start of a record's ISO datetime text."""
    return F.substring(F.col(col), 1, 7)


def months_between(start: dt.date, end: dt.date) -> list[str]:
    """The months ('YYYY-MM') from the month of ``start`` to that of ``end``."""
    out, y, m = [], start.year, start.month
    while (y, m) <= (end.year, end.month):
        out.append(f"{y:04d}-{m:02d}")
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def in_months(months: list[str], col: str = "datetime") -> Column:
    """Records of the given months; the text range on the raw column reaches the scan."""
    first, last = min(months), max(months)
    y, m = int(last[:4]), int(last[5:7])
    after = f"{y + 1:04d}-01" if m == 12 else f"{y:04d}-{m + 1:02d}"
    return ((F.col(col) >= F.lit(first)) & (F.col(col) < F.lit(after))
            & record_month(col).isin(*months))


class Ledger:
    """An append-only list of finished steps: (key, path) rows in a Parquet folder.

    A step is done once its row is written, which happens only after the
    step's output is completely written.  Each entry is its own subfolder, so
    steps running as concurrent Spark jobs never write into the same folder.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def frame(self) -> DataFrame | None:
        try:
            df = (self.spark.read.schema(MANIFEST_SCHEMA).option("recursiveFileLookup", "true")
                  .parquet(self.path))
            df.columns
            return df
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                return None
            raise

    def done(self, key: str) -> str | None:
        m = self.frame()
        if m is None:
            return None
        row = m.where(F.col("run_key") == key).first()
        return None if row is None else row["path"]

    def mark(self, key: str, path: str, version: int = 0,
             months: list[str] | None = None, filled: list[str] | None = None) -> None:
        entry = self.spark.createDataFrame([(version, key, path, months, filled)], MANIFEST_SCHEMA)
        entry.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/{version:08d}-{key}")


class SnapshotStore:
    """One store table kept as versions under ``root``, starting from ``base_path``.

    ``month_of`` gives a row's month text; month-level commits (record
    tables) need it, tables only ever committed whole do not.
    """

    def __init__(self, spark: SparkSession, root: str, base_path: str,
                 month_of: Callable[[], Column] = record_month):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_path = base_path
        self.manifest_path = f"{self.root}/_manifest"
        self.month_of = month_of

    def _entries(self) -> list:
        """The manifest's rows, oldest first: one small row per commit, read in one job."""
        m = Ledger(self.spark, self.manifest_path).frame()
        return [] if m is None else sorted(m.collect(), key=lambda r: r["version"])

    def _chain(self, entries: list) -> tuple[int, str, list]:
        """(latest version, last full snapshot's path, month-level entries after it)."""
        full, overlays = self.base_path, []
        for row in entries:
            if row["months"] is None:
                full, overlays = row["path"], []
            else:
                overlays.append(row)
        version = int(entries[-1]["version"]) if entries else 0
        return version, full, overlays

    def current(self) -> tuple[int, str]:
        """The latest version number and the path of its last full snapshot."""
        version, full, _ = self._chain(self._entries())
        return version, full

    def read(self) -> DataFrame:
        """The current table: each month from the newest version that replaced it."""
        _, full, overlays = self._chain(self._entries())
        base = self.spark.read.parquet(full)
        if not overlays:
            return base
        newest = {month: (row["path"], month in row["filled"])
                  for row in overlays for month in row["months"]}
        out = base.where(~F.coalesce(self.month_of().isin(*newest), F.lit(False)))
        folders = [f"{path}/{MONTH_COL}={month}" for month, (path, filled) in newest.items() if filled]
        if folders:
            out = out.unionByName(self.spark.read.schema(base.schema).parquet(*folders))
        return out

    def committed_path(self, key: str) -> str | None:
        return next((r["path"] for r in self._entries() if r["run_key"] == key), None)

    def snapshot_path(self, key: str) -> str:
        return f"{self.root}/snapshots/{key}"

    def _check_free(self, path: str, full: str, overlays: list) -> None:
        if path == full or any(r["path"] == path for r in overlays):
            raise ValueError("refusing to overwrite a version being read")

    def _switch(self, key: str, path: str, version: int, months: list[str] | None = None,
                filled: list[str] | None = None) -> None:
        """Name a written version in the manifest, unless another writer took its number."""
        if any(r["version"] >= version for r in self._entries()):
            raise RuntimeError(f"version {version} was committed by another writer; run the job again")
        Ledger(self.spark, self.manifest_path).mark(key, path, version, months, filled)

    def commit(self, df: DataFrame, key: str) -> str:
        """Write ``df`` as a new full snapshot and switch readers to it.

        Idempotent per ``key``: a key already committed is not written again.
        """
        entries = self._entries()
        done = next((r["path"] for r in entries if r["run_key"] == key), None)
        if done is not None:
            return done
        version, full, overlays = self._chain(entries)
        path = self.snapshot_path(key)
        self._check_free(path, full, overlays)
        df.write.mode("overwrite").parquet(path)
        self._switch(key, path, version + 1)
        return path

    def commit_months(self, rows: DataFrame, months: list[str], key: str) -> str:
        """Replace whole months: ``rows`` must hold every record of ``months``.

        Only those months are written, however many they are, before readers are
        switched to them.  Idempotent per ``key``.
        """
        entries = self._entries()
        done = next((r["path"] for r in entries if r["run_key"] == key), None)
        if done is not None:
            return done
        version, full, overlays = self._chain(entries)
        path = self.snapshot_path(key)
        self._check_free(path, full, overlays)
        rows = rows.withColumn(MONTH_COL, self.month_of())
        rows.write.mode("overwrite").partitionBy(MONTH_COL).parquet(path)
        written = self.spark.read.schema(rows.schema).parquet(path).select(MONTH_COL).distinct()
        self._switch(key, path, version + 1, sorted(months), sorted(r[0] for r in written.collect()))
        return path
