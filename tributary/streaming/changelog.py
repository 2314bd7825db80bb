"""A keyed changelog: the sink of stateful streams whose results are revised.

A streaming aggregation in update mode emits, per micro-batch, the keys whose
result changed, with their complete current result.  ``KeyedChangelog``
writes each micro-batch to its own folder named by the batch id, replacing
that folder if the batch is replayed after a failure, so writes are
idempotent and a restart from the stream's checkpoint neither loses nor
repeats rows.  The current table is the latest version of every key: one
aggregation over the changelog, no global sort.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class KeyedChangelog:
    def __init__(self, root: str, keys: list[str]):
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.path = f"{self.root}/changes"

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch's changed keys (all current rows of each key)."""
        batch.write.mode("overwrite").parquet(f"{self.path}/batch_id={int(batch_id)}")

    def current(self, spark: SparkSession, schema=None) -> DataFrame:
        """The latest version of every key; a key may have several rows per version."""
        try:
            reader = spark.read
            if schema is not None:
                reader = reader.schema(schema)
            changes = reader.option("basePath", self.path).parquet(self.path)
            changes.columns
        except AnalysisException as err:
            if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
                if schema is None:
                    raise
                return spark.createDataFrame([], schema)
            raise
        latest = changes.groupBy(*self.keys).agg(F.max("batch_id").alias("_latest"))
        # Keys may hold nulls (a station name), so they are matched null-safely.
        cond = [changes[k].eqNullSafe(latest[k]) for k in self.keys]
        cond.append(changes["batch_id"] == latest["_latest"])
        return changes.join(latest, cond, "left_semi").drop("batch_id")
