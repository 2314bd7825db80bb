"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tributary.session import work_dir


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared checkpoint storage and read it back.

    Later steps read the files, so a lost executor costs no recomputation and
    every reader sees the same rows.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
