"""Dealing rows over as many tasks as they need."""

from __future__ import annotations

from pyspark.sql import DataFrame

#: Rows that one task holds, about; a station's daily rows of many years are far fewer.
ROWS_PER_TASK = 500_000


def spread_by(df: DataFrame, *keys: str) -> DataFrame:
    """Rows dealt by key over a number of tasks that grows with the rows.

    Small rows compress so well that a number chosen by bytes gives tasks of many million rows.
    ``df`` should be a plain table, whose rows are counted from the files' footers.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // ROWS_PER_TASK))
    return df.repartition(tasks, *keys)
