"""Streams over files arriving in shuffled order and batches give the batch result."""

from __future__ import annotations

from tests.compare import diff
from tributary.plans.gather import hydro_daily_window, sensor_daily_window
from tributary.plans.params import DateWindow
from tributary.sources.tables import Tables
from tributary.streaming import jobs

import datetime as dt

ALL = DateWindow(dt.date(1900, 1, 1), dt.date(2100, 1, 1))


def _land_in_chunks(df, folder: str, chunks: int, seed: int) -> None:
    """Write a table as several files whose rows are shuffled across them."""
    from pyspark.sql import functions as F

    tagged = df.withColumn("_c", (F.rand(seed) * chunks).cast("int"))
    for i in range(chunks):
        tagged.where(f"_c = {i}").drop("_c").coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/part-{i:03d}")


def test_hydro_daily_stream_matches_batch_with_restart(spark, odd_dir, scratch):
    t = Tables(spark, odd_dir)
    _land_in_chunks(t.hydro_flow, f"{scratch}/flow", 4, 1)
    _land_in_chunks(t.hydro_level, f"{scratch}/level", 4, 2)
    run = jobs.start_hydro_daily(spark, f"{scratch}/flow/*", f"{scratch}/level/*",
                                 f"{scratch}/out", files_per_trigger=1)
    got = run.changelog.current(spark).toPandas()
    expected = hydro_daily_window(t.hydro_flow, t.hydro_level, ALL).toPandas()
    cols = ["STATION_NUMBER", "Date", "flow", "level", "pub_status"]
    a, b = diff(expected, got, cols)
    assert not a and not b


def test_sensor_pivot_stream_restart_from_checkpoint(spark, odd_dir, scratch):
    t = Tables(spark, odd_dir)
    src = f"{scratch}/src"
    long = t.sensor_daily
    from pyspark.sql import functions as F
    tagged = long.withColumn("_c", (F.rand(3) * 3).cast("int"))
    tagged.where("_c = 0").drop("_c").write.mode("overwrite").parquet(f"{src}/a")
    jobs.start_sensor_pivot(spark, f"{src}/*", f"{scratch}/out", files_per_trigger=1)
    tagged.where("_c > 0").drop("_c").write.mode("overwrite").parquet(f"{src}/b")
    run = jobs.start_sensor_pivot(spark, f"{src}/*", f"{scratch}/out", files_per_trigger=1)
    got = run.changelog.current(spark).toPandas()
    expected = sensor_daily_window(long, ALL).toPandas()
    a, b = diff(expected, got, list(expected.columns))
    assert not a and not b


def test_watermark_closes_days_and_drops_later_rows(spark, scratch):
    import datetime as dt

    schema = "STATION_NUMBER string, Date date, Value double, SYMBOL string, pub_status string"
    first = [("A", dt.date(2024, 1, d), 1.0, None, None) for d in range(1, 21)]
    middle = [("C", dt.date(2024, 1, 18), 1.0, None, None)]
    # Arrives two batches after the watermark (latest date minus 7 days) passed 2024-01-05;
    # Spark filters late input with the watermark of the batch before.
    late = [("B", dt.date(2024, 1, 5), 1.0, None, None), ("B", dt.date(2024, 1, 15), 1.0, None, None)]
    for i, rows in enumerate((first, middle, late)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/src/part-{i}")
    run = jobs.start_daily_counts(spark, f"{scratch}/src/*", f"{scratch}/out", files_per_trigger=1)
    got = {r["day"]: r["readings"] for r in spark.read.parquet(run.sink_path).collect()}
    assert got[dt.date(2024, 1, 5)] == 1
    assert max(got) <= dt.date(2024, 1, 13)
    assert dt.date(2024, 1, 15) not in got
