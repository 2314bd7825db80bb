"""Gather phase: export cleaned station catalogs and daily tables of a window.

Each export is a lazy plan over the source tables (scan, pushed date filter,
projection, at most one join or aggregation) written as CSV with a header.
Catalog snapshots are replaced on every run, even when empty; a daily export
is written only when it has rows, so an empty window keeps the previous file.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.feeds import (
    CLIMATE_DAILY_COLUMNS,
    SENSOR_EXCLUDED_PARAMETERS,
    SENSOR_PARAMETERS,
)
from tributary.functions.expressions import nan_to_null, recode_status, station_id_text
from tributary.operators.reshape import hydro_daily, pivot_parameters
from tributary.plans.params import DateWindow, history_window, latest_date, sync_window
from tributary.session import work_dir
from tributary.sources.files import write_csv_if_nonempty, write_csv_snapshot
from tributary.sources.tables import Tables, scan_date_range

# ---------------------------------------------------------------- transforms


def clean_hydro_catalog(stations: DataFrame) -> DataFrame:
    """Ten catalog columns, HYD_STATUS recoded to STATION_STATUS, NaN as null."""
    return stations.select(
        "STATION_NUMBER", "STATION_NAME",
        recode_status("HYD_STATUS").alias("STATION_STATUS"),
        nan_to_null("DRAINAGE_AREA_GROSS").alias("DRAINAGE_AREA_GROSS"),
        nan_to_null("DRAINAGE_AREA_EFFECT").alias("DRAINAGE_AREA_EFFECT"),
        "RHBN", "REAL_TIME",
        nan_to_null("LONGITUDE").alias("LONGITUDE"),
        nan_to_null("LATITUDE").alias("LATITUDE"),
        nan_to_null("DATUM_ID").alias("DATUM_ID"),
    )


def clean_sensor_catalog(stations: DataFrame) -> DataFrame:
    """Sensor sites with both coordinates present (not null, not NaN)."""
    return stations.where(
        F.col("lat").isNotNull() & ~F.isnan("lat")
        & F.col("long").isNotNull() & ~F.isnan("long"))


def clean_climate_catalog(stations: DataFrame) -> DataFrame:
    """The inventory with the numeric station id as integer text."""
    return stations.withColumn("station_id", station_id_text("station_id"))


def hydro_daily_window(flow: DataFrame, level: DataFrame, window: DateWindow) -> DataFrame:
    """Flow and level of the window in one table (STATION_NUMBER, Date, flow, level, pub_status)."""
    return hydro_daily(scan_date_range(flow, "Date", window.start, window.end),
                       scan_date_range(level, "Date", window.start, window.end))


def sensor_daily_wide(long: DataFrame) -> DataFrame:
    """Long sensor readings as one wide row per station, name and day."""
    wide = pivot_parameters(
        long, keys=["station_number", "station_name", "Date"],
        param_col="Parameter", value_col="Value",
        parameters=SENSOR_PARAMETERS, exclude=SENSOR_EXCLUDED_PARAMETERS)
    return wide.select("station_number", "station_name", F.col("Date").alias("datetime"),
                       "water_level", "water_temperature", "sensor_depth", "pressure")


def sensor_daily_window(long: DataFrame, window: DateWindow) -> DataFrame:
    """The wide sensor rows of the window."""
    return sensor_daily_wide(scan_date_range(long, "Date", window.start, window.end))


def climate_daily_window(daily: DataFrame, window: DateWindow) -> DataFrame:
    """Climate daily rows of the window, all columns unchanged."""
    return scan_date_range(daily, "datetime", window.start, window.end).select(
        *CLIMATE_DAILY_COLUMNS)


# ---------------------------------------------------------------- windows


def hydro_history(t: Tables, start=None, end=None) -> DateWindow:
    return history_window([(t.hydro_flow, "Date"), (t.hydro_level, "Date")], start, end)


def sensor_history(t: Tables, start=None, end=None) -> DateWindow:
    return history_window([(t.sensor_daily, "Date")], start, end)


def climate_history(t: Tables, start=None, end=None) -> DateWindow:
    return history_window([(t.climate_daily, "datetime")], start, end)


def all_sources_latest(t: Tables) -> object:
    return latest_date([(t.hydro_flow, "Date"), (t.hydro_level, "Date"),
                        (t.sensor_daily, "Date"), (t.climate_daily, "datetime")])


# ---------------------------------------------------------------- jobs


@dataclass
class Export:
    name: str
    frame: DataFrame
    path: str
    written: bool


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return out_dir.rstrip("/") if out_dir else work_dir(spark, job)


def export_hydro_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the cleaned hydrometric catalog snapshot and return it."""
    df = clean_hydro_catalog(Tables(spark, data_dir).hydro_stations)
    write_csv_snapshot(df, f"{_out(spark, out_dir, 'export_hydro_catalog')}/hydro_stations.csv")
    return df


def export_sensor_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the sensor site catalog snapshot (sites with coordinates) and return it."""
    df = clean_sensor_catalog(Tables(spark, data_dir).sensor_stations)
    write_csv_snapshot(df, f"{_out(spark, out_dir, 'export_sensor_catalog')}/sensor_stations.csv")
    return df


def export_climate_catalog(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the climate inventory snapshot with integer-text ids and return it."""
    df = clean_climate_catalog(Tables(spark, data_dir).climate_stations)
    write_csv_snapshot(df, f"{_out(spark, out_dir, 'export_climate_catalog')}/climate_stations.csv")
    return df


def export_daily(frame: DataFrame, out: str, name: str) -> Export:
    """Write a daily table to ``<out>/<name>.csv`` if it has rows, and whether it did beside it.

    The rows are computed once: written to shared storage, from which the export is made and the
    caller reads.  ``<out>/<name>_status`` holds one row: export, rows, written.
    """
    spark = frame.sparkSession
    kept = work_dir(spark, "daily_exports", name)
    frame.write.parquet(kept)
    frame = spark.read.parquet(kept)
    written = write_csv_if_nonempty(frame, f"{out}/{name}.csv")
    status = frame.agg(F.lit(name).alias("export"), F.count("*").alias("rows"), F.lit(written).alias("written"))
    status.write.mode("overwrite").parquet(f"{out}/{name}_status")
    return Export(f"export_{name}", frame, f"{out}/{name}.csv", written)


def export_hydro_daily(spark: SparkSession, data_dir: str, start=None, end=None,
                       out_dir: str | None = None) -> DataFrame:
    """Write flow and level of the window (whole history by default) when non-empty."""
    t = Tables(spark, data_dir)
    rows = hydro_daily_window(t.hydro_flow, t.hydro_level, hydro_history(t, start, end))
    return export_daily(rows, _out(spark, out_dir, "export_hydro_daily"), "hydro_daily").frame


def export_sensor_daily(spark: SparkSession, data_dir: str, start=None, end=None,
                        out_dir: str | None = None) -> DataFrame:
    """Write the wide sensor table of the window (whole history by default) when non-empty."""
    t = Tables(spark, data_dir)
    rows = sensor_daily_window(t.sensor_daily, sensor_history(t, start, end))
    return export_daily(rows, _out(spark, out_dir, "export_sensor_daily"), "sensor_daily").frame


def export_climate_daily(spark: SparkSession, data_dir: str, start=None, end=None,
                         out_dir: str | None = None) -> DataFrame:
    """Write the climate rows of the window (whole history by default) when non-empty."""
    t = Tables(spark, data_dir)
    rows = climate_daily_window(t.climate_daily, climate_history(t, start, end))
    return export_daily(rows, _out(spark, out_dir, "export_climate_daily"), "climate_daily").frame


FEED_EXPORTS = {
    "hydro": ("export_hydro_catalog", "export_hydro_daily"),
    "sensor": ("export_sensor_catalog", "export_sensor_daily"),
    "climate": ("export_climate_catalog", "export_climate_daily"),
}


def run_gather(spark: SparkSession, data_dir: str, out_dir: str, window: DateWindow,
               feeds=("hydro", "sensor", "climate")) -> list[Export]:
    """The catalog and daily exports of the given feeds for one window into ``out_dir``."""
    t = Tables(spark, data_dir)
    out = out_dir.rstrip("/")
    wanted = {name for feed in feeds for name in FEED_EXPORTS[feed]}
    catalogs = (
        ("export_hydro_catalog", lambda: clean_hydro_catalog(t.hydro_stations)),
        ("export_sensor_catalog", lambda: clean_sensor_catalog(t.sensor_stations)),
        ("export_climate_catalog", lambda: clean_climate_catalog(t.climate_stations)),
    )
    dailies = (
        ("export_hydro_daily", lambda: hydro_daily_window(t.hydro_flow, t.hydro_level, window)),
        ("export_sensor_daily", lambda: sensor_daily_window(t.sensor_daily, window)),
        ("export_climate_daily", lambda: climate_daily_window(t.climate_daily, window)),
    )
    exports = []
    for name, build in catalogs:
        if name in wanted:
            frame, path = build(), f"{out}/{name.removeprefix('export_')}.csv"
            write_csv_snapshot(frame, path)
            exports.append(Export(name, frame, path, True))
    for name, build in dailies:
        if name in wanted:
            exports.append(export_daily(build(), out, name.removeprefix("export_")))
    return exports


def gather_all_feeds(spark: SparkSession, data_dir: str, start=None, end=None,
                     run_date=None, out_dir: str | None = None) -> DataFrame:
    """Entry point of the gather phase: three catalogs and three daily exports.

    Without bounds the window is the 32 dates ending at ``run_date``, which
    defaults to the latest reading in the sources.  Returns one row per
    export with its row count and whether it was written.
    """
    t = Tables(spark, data_dir)
    as_of = run_date if run_date is not None else all_sources_latest(t)
    window = sync_window(as_of, start, end)
    out = _out(spark, out_dir, "gather_all_feeds")
    exports = run_gather(spark, data_dir, out, window)
    rows = [(e.name, e.frame.count(), e.written) for e in exports]
    return spark.createDataFrame(rows, "export string, rows bigint, written boolean")
