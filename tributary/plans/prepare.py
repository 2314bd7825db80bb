"""Post phase, first step: typed daily rows of a window limited to known stations.

Two routes give the same rows:

* ``prepare_*_feed`` read the CSV exports of the gather phase back by column
  name with declared types (a missing daily export is empty input; any other
  read or type error fails), normalise missing values and keep only stations
  of the catalog;
* ``prepared_*`` build the same rows straight from the source tables, for
  jobs that run both phases in one plan.

The catalog side of the semi-join is a station catalog; Spark broadcasts it
when its measured size is under the broadcast threshold and falls back to a
shuffled join otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tributary.feeds import CLIMATE_MEASURES, HYDRO_CATALOG_COLUMNS
from tributary.functions.expressions import blank_to_null, nan_to_null
from tributary.plans.gather import (
    clean_climate_catalog,
    clean_hydro_catalog,
    clean_sensor_catalog,
    climate_daily_window,
    climate_history,
    hydro_daily_window,
    hydro_history,
    run_gather,
    sensor_daily_window,
    sensor_history,
)
from tributary.plans.params import DateWindow
from tributary.session import work_dir
from tributary.sources.files import read_csv_typed
from tributary.sources.tables import Tables


def _schema(pairs) -> StructType:
    return StructType([StructField(n, t) for n, t in pairs])


S, D, B, L, DT, TS = StringType(), DoubleType(), BooleanType(), LongType(), DateType(), TimestampNTZType()

HYDRO_CATALOG_SCHEMA = _schema(zip(HYDRO_CATALOG_COLUMNS, [S, S, S, D, D, S, S, D, D, D]))
HYDRO_DAILY_SCHEMA = _schema([("STATION_NUMBER", S), ("Date", DT), ("flow", D), ("level", D),
                              ("pub_status", B)])
SENSOR_CATALOG_SCHEMA = _schema([
    ("station_id", S), ("station_name", S), ("station_url_name", S), ("site_info", S),
    ("start_date", TS), ("end_date", TS), ("water_temperature", B), ("staff_gauge", B),
    ("voltage", B), ("barometric_pressure", B), ("lat", D), ("long", D)])
SENSOR_DAILY_SCHEMA = _schema([
    ("station_number", S), ("station_name", S), ("datetime", DT), ("water_level", D),
    ("water_temperature", D), ("sensor_depth", D), ("pressure", D)])
CLIMATE_CATALOG_SCHEMA = _schema([
    ("name", S), ("province", S), ("climate_id", S), ("station_id", S), ("wmo_id", S),
    ("tc_id", S), ("latitude_decimal", D), ("longitude_decimal", D), ("latitude_dms", D),
    ("longitude_dms", D), ("elevation_m", D), ("first_year", L), ("last_year", L),
    ("hly_first_year", D), ("hly_last_year", D), ("dly_first_year", D), ("dly_last_year", D),
    ("mly_first_year", D), ("mly_last_year", D)])
CLIMATE_DAILY_SCHEMA = _schema(
    [("ec_station_id", S), ("station_name", S), ("datetime", DT)]
    + [p for m, _, _ in CLIMATE_MEASURES for p in ((m, D), (f"{m}_flag", S))])


# ---------------------------------------------------------------- transforms


def keep_known_stations(daily: DataFrame, station_col: str, catalog: DataFrame,
                        catalog_col: str) -> DataFrame:
    """Daily rows whose station id equals a catalog id (exact text; null matches nothing)."""
    ids = catalog.select(F.col(catalog_col).alias(station_col)).where(
        F.col(station_col).isNotNull())
    return daily.join(ids, on=[station_col], how="left_semi")


def normalize_climate_daily(daily: DataFrame) -> DataFrame:
    """Flags '', 'nan' and 'None' to null, NaN measures to null."""
    exprs = {}
    for m, _, _ in CLIMATE_MEASURES:
        exprs[m] = nan_to_null(m)
        exprs[f"{m}_flag"] = blank_to_null(f"{m}_flag")
    return daily.withColumns(exprs)


def normalize_doubles(daily: DataFrame, cols) -> DataFrame:
    return daily.withColumns({c: nan_to_null(c) for c in cols})


def prepared_hydro(t: Tables, window: DateWindow) -> DataFrame:
    daily = hydro_daily_window(t.hydro_flow, t.hydro_level, window)
    return keep_known_stations(daily, "STATION_NUMBER", t.hydro_stations, "STATION_NUMBER")


def prepared_sensor(t: Tables, window: DateWindow) -> DataFrame:
    daily = sensor_daily_window(t.sensor_daily, window)
    return keep_known_stations(daily, "station_number",
                               clean_sensor_catalog(t.sensor_stations), "station_id")


def prepared_climate(t: Tables, window: DateWindow) -> DataFrame:
    daily = normalize_climate_daily(climate_daily_window(t.climate_daily, window))
    return keep_known_stations(daily, "ec_station_id",
                               clean_climate_catalog(t.climate_stations), "station_id")


# ---------------------------------------------------------------- from exported files


def read_hydro_feed(spark: SparkSession, catalog_path: str, daily_path: str) -> DataFrame:
    catalog = read_csv_typed(spark, catalog_path, HYDRO_CATALOG_SCHEMA)
    daily = read_csv_typed(spark, daily_path, HYDRO_DAILY_SCHEMA, missing_ok=True,
                           extra_columns=False)
    daily = normalize_doubles(daily, ["flow", "level"])
    return keep_known_stations(daily, "STATION_NUMBER", catalog, "STATION_NUMBER")


def read_sensor_feed(spark: SparkSession, catalog_path: str, daily_path: str) -> DataFrame:
    catalog = read_csv_typed(spark, catalog_path, SENSOR_CATALOG_SCHEMA)
    daily = read_csv_typed(spark, daily_path, SENSOR_DAILY_SCHEMA, missing_ok=True,
                           extra_columns=False)
    daily = normalize_doubles(daily, ["water_level", "water_temperature", "sensor_depth", "pressure"])
    return keep_known_stations(daily, "station_number", catalog, "station_id")


def read_climate_feed(spark: SparkSession, catalog_path: str, daily_path: str) -> DataFrame:
    catalog = read_csv_typed(spark, catalog_path, CLIMATE_CATALOG_SCHEMA)
    daily = read_csv_typed(spark, daily_path, CLIMATE_DAILY_SCHEMA, missing_ok=True,
                           extra_columns=False)
    return keep_known_stations(normalize_climate_daily(daily), "ec_station_id", catalog,
                               "station_id")


def _exported(spark: SparkSession, data_dir: str, job: str, window: DateWindow,
              out_dir: str | None, feed: str) -> str:
    out = out_dir.rstrip("/") if out_dir else work_dir(spark, job)
    run_gather(spark, data_dir, out, window, feeds=(feed,))
    return out


def prepare_hydro_feed(spark: SparkSession, data_dir: str, start=None, end=None,
                       out_dir: str | None = None) -> DataFrame:
    """Export, then read back the typed hydrometric rows of known stations."""
    window = hydro_history(Tables(spark, data_dir), start, end)
    out = _exported(spark, data_dir, "prepare_hydro_feed", window, out_dir, "hydro")
    return read_hydro_feed(spark, f"{out}/hydro_catalog.csv", f"{out}/hydro_daily.csv")


def prepare_sensor_feed(spark: SparkSession, data_dir: str, start=None, end=None,
                        out_dir: str | None = None) -> DataFrame:
    """Export, then read back the typed wide sensor rows of catalog sites with coordinates."""
    window = sensor_history(Tables(spark, data_dir), start, end)
    out = _exported(spark, data_dir, "prepare_sensor_feed", window, out_dir, "sensor")
    return read_sensor_feed(spark, f"{out}/sensor_catalog.csv", f"{out}/sensor_daily.csv")


def prepare_climate_feed(spark: SparkSession, data_dir: str, start=None, end=None,
                         out_dir: str | None = None) -> DataFrame:
    """Export, then read back the typed climate rows of catalog stations, flags normalised."""
    window = climate_history(Tables(spark, data_dir), start, end)
    out = _exported(spark, data_dir, "prepare_climate_feed", window, out_dir, "climate")
    return read_climate_feed(spark, f"{out}/climate_catalog.csv", f"{out}/climate_daily.csv")


__all__ = [
    "prepare_hydro_feed", "prepare_sensor_feed", "prepare_climate_feed",
    "prepared_hydro", "prepared_sensor", "prepared_climate", "keep_known_stations",
    "read_hydro_feed", "read_sensor_feed", "read_climate_feed", "clean_hydro_catalog",
]
