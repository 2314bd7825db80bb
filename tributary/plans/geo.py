"""Jobs relating stations of different feeds by distance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.expressions import nan_to_null, station_id_text
from tributary.operators.dedupe import one_copy_per_key
from tributary.operators.spatial import nearest, pairs_within
from tributary.plans.hydrology import daily_values
from tributary.sources.tables import Tables


def _has_coordinates(lat: str, lon: str) -> F.Column:
    return nan_to_null(lat).isNotNull() & nan_to_null(lon).isNotNull()


def hydro_points(t: Tables) -> DataFrame:
    """One located point per hydrometric station (a fixed copy where copies differ)."""
    rows = t.hydro_stations.where(_has_coordinates("LATITUDE", "LONGITUDE")).select(
        "STATION_NUMBER", F.col("LATITUDE").alias("h_lat"), F.col("LONGITUDE").alias("h_lon"))
    return one_copy_per_key(rows, ["STATION_NUMBER"])


def sensor_points(t: Tables) -> DataFrame:
    rows = t.sensor_stations.where(_has_coordinates("lat", "long")).select(
        "station_id", F.col("lat").alias("s_lat"), F.col("long").alias("s_lon"))
    return one_copy_per_key(rows, ["station_id"])


def climate_points(t: Tables) -> DataFrame:
    return t.climate_stations.select(
        station_id_text("station_id").alias("climate_station_id"),
        F.col("latitude_decimal").alias("c_lat"), F.col("longitude_decimal").alias("c_lon"),
    ).where(F.col("climate_station_id").isNotNull() & _has_coordinates("c_lat", "c_lon"))


def nearest_climate_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each located hydrometric station, the nearest climate station and the distance."""
    t = Tables(spark, data_dir)
    return nearest(hydro_points(t), climate_points(t), left_key="STATION_NUMBER",
                   right_key="climate_station_id", left_cols=("h_lat", "h_lon"),
                   right_cols=("c_lat", "c_lon"))


# Largest distance between a sensor site and a hydrometric station compared.
COLOCATED_RADIUS_KM = 10.0


def colocated_level_comparison(spark: SparkSession, data_dir: str,
                               radius_km: float = COLOCATED_RADIUS_KM) -> DataFrame:
    """Daily levels of sensor sites against hydrometric stations within 10 km."""
    t = Tables(spark, data_dir)
    pairs = pairs_within(hydro_points(t), sensor_points(t), radius_km,
                         left_cols=("h_lat", "h_lon"), right_cols=("s_lat", "s_lon")).select(
        "STATION_NUMBER", "station_id", "distance_km")
    hydro_level = daily_values(t.hydro_level, "level")
    sensor_level = t.sensor_daily.where(F.col("Parameter") == "Water Level").groupBy(
        F.col("station_number").alias("station_id"), "Date").agg(
        F.max(nan_to_null("Value")).alias("sensor_level")).where(
        F.col("sensor_level").isNotNull())
    joined = (pairs.join(hydro_level, "STATION_NUMBER")
              .join(sensor_level, ["station_id", "Date"]))
    return joined.groupBy("STATION_NUMBER", "station_id").agg(
        F.first("distance_km").alias("distance_km"),
        F.count(F.lit(1)).alias("n"),
        F.avg(F.col("level") - F.col("sensor_level")).alias("mean_diff"))
