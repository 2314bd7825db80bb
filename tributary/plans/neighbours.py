"""Comparing climate stations with those around them, and gauges with the rain around them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.expressions import EARTH_RADIUS_KM, month_start, nan_to_null
from tributary.operators.dedupe import one_copy_per_key
from tributary.operators.spatial import chord_for, nearest, with_cell, with_cells_in_reach
from tributary.plans.climate import DAY, STATION, distinct_rows
from tributary.plans.geo import climate_points
from tributary.plans.hydrology import STATION as GAUGE
from tributary.plans.hydrology import daily_values
from tributary.session import work_dir
from tributary.sources.tables import Tables

#: Stations that a temperature is compared with, and how many of them must report that day.
NEIGHBOURS = 5
LEAST_REPORTING = 3
#: Degrees by which a temperature may depart; off the measuring grid, so that rounding decides nothing.
LARGEST_DEVIATION = 10.01
#: Rain gauges up to this distance count for a catchment, weighted by the inverse square of it.
RAIN_RADIUS_KM = 100.0
NEAREST_KM = 1.0
#: Gauges are grouped in cells this many radii wide; wider ones copy less rain and weigh more pairs.
CELL_REACHES = 3
#: Pairs of a gauge and a station whose distance is held at once.
PAIRS_AT_ONCE = 1 << 21


def mean_per_day(daily: DataFrame, measure: str, name: str) -> DataFrame:
    """One value per climate station and day: the mean of its valid values, repeated rows counted once."""
    return distinct_rows(daily).groupBy(STATION, DAY).agg(F.avg(nan_to_null(measure)).alias(name)).where(
        F.col(name).isNotNull())


def median_of(values: Column) -> Column:
    """The median of an array of numbers: the middle one, or the mean of the middle two."""
    ordered, size = F.array_sort(values), F.size(values)
    return (F.get(ordered, F.floor((size - 1) / 2).cast("int")) + F.get(ordered, F.floor(size / 2).cast("int"))) / 2


def neighbour_temperature_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily temperatures against the median of the five nearest stations, and which ones stand out.

    What a station always differs by (its height, say) is taken off: ``deviation`` is the
    difference less the median of all its differences.  Days on which fewer than three
    neighbours report are left out.
    """
    t = Tables(spark, data_dir)
    folder = work_dir(spark, "daily_temperatures")
    mean_per_day(t.climate_daily, "mean_temp", "temperature").write.parquet(folder)
    temperatures = spark.read.parquet(folder)
    located = one_copy_per_key(climate_points(t), ["climate_station_id"]).select(
        F.col("climate_station_id").alias(STATION), "c_lat", "c_lon").join(
        temperatures.select(STATION).distinct(), STATION, "left_semi")
    # The search reads the stations once per ring.
    located.write.parquet(f"{folder}-stations")
    located = spark.read.parquet(f"{folder}-stations")
    others = located.toDF("neighbour", "n_lat", "n_lon")
    around = nearest(located, others, left_key=STATION, right_key="neighbour", left_cols=("c_lat", "c_lon"),
                     right_cols=("n_lat", "n_lon"), exclude_same_key=True, count=NEIGHBOURS)
    reported = around.join(temperatures.toDF("neighbour", DAY, "nearby"), "neighbour").groupBy(STATION, DAY).agg(
        F.collect_list("nearby").alias("nearby")).where(F.size("nearby") >= LEAST_REPORTING)
    compared = temperatures.join(reported, [STATION, DAY]).select(
        STATION, DAY, "temperature", (F.col("temperature") - median_of(F.col("nearby"))).alias("difference"))
    usual = compared.groupBy(STATION).agg(F.median("difference").alias("usual"))
    deviation = F.col("difference") - F.col("usual")
    return compared.join(usual, STATION).select(
        STATION, DAY, "temperature", "difference", deviation.alias("deviation"),
        (F.abs(deviation) > LARGEST_DEVIATION).alias("suspect"))


def _unit_points(rows: pa.Table) -> np.ndarray:
    """The points of ``lat`` and ``lon`` on the unit sphere, one per row."""
    lat, lon = (np.radians(rows[c].to_numpy()) for c in ("lat", "lon"))
    return np.column_stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)])


def _by_day(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The values of each row by day of the month, 0 where it has none, and whether it has one."""
    days, values = (rows[c].combine_chunks() for c in ("days", "values"))
    at = pc.list_parent_indices(days).to_numpy(), pc.list_flatten(days).to_numpy() - 1
    amount, known = np.zeros((len(rows), 31)), np.zeros((len(rows), 31))
    amount[at], known[at] = pc.list_flatten(values).to_numpy(), 1
    return amount, known


def _month_of_cell(key: tuple, gauges: pa.Table, stations: pa.Table) -> pa.Table:
    """Monthly sums of the gauges of one cell, with the rain of the stations in and around it."""
    days, runoff_mm, precip_mm = (np.zeros(len(gauges)) for _ in range(3))
    if len(gauges) and len(stations):
        runoff, reported = _by_day(gauges)
        rain = np.hstack(_by_day(stations))
        here, there = _unit_points(gauges), _unit_points(stations)
        step = max(1, PAIRS_AT_ONCE // len(stations))
        for low in range(0, len(gauges), step):
            part = slice(low, low + step)
            chord = np.sqrt(sum((here[part, None, k] - there[None, :, k]) ** 2 for k in range(3)))
            near = np.nonzero(chord <= 1.001 * chord_for(RAIN_RADIUS_KM))
            km = 2 * EARTH_RADIUS_KM * np.arcsin(chord[near] / 2)
            weight = np.zeros_like(chord)
            weight[near] = np.where(km <= RAIN_RADIUS_KM, 1 / np.maximum(km, NEAREST_KM) ** 2, 0)
            amount, total = np.hsplit(weight @ rain, 2)
            both = (total > 0) & (reported[part] > 0)
            days[part] = both.sum(axis=1)
            runoff_mm[part] = np.where(both, runoff[part], 0).sum(axis=1)
            precip_mm[part] = np.divide(amount, total, out=np.zeros_like(total), where=both).sum(axis=1)
    rows = pa.table({GAUGE: gauges[GAUGE], "month": gauges["month"], "days": pa.array(days.astype(np.int64)),
                     "runoff_mm": pa.array(runoff_mm), "precip_mm": pa.array(precip_mm)})
    return rows.filter(pc.greater(rows["days"], 0))


def _months(daily: DataFrame, key: str, day: str, value: str) -> DataFrame:
    """One row per station and month: the days that have a value, and their values."""
    return daily.groupBy(key, month_start(day).alias("month")).agg(
        F.collect_list(F.dayofmonth(day).cast("byte")).alias("days"), F.collect_list(value).alias("values"))


def monthly_water_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runoff depth of each gauged catchment per month against the precipitation around its gauge.

    The rain of a day at a gauge comes from all climate stations within 100 km that report.  Only
    days with both count.  Gauges without a position or a drainage area are left out.  Stations
    are sent to the cells of the gauges they may count for, a month at a time, and weighted
    there: pairs of gauges and stations, which grow with the square of their density, are never stored.
    """
    t = Tables(spark, data_dir)
    catalog = t.hydro_stations.select(
        GAUGE, nan_to_null("LATITUDE").alias("lat"), nan_to_null("LONGITUDE").alias("lon"),
        nan_to_null("DRAINAGE_AREA_GROSS").alias("area")).where("area > 0").dropna()
    reach = chord_for(RAIN_RADIUS_KM)
    gauges = with_cell(one_copy_per_key(catalog, [GAUGE]), "lat", "lon", CELL_REACHES * reach)
    runoff = daily_values(t.hydro_flow, "flow").join(gauges.select(GAUGE, "area"), GAUGE).select(
        GAUGE, "Date", (F.col("flow") * 86.4 / F.col("area")).alias("runoff"))
    measured = _months(runoff, GAUGE, "Date", "runoff").join(gauges.drop("area"), GAUGE)

    stations = one_copy_per_key(climate_points(t), ["climate_station_id"]).toDF(STATION, "lat", "lon")
    around = with_cells_in_reach(stations, "lat", "lon", CELL_REACHES * reach, 1.001 * reach).join(
        gauges.select("cell").distinct(), "cell", "left_semi")
    rain = _months(mean_per_day(t.climate_daily, "total_precip", "precip"), STATION, DAY, "precip").join(
        around, STATION)
    sums = measured.groupBy("cell", "month").cogroup(rain.groupBy("cell", "month")).applyInArrow(
        _month_of_cell, f"{GAUGE} string, month date, days long, runoff_mm double, precip_mm double")
    return sums.withColumn("ratio", F.when(F.col("precip_mm") != 0, F.col("runoff_mm") / F.col("precip_mm")))
