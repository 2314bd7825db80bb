"""Hydrological statistics over the daily flow and level records.

Every job first reduces the raw source rows to one value per station and
day (exact repeated rows collapsed, then the mean of the valid values).  From
there, per-station series are at most one row per day, so windows
partitioned by station stay bounded by the length of the record, not by the
size of the table, however unevenly rows are spread over stations.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.functions.expressions import month_start, nan_to_null, water_year
from tributary.operators.spread import spread_by
from tributary.sources.tables import Tables

STATION = "STATION_NUMBER"


def valid(col: str) -> F.Column:
    """The value when it is neither null nor NaN, else null."""
    return nan_to_null(col)


def daily_values(raw: DataFrame, value_name: str, keep_published: bool = False) -> DataFrame:
    """One value per station-day: the mean of valid Values after collapsing exact repeats.

    The rows are hash-partitioned on (station, day) once; collapsing repeats
    and the per-day mean both run inside those partitions without a second
    exchange.  Days without a valid value are dropped.
    """
    rows = raw.select(STATION, "Date", "Value", "SYMBOL", "pub_status")
    deduped = spread_by(rows, STATION, "Date").dropDuplicates()
    aggs = [F.avg(valid("Value")).alias(value_name)]
    if keep_published:
        aggs.append(F.bool_or(F.col("pub_status") == F.lit("Published")).alias("published"))
    daily = deduped.groupBy(STATION, "Date").agg(*aggs)
    return daily.where(F.col(value_name).isNotNull())


def day_number(col: str = "Date") -> F.Column:
    """Days since 1970-01-01, for range frames over calendar days."""
    return F.unix_date(F.col(col))


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


def monthly_flow_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and month: flow days, mean, min and max daily flow, published days."""
    daily = daily_values(_tables(spark, data_dir).hydro_flow, "flow", keep_published=True)
    return daily.groupBy(STATION, month_start("Date").alias("month")).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("flow").alias("mean_flow"),
        F.min("flow").alias("min_flow"),
        F.max("flow").alias("max_flow"),
        F.count_if(F.coalesce(F.col("published"), F.lit(False))).alias("published_days"))


def annual_peak_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and water year: the peak daily flow and the first day reaching it."""
    daily = daily_values(_tables(spark, data_dir).hydro_flow, "flow")
    peak = F.min(F.struct((-F.col("flow")).alias("neg"), F.col("Date").alias("d")))
    out = daily.groupBy(STATION, water_year("Date").alias("water_year")).agg(
        peak.alias("p"), F.count(F.lit(1)).alias("days"))
    return out.select(STATION, "water_year", (-F.col("p.neg")).alias("peak_flow"),
                      F.col("p.d").alias("peak_date"), "days")


def low_flow_7day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and year: the lowest complete seven-day mean flow and its end date."""
    daily = daily_values(_tables(spark, data_dir).hydro_flow, "flow")
    w = Window.partitionBy(STATION).orderBy(day_number()).rangeBetween(-6, 0)
    rolled = daily.select(STATION, "Date", F.avg("flow").over(w).alias("m"),
                          F.count(F.lit(1)).over(w).alias("n")).where(F.col("n") == 7)
    low = F.min(F.struct(F.col("m").alias("m"), F.col("Date").alias("d")))
    out = rolled.groupBy(STATION, F.year("Date").alias("year")).agg(low.alias("lo"))
    return out.select(STATION, "year", F.col("lo.m").alias("min_7day_mean"),
                      F.col("lo.d").alias("end_date"))


def flow_anomaly_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily flows with their z-score within the station's calendar month; |z| > 3 flagged."""
    daily = daily_values(_tables(spark, data_dir).hydro_flow, "flow")
    w = Window.partitionBy(STATION, F.month("Date"))
    stats = daily.select(STATION, "Date", "flow",
                         F.avg("flow").over(w).alias("m"),
                         F.stddev_samp("flow").over(w).alias("s"),
                         F.count(F.lit(1)).over(w).alias("n"))
    z = (F.col("flow") - F.col("m")) / F.col("s")
    return stats.where((F.col("n") >= 10) & (F.col("s") > 0)).select(
        STATION, "Date", "flow", z.alias("z"), (F.abs(z) > 3).alias("anomalous"))


def _flow_and_level(t: Tables) -> DataFrame:
    flow = daily_values(t.hydro_flow, "flow")
    level = daily_values(t.hydro_level, "level")
    return flow.join(level, [STATION, "Date"], "inner")


def flow_level_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: dates with both flow and level, and their Pearson correlation."""
    both = _flow_and_level(_tables(spark, data_dir))
    out = both.groupBy(STATION).agg(
        F.count(F.lit(1)).alias("n"), F.corr("flow", "level").alias("r"),
        F.var_pop("flow").alias("vf"), F.var_pop("level").alias("vl"))
    constant = (F.col("vf") == 0) | (F.col("vl") == 0)
    return out.where(F.col("n") >= 3).select(
        STATION, "n", F.when(constant, F.lit(None).cast("double")).otherwise(F.col("r")).alias("r"))


def station_coverage_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and month: days with a valid flow over the days in the month."""
    flow = _tables(spark, data_dir).hydro_flow
    out = flow.groupBy(STATION, month_start("Date").alias("month")).agg(
        F.count_distinct(F.when(valid("Value").isNotNull(), F.col("Date"))).alias("days_reported"))
    dim = F.dayofmonth(F.last_day("month")).cast("int")
    return out.select(STATION, "month", "days_reported", dim.alias("days_in_month"),
                      (F.col("days_reported") / dim).alias("coverage"))


def _reported_days(flow: DataFrame) -> DataFrame:
    return flow.where(valid("Value").isNotNull()).select(STATION, "Date").distinct()


def data_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of consecutive unreported days between a station's first and last report."""
    days = _reported_days(_tables(spark, data_dir).hydro_flow)
    w = Window.partitionBy(STATION).orderBy("Date")
    with_prev = days.select(STATION, "Date", F.lag("Date").over(w).alias("prev"))
    gaps = with_prev.where(F.datediff("Date", "prev") > 1)
    return gaps.select(STATION, F.date_add("prev", 1).alias("gap_start"),
                       F.date_sub("Date", 1).alias("gap_end"),
                       (F.datediff("Date", "prev") - 1).cast("int").alias("days"))


# Longest run of missing days that is filled by interpolation.
MAX_FILL_GAP = 7


def gap_fill_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels for short gaps (at most 7 missing days) by straight-line interpolation."""
    level = daily_values(_tables(spark, data_dir).hydro_level, "level")
    w = Window.partitionBy(STATION).orderBy("Date")
    pairs = level.select(STATION, "Date", "level", F.lag("Date").over(w).alias("d0"),
                         F.lag("level").over(w).alias("v0"))
    span = F.datediff("Date", "d0")
    short = pairs.where((span >= 2) & (span <= MAX_FILL_GAP + 1))
    filled = short.select(
        STATION, "d0", "v0", F.col("Date").alias("d1"), F.col("level").alias("v1"),
        F.explode(F.sequence(F.date_add("d0", 1), F.date_sub("Date", 1))).alias("Date"))
    frac = F.datediff("Date", "d0") / F.datediff("d1", "d0")
    return filled.select(STATION, "Date",
                         (F.col("v0") + (F.col("v1") - F.col("v0")) * frac).alias("level"))


# Recursive digital filter parameter and its companion gain (alpha, (1 + alpha) / 2).
BASEFLOW_ALPHA = 0.925
BASEFLOW_GAIN = 0.9625

def _baseflow_group(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("Date")
    q = pdf["flow"].to_numpy(dtype="float64")
    quick = [0.0] * len(q)
    for i in range(1, len(q)):
        v = BASEFLOW_ALPHA * quick[i - 1] + BASEFLOW_GAIN * (q[i] - q[i - 1])
        quick[i] = min(max(v, 0.0), q[i])
    base = q - pd.Series(quick).to_numpy()
    total = q.sum()
    bfi = float(base.sum() / total) if total != 0 else float("nan")
    return pd.DataFrame({STATION: pdf[STATION].to_numpy(), "Date": pdf["Date"].to_numpy(),
                         "flow": q, "baseflow": base, "bfi": bfi})


def baseflow_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily flow split into baseflow and quickflow with a one-pass recursive filter.

    The filter is sequential in time with clipping, which no window
    aggregate expresses, so each station's daily series (at most one row per
    day) is filtered in one pandas group; stations are spread over tasks.
    """
    daily = daily_values(_tables(spark, data_dir).hydro_flow, "flow")
    schema = f"{STATION} string, Date date, flow double, baseflow double, bfi double"
    return daily.groupBy(STATION).applyInPandas(_baseflow_group, schema)


# Relative rank accuracy of the approximate percentiles: 1 / 10000 of the count.
PERCENTILE_ACCURACY = 10000


def flow_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: flow days and approximate 10th, 50th and 90th percentile daily flows."""
    daily = daily_values(_tables(spark, data_dir).hydro_flow, "flow")
    out = daily.groupBy(STATION).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("flow", [0.1, 0.5, 0.9], PERCENTILE_ACCURACY).alias("p"))
    return out.select(STATION, "n", F.col("p")[0].alias("p10"), F.col("p")[1].alias("p50"),
                      F.col("p")[2].alias("p90"))


# Fewest paired days for a rating curve.
MIN_RATING_SAMPLES = 10


def rating_curve_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: the power law flow = a * level^b fitted by least squares in log space."""
    both = _flow_and_level(_tables(spark, data_dir)).where(
        (F.col("flow") > 0) & (F.col("level") > 0))
    x, y = F.ln("level"), F.ln("flow")
    out = both.groupBy(STATION).agg(
        F.regr_count(y, x).alias("n"), F.regr_slope(y, x).alias("b"),
        F.regr_intercept(y, x).alias("ln_a"), F.regr_r2(y, x).alias("r2"))
    return out.where(F.col("n") >= MIN_RATING_SAMPLES).select(
        STATION, F.exp("ln_a").alias("a"), "b", "n", "r2")


# Daily water temperature above which a site is in exceedance, deg C.
TEMPERATURE_THRESHOLD_C = 15.0


def water_temperature_exceedance(spark: SparkSession, data_dir: str,
                                 threshold: float = TEMPERATURE_THRESHOLD_C) -> DataFrame:
    """Runs of consecutive days whose daily water temperature exceeded the threshold.

    A day's temperature is the largest valid 'Water Temperature' reading of
    the site on that date, whatever the site's name; a missing day ends a
    run.  Runs are found as islands: consecutive dates minus their rank
    within the site's exceeding days are constant along a run.
    """
    readings = _tables(spark, data_dir).sensor_daily.where(
        F.col("Parameter") == "Water Temperature")
    daily = readings.groupBy("station_number", "Date").agg(F.max(valid("Value")).alias("t"))
    hot = daily.where(F.col("t") > F.lit(float(threshold)))
    w = Window.partitionBy("station_number").orderBy("Date")
    island = F.date_sub(F.col("Date"), F.row_number().over(w).cast("int"))
    runs = hot.withColumn("_island", island).groupBy("station_number", "_island").agg(
        F.min("Date").alias("run_start"), F.max("Date").alias("run_end"),
        F.count(F.lit(1)).cast("int").alias("days"), F.max("t").alias("peak"))
    return runs.select("station_number", "run_start", "run_end", "days", "peak")
