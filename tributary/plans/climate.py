"""Climatological statistics over the daily climate records.

Exact repeated rows are collapsed first where a statistic counts rows.  Per
station series are at most one row per day after that, so windows
partitioned by station are bounded by the record length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.feeds import CLIMATE_DAILY_COLUMNS
from tributary.functions.expressions import month_start, nan_to_null
from tributary.sources.tables import Tables

STATION = "ec_station_id"
DAY = "datetime"


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).climate_daily


def distinct_rows(daily: DataFrame) -> DataFrame:
    """Exact repeated rows collapsed."""
    return daily.select(*CLIMATE_DAILY_COLUMNS).dropDuplicates()


def per_station_day(daily: DataFrame, col: str, alias: str | None = None) -> DataFrame:
    """One value per station-day: the largest valid value of the day's distinct rows."""
    return distinct_rows(daily).groupBy(STATION, DAY).agg(
        F.max(nan_to_null(col)).alias(alias or col))


# Length of the trailing precipitation window in days, the day itself included.
PRECIP_WINDOW_DAYS = 30


def rolling_30day_precip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 30-day precipitation total and reporting days for every station-day."""
    precip = per_station_day(_daily(spark, data_dir), "total_precip", "p")
    w = (Window.partitionBy(STATION).orderBy(F.unix_date(F.col(DAY)))
         .rangeBetween(-(PRECIP_WINDOW_DAYS - 1), 0))
    return precip.select(STATION, DAY, F.sum("p").over(w).alias("precip_30d"),
                         F.count("p").over(w).cast("int").alias("days_30d"))


def climate_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and month: days, mean temperatures, precipitation and degree-day sums."""
    rows = distinct_rows(_daily(spark, data_dir))
    return rows.groupBy(STATION, month_start(DAY).alias("month")).agg(
        F.count_distinct(DAY).alias("days"),
        F.avg(nan_to_null("max_temp")).alias("mean_max"),
        F.avg(nan_to_null("min_temp")).alias("mean_min"),
        F.avg(nan_to_null("mean_temp")).alias("mean_mean"),
        F.sum(nan_to_null("total_precip")).alias("total_precip"),
        F.sum(nan_to_null("heat_deg_days")).alias("heat_deg_days"),
        F.sum(nan_to_null("cool_deg_days")).alias("cool_deg_days"),
        F.count_distinct(F.when(nan_to_null("mean_temp").isNull(), F.col(DAY)))
        .alias("missing_temp_days"))


# Base temperature of growing degree days, deg C.
GDD_BASE_C = 5.0


def growing_degree_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily growing degree days above 5 C and their running sum within each year."""
    temp = per_station_day(_daily(spark, data_dir), "mean_temp", "t")
    gdd = F.when(F.col("t").isNull(), F.lit(None).cast("double")).otherwise(
        F.greatest(F.col("t") - F.lit(GDD_BASE_C), F.lit(0.0)))
    w = (Window.partitionBy(STATION, F.year(DAY)).orderBy(DAY)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    daily = temp.select(STATION, DAY, gdd.alias("gdd"))
    return daily.select(STATION, DAY, "gdd",
                        F.sum(F.coalesce(F.col("gdd"), F.lit(0.0))).over(w).alias("gdd_cum"))


def freeze_thaw_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and month: days crossing zero (max above, min below) and frost days."""
    rows = _daily(spark, data_dir)
    mx, mn = nan_to_null("max_temp"), nan_to_null("min_temp")
    return rows.groupBy(STATION, month_start(DAY).alias("month")).agg(
        F.count_distinct(F.when((mx > 0) & (mn < 0), F.col(DAY))).alias("freeze_thaw_days"),
        F.count_distinct(F.when(mn < 0, F.col(DAY))).alias("frost_days"))


def _first_extreme(value: F.Column, largest: bool) -> F.Column:
    key = -value if largest else value
    return F.min(F.when(value.isNotNull(), F.struct(key.alias("k"), F.col(DAY).alias("d"))))


def climate_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and year: hottest day, coldest night and wettest day, with their dates."""
    rows = _daily(spark, data_dir)
    out = rows.groupBy(STATION, F.year(DAY).alias("year")).agg(
        _first_extreme(nan_to_null("max_temp"), True).alias("hot"),
        _first_extreme(nan_to_null("min_temp"), False).alias("cold"),
        _first_extreme(nan_to_null("total_precip"), True).alias("wet"))
    return out.select(
        STATION, F.col("year").cast("int").alias("year"),
        (-F.col("hot.k")).alias("hottest"), F.col("hot.d").alias("hottest_date"),
        F.col("cold.k").alias("coldest"), F.col("cold.d").alias("coldest_date"),
        (-F.col("wet.k")).alias("wettest"), F.col("wet.d").alias("wettest_date"))


def snow_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station and snow season (1 July to 30 June): first and last covered day, days covered."""
    rows = _daily(spark, data_dir).where(nan_to_null("snow_on_grnd") > 0)
    season = (F.year(DAY) - F.when(F.month(DAY) < 7, 1).otherwise(0)).cast("int")
    return rows.groupBy(STATION, season.alias("season")).agg(
        F.min(DAY).alias("first_cover"), F.max(DAY).alias("last_cover"),
        F.count_distinct(DAY).alias("cover_days"))


# Share of station-days drawn for review.
SAMPLE_FRACTION = 0.01
# Resolution of the hash-based draw.
SAMPLE_BUCKETS = 1_000_000


def sample_station_days(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A reproducible 1% sample of station-days for manual review.

    Each (station, day) is kept when a hash of (seed, station, day) falls in
    the first 1% of its range, so the draw depends on nothing else: reruns
    give the same sample and new stations do not change the others.
    """
    rows = distinct_rows(_daily(spark, data_dir))
    bucket = F.pmod(F.xxhash64(F.lit(int(seed)), F.col(STATION), F.col(DAY)),
                    F.lit(SAMPLE_BUCKETS))
    kept = rows.where(bucket < F.lit(int(SAMPLE_FRACTION * SAMPLE_BUCKETS)))
    return kept.select(STATION, DAY, "max_temp", "min_temp", "total_precip")


# Smallest segment on either side of a change point, in days.
MIN_SEGMENT_DAYS = 30
# Smallest shift of the mean, deg C, and smallest t statistic reported as a change.
MIN_SHIFT_C = 0.5
MIN_T_STAT = 4.0


def climate_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most likely shift in each station's daily mean temperature.

    Each station's series is compared with the mean of all other stations
    on the same day, which removes the seasonal cycle and the weather that
    stations share; a sensor move or a new screen shows as a step in that
    difference.  The split maximising the CUSUM statistic
    |S_k - k * S_n / n| of the difference series is the candidate change
    point; it is flagged when the shift of the mean is large and the
    two-sample t statistic is high.  A step at one station moves the others'
    reference by 1/(n-1) of its size, so a network of a few dozen stations
    keeps it below the reporting threshold.  The regional mean is one
    aggregate per day; everything else is window aggregates over a
    station's daily series.

    Every station is returned, with ``days``, the number of days compared.
    One with too few days to judge has nulls in all other columns.
    """
    daily = _daily(spark, data_dir)
    temp = per_station_day(daily, "mean_temp", "t").where(F.col("t").isNotNull())
    regional = temp.groupBy(DAY).agg(F.sum("t").alias("_sum"), F.count("t").alias("_n"))
    diffs = temp.join(regional, DAY).where(F.col("_n") > 1).select(
        STATION, DAY, (F.col("t") - (F.col("_sum") - F.col("t")) / (F.col("_n") - 1)).alias("a"))
    ordered = Window.partitionBy(STATION).orderBy(DAY)
    running = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(STATION)
    cum = diffs.select(
        STATION, DAY, "a",
        F.row_number().over(ordered).alias("k"),
        F.sum("a").over(running).alias("s_k"),
        F.sum(F.col("a") * F.col("a")).over(running).alias("q_k"),
        F.count(F.lit(1)).over(whole).alias("n"),
        F.sum("a").over(whole).alias("s_n"),
        F.sum(F.col("a") * F.col("a")).over(whole).alias("q_n"),
        F.lead(DAY).over(ordered).alias("next_day"))
    eligible = ((F.col("k") >= MIN_SEGMENT_DAYS)
                & (F.col("n") - F.col("k") >= MIN_SEGMENT_DAYS))
    stat = F.abs(F.col("s_k") - F.col("k") * F.col("s_n") / F.col("n"))
    best = cum.groupBy(STATION).agg(F.count(F.lit(1)).alias("days"), F.max(F.when(eligible, F.struct(
        stat.alias("cusum"), F.col("next_day").alias("change_date"), "k", "n", "s_k", "s_n",
        "q_k", "q_n"))).alias("b"))
    best = daily.select(STATION).where(F.col(STATION).isNotNull()).distinct().join(best, STATION, "left")
    k, n = F.col("b.k"), F.col("b.n")
    before = F.col("b.s_k") / k
    after = (F.col("b.s_n") - F.col("b.s_k")) / (n - k)
    sse = (F.col("b.q_k") - k * before * before) + (
        (F.col("b.q_n") - F.col("b.q_k")) - (n - k) * after * after)
    sd = F.sqrt(F.greatest(sse, F.lit(0.0)) / (n - 2))
    t_stat = (after - before) / (sd * F.sqrt(F.lit(1.0) / k + F.lit(1.0) / (n - k)))
    return best.select(
        STATION, F.col("b.change_date").alias("change_date"),
        before.alias("mean_before"), after.alias("mean_after"),
        (after - before).alias("shift"), k.alias("days_before"),
        (n - k).alias("days_after"), t_stat.alias("t_stat"),
        ((F.abs(after - before) >= MIN_SHIFT_C) & (F.abs(t_stat) >= MIN_T_STAT))
        .alias("shift_detected"), F.coalesce("days", F.lit(0)).alias("days"))
