"""Forecasts of daily flow from the recent flow and the season of a year before.

One linear model for all stations predicts how the mean log flow of the next two weeks
differs from that of the past one.  It is learned from every earlier day on which both are
known, and only from days up to the one that the forecast is made on.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.plans.hydrology import STATION, daily_values
from tributary.session import work_dir
from tributary.sources.tables import Tables, as_date

FORECAST_DAYS = 14
#: Made at the end of this day unless another one is given.
MADE_ON = dt.date(2024, 11, 30)
WEEKS = ("first", "second")


def weekly_levels(daily: DataFrame) -> DataFrame:
    """Per station-day: mean log flows of the weeks around it, and of the same weeks a year before.

    ``week`` and ``month`` end with the day, ``first`` and ``second`` are the two weeks after
    it.  The differences ``turn_first`` and ``turn_second`` are how much those two weeks lay above
    the one before a year ago, 0 where that is not known.
    """
    series = Window.partitionBy(STATION).orderBy(F.unix_date("Date"))

    def mean(start: int, end: int) -> Column:
        return F.avg("level").over(series.rangeBetween(start, end))

    year_ago = mean(-370, -364)
    return daily.select(
        STATION, "Date", F.log1p(F.greatest("flow", F.lit(0.0))).alias("level")).select(
        STATION, "Date", "level", mean(-6, 0).alias("week"), mean(-27, 0).alias("month"),
        mean(1, 7).alias("first"), mean(8, 14).alias("second"),
        F.coalesce(mean(-363, -357) - year_ago, F.lit(0.0)).alias("turn_first"),
        F.coalesce(mean(-356, -350) - year_ago, F.lit(0.0)).alias("turn_second"))


def predicted_week(levels: DataFrame, latest: DataFrame, week: str) -> DataFrame:
    """``latest`` with ``<week>_ahead``, the predicted mean log flow of that week.

    Without an earlier day to learn from, the past week's mean is the prediction.
    """
    inputs = VectorAssembler(outputCol="inputs", inputCols=["last", "longer", "turn"])

    def with_inputs(rows: DataFrame) -> DataFrame:
        return inputs.transform(rows.withColumns({
            "last": F.col("level") - F.col("week"), "longer": F.col("month") - F.col("week"),
            "turn": F.col(f"turn_{week}")}))

    known = levels.where(F.col(week).isNotNull()).withColumn("change", F.col(week) - F.col("week"))
    ahead = f"{week}_ahead"
    if known.isEmpty():
        return latest.withColumn(ahead, F.col("week"))
    model = LinearRegression(featuresCol="inputs", labelCol="change", predictionCol="expected",
                             regParam=1e-4, solver="normal").fit(with_inputs(known))
    found = model.transform(with_inputs(latest))
    return found.withColumn(ahead, F.col("week") + F.col("expected")).select(*latest.columns, ahead)


def forecast_flow(flow: DataFrame, made_on: dt.date | str = MADE_ON) -> DataFrame:
    """Daily flow of every station for the 14 days after ``made_on``: STATION_NUMBER, Date, flow.

    ``flow`` holds raw source rows, of which later ones are not looked at.  A station without a
    valid flow by then has no forecast.  Negative flows count as 0.
    """
    made_on = as_date(made_on)
    daily = daily_values(flow.where(F.col("Date") <= F.lit(made_on)), "flow")
    # Written once for both models and the forecast.
    folder = work_dir(flow.sparkSession, "flow_levels")
    weekly_levels(daily).write.parquet(folder)
    levels = flow.sparkSession.read.parquet(folder)
    newest = levels.groupBy(STATION).agg(F.max_by(F.struct(*levels.columns[1:]), "Date").alias("_row"))
    latest = newest.select(STATION, "_row.*").drop(*WEEKS)
    ahead = reduce(lambda rows, week: predicted_week(levels, rows, week), WEEKS, latest)
    day = F.explode(F.sequence(F.lit(1), F.lit(FORECAST_DAYS))).alias("day")
    # The weeks' means stand for their middle days, 4 and 11; the others lie on the line through them.
    slope = (F.col("second_ahead") - F.col("first_ahead")) / 7
    level = F.col("first_ahead") + slope * (F.col("day") - 4)
    return ahead.select("*", day).select(
        STATION, F.date_add(F.lit(made_on), F.col("day")).alias("Date"),
        F.greatest(F.expm1(level), F.lit(0.0)).alias("flow"))


def flow_forecast(spark: SparkSession, data_dir: str, made_on: dt.date | str = MADE_ON) -> DataFrame:
    """Forecast every station's daily flow for the two weeks after a day."""
    return forecast_flow(Tables(spark, data_dir).hydro_flow, made_on)
