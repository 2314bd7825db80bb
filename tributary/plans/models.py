"""Learned models over the daily flow records.

* ``flow_imputation_model`` predicts a station's missing daily flows from the
  nearest station that has flow and the season, with a per-station log-linear
  regression fitted from aggregated sufficient statistics and checked on
  held-out days.  Days that this cannot reach take the station's own mean flow
  of that calendar month, or of its whole record, so every gap is filled.
* ``station_regime_clustering`` groups stations by the shape of their mean
  annual flow cycle with k-means.

Both fit from per-station aggregates (a handful of sums per station), so the
training data never has to sit in one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.operators.spatial import nearest
from tributary.plans.geo import hydro_points
from tributary.plans.hydrology import STATION, daily_values
from tributary.sources.tables import Tables

# Features of the imputation model: intercept, log neighbour flow, annual harmonics.
FEATURES = ("one", "x_nb", "x_sin", "x_cos")
# One day in this many (by a hash of station and day) is held out of training.
HOLDOUT_EVERY = 10
# Ridge penalty that keeps near-singular systems solvable.
RIDGE = 1e-6
# Fewest training days for a station's regression; with fewer, its own season fills the gaps.
MIN_TRAINING_DAYS = 30


def _season(day: F.Column) -> tuple[F.Column, F.Column]:
    angle = F.lit(2 * math.pi) * F.dayofyear(day) / F.lit(365.25)
    return F.sin(angle), F.cos(angle)


def neighbour_pairs(t: Tables, daily: DataFrame) -> DataFrame:
    """Each located hydrometric station with the nearest other one that has any flow."""
    points = hydro_points(t)
    flowing = daily.where(F.col("flow") > 0).select(STATION).distinct()
    others = points.join(flowing, STATION, "left_semi").select(F.col(STATION).alias("neighbour"), F.col("h_lat").alias("n_lat"),
                           F.col("h_lon").alias("n_lon"))
    return nearest(points, others, left_key=STATION, right_key="neighbour",
                   left_cols=("h_lat", "h_lon"), right_cols=("n_lat", "n_lon"),
                   exclude_same_key=True)


def _design(daily: DataFrame, pairs: DataFrame) -> DataFrame:
    """Days of each station with its neighbour's flow on the same day, as model features."""
    nb = daily.select(F.col(STATION).alias("neighbour"), "Date",
                      F.col("flow").alias("nb_flow")).where(F.col("nb_flow") > 0)
    s, c = _season(F.col("Date"))
    return pairs.select(STATION, "neighbour").join(nb, "neighbour").select(
        STATION, "neighbour", "Date", "nb_flow", F.lit(1.0).alias("one"),
        F.ln("nb_flow").alias("x_nb"), s.alias("x_sin"), c.alias("x_cos"))


def _solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    k = len(FEATURES)
    for stats in batches:
        xtx = stats[[f"xx_{i}_{j}" for i in range(k) for j in range(k)]].to_numpy().reshape(-1, k, k)
        xty = stats[[f"xy_{i}" for i in range(k)]].to_numpy().reshape(-1, k, 1)
        beta = np.linalg.solve(xtx + RIDGE * np.eye(k), xty)[:, :, 0]
        out = pd.DataFrame(beta, columns=[f"b_{f}" for f in FEATURES])
        out.insert(0, STATION, stats[STATION].to_numpy())
        yield out


def fit_imputation(design: DataFrame, targets: DataFrame) -> DataFrame:
    """Per-station coefficients from X'X and X'y sums over the training days."""
    train = design.join(targets, [STATION, "Date"]).where(
        F.pmod(F.xxhash64(STATION, "Date"), F.lit(HOLDOUT_EVERY)) != 0)
    y = F.ln("flow")
    sums = [F.sum(F.col(a) * F.col(b)).alias(f"xx_{i}_{j}")
            for i, a in enumerate(FEATURES) for j, b in enumerate(FEATURES)]
    sums += [F.sum(F.col(a) * y).alias(f"xy_{i}") for i, a in enumerate(FEATURES)]
    stats = train.groupBy(STATION).agg(F.count(F.lit(1)).alias("n"), *sums).where(
        F.col("n") >= MIN_TRAINING_DAYS).drop("n")
    schema = f"{STATION} string, " + ", ".join(f"b_{f} double" for f in FEATURES)
    return stats.mapInPandas(_solve, schema)


def _predict(design: DataFrame, coefs: DataFrame) -> DataFrame:
    log_q = sum((F.col(f) * F.col(f"b_{f}") for f in FEATURES[1:]), F.col("b_one"))
    return design.join(coefs, STATION).withColumn("predicted_flow", F.exp(log_q))


def holdout_skill(design: DataFrame, targets: DataFrame, coefs: DataFrame) -> DataFrame:
    """Per station: held-out days, and R^2 and RMSE of log flow on them."""
    held = _predict(design.join(targets, [STATION, "Date"]).where(
        F.pmod(F.xxhash64(STATION, "Date"), F.lit(HOLDOUT_EVERY)) == 0), coefs)
    err = F.ln("flow") - F.ln("predicted_flow")
    w = held.groupBy(STATION).agg(
        F.count(F.lit(1)).alias("holdout_days"),
        F.sum(err * err).alias("_sse"),
        F.var_pop(F.ln("flow")).alias("_var"))
    return w.select(STATION, "holdout_days",
                    (F.lit(1.0) - F.try_divide("_sse", F.col("holdout_days") * F.col("_var")))
                    .alias("holdout_r2"),
                    F.sqrt(F.col("_sse") / F.col("holdout_days")).alias("holdout_rmse_log"))


def missing_days(daily: DataFrame) -> DataFrame:
    """Days without a flow between each station's first and last reported day."""
    w = Window.partitionBy(STATION).orderBy("Date")
    prev = daily.select(STATION, "Date", F.lag("Date").over(w).alias("prev")).where(
        F.datediff("Date", "prev") > 1)
    return prev.select(STATION, F.explode(F.sequence(F.date_add("prev", 1),
                                                     F.date_sub("Date", 1))).alias("Date"))


def usual_flows(daily: DataFrame) -> DataFrame:
    """Each station's mean flow per calendar month it was observed in, and over its record."""
    monthly = daily.groupBy(STATION, F.month("Date").alias("month")).agg(
        F.avg("flow").alias("month_flow"), F.sum("flow").alias("_sum"), F.count("flow").alias("_n"))
    by_month = F.map_from_entries(F.collect_list(F.struct("month", "month_flow")))
    return monthly.groupBy(STATION).agg(by_month.alias("month_flows"),
                                        (F.sum("_sum") / F.sum("_n")).alias("mean_flow"))


def flow_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """A flow for every missing day of every station, and the method that gave it.

    ``method`` is 'neighbour' (regression on the neighbour's flow that day, with its
    held-out skill), 'month' (the station's mean of that calendar month) or 'record'
    (its mean over all days, where that month was never observed).
    """
    t = Tables(spark, data_dir)
    daily = daily_values(t.hydro_flow, "flow")
    design = _design(daily, neighbour_pairs(t, daily))
    targets = daily.where(F.col("flow") > 0).select(STATION, "Date", "flow")
    coefs = fit_imputation(design, targets)
    skill = holdout_skill(design, targets, coefs)
    predicted = _predict(design, coefs).select(
        STATION, "Date", "neighbour", F.col("predicted_flow").alias("_near")).join(skill, STATION, "left")
    month_flow = F.col("month_flows")[F.month("Date")]
    return (missing_days(daily).join(predicted, [STATION, "Date"], "left")
            .join(usual_flows(daily), STATION)
            .select(STATION, "Date", "neighbour",
                    F.when(F.col("_near").isNotNull(), "neighbour")
                    .when(month_flow.isNotNull(), "month").otherwise("record").alias("method"),
                    F.coalesce("_near", month_flow, "mean_flow").alias("predicted_flow"),
                    "holdout_r2", "holdout_rmse_log"))


# Number of flow regimes.
REGIMES = 4


def monthly_regime(daily: DataFrame) -> DataFrame:
    """Each station's mean flow per calendar month over its mean month (12 values).

    Dry months count as 0.  Months without any reading, and all months of a river that
    was always dry, take 1; ``months_observed`` tells how many had readings.
    """
    usual = usual_flows(daily)
    months = F.map_values("month_flows")
    mean = F.aggregate(months, F.lit(0.0), lambda a, b: a + b) / F.size(months)
    return usual.select(STATION, F.size("month_flows").alias("months_observed"), F.array(*[
        F.coalesce(F.try_divide(F.col("month_flows")[m], mean), F.lit(1.0))
        for m in range(1, 13)]).alias("regime"))


def station_regime_clustering(spark: SparkSession, data_dir: str, k: int = REGIMES,
                              seed: int = 7) -> DataFrame:
    """All stations with flow readings, grouped by the shape of their annual flow cycle."""
    daily = daily_values(Tables(spark, data_dir).hydro_flow, "flow")
    regimes = monthly_regime(daily).withColumn("features", array_to_vector("regime"))
    n = regimes.select("regime").distinct().count()
    if n == 0:
        return spark.createDataFrame(
            [], f"{STATION} string, cluster int, peak_month int, months_observed int, "
                f"regime array<double>")
    # So many initial steps find k different centres even among few stations.
    model = KMeans(k=min(k, n), seed=seed, initSteps=max(2, k), featuresCol="features",
                   predictionCol="cluster").fit(regimes)
    out = model.transform(regimes)
    peak = F.array_position("regime", F.array_max("regime")).cast("int")
    return out.select(STATION, F.col("cluster").cast("int").alias("cluster"),
                      peak.alias("peak_month"), "months_observed", "regime")
