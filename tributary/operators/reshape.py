"""Reshaping operators: renames, measure joins, long-to-wide pivots, record flattening."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.expressions import (
    nan_to_null,
    published_flag,
    record_day,
)


def merge_measures(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Full outer join of two per-measure tables on ``keys``.

    Plain join semantics: k left rows and m right rows of a key give k*m rows;
    a key on one side only gives its rows with the other side's columns null.
    """
    return left.join(right, on=keys, how="full")


def hydro_daily(flow: DataFrame, level: DataFrame) -> DataFrame:
    """Flow and level readings in one table with a published flag.

    ``flow`` and ``level`` are raw source rows (STATION_NUMBER, Date, Value,
    pub_status).  The flag is true when the flow row's status, or the level
    row's when that is null or absent, is exactly 'Published'.
    """
    keys = ["STATION_NUMBER", "Date"]
    f = flow.select(*keys, nan_to_null("Value").alias("flow"),
                    F.col("pub_status").alias("_flow_status"))
    lv = level.select(*keys, nan_to_null("Value").alias("level"),
                      F.col("pub_status").alias("_level_status"))
    joined = merge_measures(f, lv, keys)
    return joined.select(
        *keys, "flow", "level",
        published_flag("_flow_status", "_level_status").alias("pub_status"))


def pivot_parameters(long: DataFrame, keys: list[str], param_col: str, value_col: str,
                     parameters: Iterable[str], exclude: Iterable[str] = ()) -> DataFrame:
    """Long readings to one wide row per key, one column per declared parameter.

    Each parameter column holds the largest non-NaN value of the key's rows
    with exactly that label (null when none), so repeated and revised rows
    collapse.  Every declared parameter gets a column even if absent from the
    data.  Rows with a null or excluded label are dropped first; other labels
    only contribute their key.  With the labels known up front this is one
    aggregation (one exchange, partial aggregation map-side), not a pivot
    discovery job plus a join per parameter.
    """
    params = list(parameters)
    kept = long.where(F.col(param_col).isNotNull())
    excluded = list(exclude)
    if excluded:
        kept = kept.where(~F.col(param_col).isin(*excluded))
    value = nan_to_null(value_col)
    aggs = [
        F.max(F.when(F.col(param_col) == F.lit(p), value)).alias(_slug_text(p))
        for p in params
    ]
    return kept.groupBy(*keys).agg(*aggs)


def _slug_text(label: str) -> str:
    return label.lower().replace(" ", "_")


def flatten_station(df: DataFrame, fields: Iterable[str] = ("station_id", "location_name"),
                    struct_col: str = "station") -> DataFrame:
    """Lift fields out of the nested station object and drop the object.

    A lifted field replaces any top-level column of the same name.
    """
    fields = list(fields)
    others = [c for c in df.columns if c != struct_col and c not in fields]
    return df.select(*[F.col(f"{struct_col}.{f}").alias(f) for f in fields],
                     *[F.col(f"`{c}`") for c in others])


def stored_observations(records: DataFrame, measure_cols: Iterable[str]) -> DataFrame:
    """Stored records as flat, feed-shaped rows with a ``day`` column.

    Doubles have NaN made null; text is not trimmed or case-folded.
    """
    measures = list(measure_cols)
    flat = flatten_station(records)
    return flat.select(
        "id", "station_id", "location_name",
        record_day("datetime").alias("day"),
        *[nan_to_null(m).alias(m) for m in measures],
        *[c for c in flat.columns
          if c not in {"id", "station_id", "location_name", "datetime", *measures}])


__all__ = [
    "merge_measures", "hydro_daily", "pivot_parameters", "flatten_station", "stored_observations",
]
