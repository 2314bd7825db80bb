"""Distance joins between station sets without a cartesian product.

Points are placed on the unit sphere (x, y, z) and bucketed into cubic cells
whose edge is the chord length of the search radius.  Two points within the
radius are then in the same or in adjacent cells, so one side is replicated
into its 27 neighbouring cells and equi-joined on the cell with the other
side; the exact great-circle distance filters the candidates.  The work per
point is bounded by the station density around it, not by the table size.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.expressions import EARTH_RADIUS_KM, haversine_km
from tributary.session import checkpoint_root

# Offsets of a cell and its 26 neighbours.
NEIGHBOUR_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def chord_for(radius_km: float) -> float:
    """Straight-line distance on the unit sphere of a great-circle distance."""
    angle = min(radius_km / EARTH_RADIUS_KM, math.pi)
    return 2.0 * math.sin(angle / 2.0)


def _xyz(lat: str, lon: str) -> list[F.Column]:
    phi, lam = F.radians(F.col(lat)), F.radians(F.col(lon))
    return [F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi)]


def with_cell(df: DataFrame, lat: str, lon: str, cell: float, name: str = "cell") -> DataFrame:
    """Add the grid cell (as a struct of three ints) of each point."""
    x, y, z = _xyz(lat, lon)
    size = F.lit(float(cell))
    return df.withColumn(name, F.struct(
        F.floor(x / size).cast("int").alias("i"), F.floor(y / size).cast("int").alias("j"),
        F.floor(z / size).cast("int").alias("k")))


def with_neighbour_cells(df: DataFrame, lat: str, lon: str, cell: float,
                         name: str = "cell") -> DataFrame:
    """One row per point and each of its 27 surrounding cells."""
    x, y, z = _xyz(lat, lon)
    size = F.lit(float(cell))
    base = [F.floor(x / size).cast("int"), F.floor(y / size).cast("int"),
            F.floor(z / size).cast("int")]
    cells = F.array(*[
        F.struct((base[0] + dx).alias("i"), (base[1] + dy).alias("j"), (base[2] + dz).alias("k"))
        for dx, dy, dz in NEIGHBOUR_OFFSETS])
    return df.withColumn(name, F.explode(cells))


def with_cells_in_reach(df: DataFrame, lat: str, lon: str, cell: float, reach: float,
                        name: str = "cell") -> DataFrame:
    """One row per point and each cell that has points at most ``reach`` away (and a few more)."""
    for axis, at in zip("ijk", _xyz(lat, lon)):
        df = df.withColumn(f"_{axis}", F.explode(F.sequence(
            *[F.floor((at + way * reach) / F.lit(float(cell))).cast("int") for way in (-1, 1)])))
    return df.withColumn(name, F.struct(*[F.col(f"_{axis}").alias(axis) for axis in "ijk"])).drop("_i", "_j", "_k")


def pairs_within(left: DataFrame, right: DataFrame, radius_km: float, *,
                 left_cols: tuple[str, str], right_cols: tuple[str, str]) -> DataFrame:
    """All (left, right) pairs at most ``radius_km`` apart, with ``distance_km``.

    ``left_cols`` and ``right_cols`` name the (latitude, longitude) columns;
    the two sides must not share other column names.
    """
    cell = chord_for(radius_km)
    lft = with_neighbour_cells(left, *left_cols, cell, "_cell")
    rgt = with_cell(right, *right_cols, cell, "_cell")
    joined = lft.join(rgt, "_cell").drop("_cell")
    dist = haversine_km(left_cols[0], left_cols[1], right_cols[0], right_cols[1])
    return joined.withColumn("distance_km", dist).where(F.col("distance_km") <= F.lit(radius_km))


# First search radius of the nearest-neighbour search, widened by RADIUS_GROWTH until every
# point has found a neighbour; half the earth's circumference covers all.
FIRST_RADIUS_KM = 25.0
MAX_RADIUS_KM = math.pi * EARTH_RADIUS_KM
RADIUS_GROWTH = 4.0


def _closest(pairs: DataFrame, left_key: str, right_key: str, count: int, all_of_them: bool) -> DataFrame:
    """The ``count`` closest pairs of each left point; with ``all_of_them``, only where there are as many."""
    if count == 1:
        best = F.min(F.struct(F.col("distance_km").alias("d"), F.col(right_key).alias("k"))).alias("b")
        return pairs.groupBy(left_key).agg(best).select(
            left_key, F.col("b.k").alias(right_key), F.col("b.d").alias("distance_km"))
    place = F.row_number().over(Window.partitionBy(left_key).orderBy("distance_km", right_key))
    best = pairs.withColumn("_place", place).where(F.col("_place") <= count)
    if all_of_them:
        # The last place is taken only if all are.
        best = best.withColumn("_found", F.max("_place").over(Window.partitionBy(left_key))).where(
            F.col("_found") == count)
    return best.select(left_key, right_key, "distance_km")


def nearest(left: DataFrame, right: DataFrame, *, left_key: str, right_key: str,
            left_cols: tuple[str, str], right_cols: tuple[str, str],
            exclude_same_key: bool = False, count: int = 1) -> DataFrame:
    """For each left point, the nearest right points (ties to the smallest key) and their distances.

    One row per left point and neighbour, of which there are ``count``, or fewer if the right
    side has fewer.  Points are searched in rings of growing radius; a point is settled at
    the first radius within which it has enough neighbours, because every point
    within that radius lies in the searched cells.  Only unsettled points go
    on to the next, coarser ring, so the coarse rings see few points.  Each
    ring's unsettled set is checkpointed to cut the lineage.  With
    ``exclude_same_key`` a point never pairs with the point of its own key,
    for the nearest other station of one set.
    """
    checkpoint_root(left.sparkSession)
    radius = FIRST_RADIUS_KM
    pending = left.select(left_key, *left_cols)
    settled = None
    while True:
        pairs = pairs_within(pending, right.select(right_key, *right_cols), radius,
                             left_cols=left_cols, right_cols=right_cols)
        if exclude_same_key:
            pairs = pairs.where(F.col(left_key) != F.col(right_key))
        last = radius >= MAX_RADIUS_KM
        best = _closest(pairs, left_key, right_key, count, all_of_them=not last).checkpoint()
        settled = best if settled is None else settled.unionByName(best)
        if last:
            break
        pending = pending.join(best.select(left_key), left_key, "left_anti").checkpoint()
        if pending.isEmpty():
            break
        radius = min(radius * RADIUS_GROWTH, MAX_RADIUS_KM)
    return settled
