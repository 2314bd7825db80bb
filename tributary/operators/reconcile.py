"""Keyed change detection between incoming feed rows and what the store holds.

Incoming rows and stored records meet in one inner join on (station, day).  Each
incoming row is labelled:

* ``insert``    - no stored record has that station and day;
* ``unchanged`` - some stored record equals it on every compared column;
* ``update``    - otherwise; ``id`` is the lowest stored id of that day.

Values are compared after rounding doubles to five decimal places (scale,
round half to even, unscale) and with every spelling of a missing value
(null, NaN, '', 'nan', 'None') equal to every other.  Stored-only keys are
ignored: nothing is ever deleted from the store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.feeds import FeedSpec
from tributary.functions.expressions import (
    blank_to_null,
    nan_to_null,
    round_places,
    rows_equal,
)

ROUND_DIGITS = 5


def comparable(col: str, kind: str, digits: int = ROUND_DIGITS) -> Column:
    """A compared value in its normal form: rounded double, null for blanks."""
    if kind == "double":
        return round_places(col, digits)
    if kind == "text":
        return blank_to_null(col)
    return F.col(f"`{col}`")


def incoming_comparable(incoming: DataFrame, spec: FeedSpec,
                        digits: int = ROUND_DIGITS) -> DataFrame:
    """Incoming keys and compared columns, in normal form."""
    return incoming.select(
        spec.station_col, spec.date_col,
        *[comparable(c.feed, c.kind, digits).alias(c.feed) for c in spec.compared])


def stored_comparable(stored: DataFrame, spec: FeedSpec,
                      digits: int = ROUND_DIGITS) -> DataFrame:
    """Stored flat rows (station_id, day, id, target columns) keyed like the feed."""
    return stored.select(
        F.col("station_id").alias(spec.station_col),
        F.col("day").alias(spec.date_col),
        F.col("id").alias("_stored_id"),
        *[comparable(c.target, c.kind, digits).alias(f"_stored_{i}")
          for i, c in enumerate(spec.compared)])


def classify_observations(incoming: DataFrame, stored: DataFrame, spec: FeedSpec,
                          digits: int = ROUND_DIGITS) -> DataFrame:
    """Label each incoming row insert, update or unchanged (see module doc).

    ``incoming`` holds one row per (station, day); ``stored`` holds flat
    stored rows with ``station_id``, ``day``, ``id`` and the target columns.

    The stored side meets the incoming rows in an inner join on the key,
    which adaptive execution may split where one key holds very many stored
    records (a real-time station reporting all day); the matches are then
    reduced per key (matched, any equal, lowest id) with partial aggregation
    before any shuffle.  A 1:1 left join of the incoming rows with those
    per-key facts gives the labels.  Stored duplicates never multiply
    incoming rows.
    """
    keys = [spec.station_col, spec.date_col]
    inc = incoming_comparable(incoming, spec, digits)
    st = stored_comparable(stored, spec, digits)
    equal = rows_equal(
        (F.col(f"`{c.feed}`"), F.col(f"_stored_{i}")) for i, c in enumerate(spec.compared))
    facts = inc.join(st, on=keys, how="inner").groupBy(*keys).agg(
        F.bool_or(equal).alias("_equal"), F.min("_stored_id").alias("_min_id"))
    labelled = inc.join(facts, on=keys, how="left")
    action = (F.when(F.col("_min_id").isNull(), F.lit("insert"))
              .when(F.col("_equal"), F.lit("unchanged"))
              .otherwise(F.lit("update")))
    return labelled.select(
        *keys, *spec.compared_feed, action.alias("action"),
        F.when(action == F.lit("update"), F.col("_min_id")).cast("bigint").alias("id"))


def new_observations(incoming: DataFrame, stored: DataFrame, spec: FeedSpec,
                     digits: int = ROUND_DIGITS) -> DataFrame:
    """Incoming rows, in normal form, whose (station, day) is not stored."""
    keys = [spec.station_col, spec.date_col]
    # Distinct keys first: a key with very many stored records is collapsed map-side.
    st = stored.select(F.col("station_id").alias(spec.station_col),
                       F.col("day").alias(spec.date_col)).distinct()
    return incoming_comparable(incoming, spec, digits).join(st, on=keys, how="left_anti")


def changed_observations(incoming: DataFrame, stored: DataFrame, spec: FeedSpec,
                         digits: int = ROUND_DIGITS) -> DataFrame:
    """Incoming rows whose key is stored but which equal no stored row of that key."""
    keys = [spec.station_col, spec.date_col]
    inc = incoming_comparable(incoming, spec, digits)
    st = stored_comparable(stored, spec, digits)
    present = inc.join(st.select(*keys).distinct(), on=keys, how="left_semi")
    cond = [present[k].eqNullSafe(st[k]) for k in keys] + [
        present[c.feed].eqNullSafe(st[f"_stored_{i}"]) for i, c in enumerate(spec.compared)]
    return present.join(st, on=cond, how="left_anti")


def first_load_rows(incoming: DataFrame, stored: DataFrame, spec: FeedSpec) -> DataFrame:
    """Incoming rows, unrounded and whole, of stations with nothing stored.

    ``stored`` holds the stored rows already limited to the padded window.
    """
    # Distinct stations first: a station with very many records is collapsed map-side.
    stations = stored.select(F.col("station_id").alias(spec.station_col)).distinct()
    return incoming.join(stations, on=[spec.station_col], how="left_anti")


def patch_records(updates: DataFrame, records: DataFrame, spec: FeedSpec) -> DataFrame:
    """Stored records of the 'update' rows with their compared fields replaced.

    ``updates`` carries ``id`` and the feed's compared columns in normal form.
    The stored record with that id keeps every other field (datetime,
    station, owner, comments, unmapped measures).  An incoming null
    overwrites a stored value.
    """
    new_values = updates.select(
        F.col("id").alias("_patch_id"),
        *[F.col(f"`{c.feed}`").alias(f"_new_{i}") for i, c in enumerate(spec.compared)])
    targets = {c.target: i for i, c in enumerate(spec.compared)}
    joined = records.join(new_values, records["id"] == new_values["_patch_id"], "inner")
    out = []
    for name in records.columns:
        if name in targets:
            dtype = records.schema[name].dataType
            out.append(F.col(f"_new_{targets[name]}").cast(dtype).alias(name))
        else:
            out.append(records[f"`{name}`"])
    return joined.select(*out)


def replace_records(records: DataFrame, patches: DataFrame, in_scope: Column | None = None) -> DataFrame:
    """All records, with patched records in place of their originals.

    Only records matching ``in_scope`` can be patched; the others stay.  The
    records are read once.  The row count never changes.
    """
    ids = patches.select(F.col("id").alias("_patch_id"))
    replaced = F.col("id") == F.col("_patch_id")
    if in_scope is not None:
        replaced &= F.coalesce(in_scope, F.lit(False))
    return records.join(ids, replaced, "left_anti").unionByName(patches)


def summarize_actions(classified: DataFrame, station_col: str) -> DataFrame:
    """Per station, how many rows a sync updates, inserts and leaves unchanged."""
    return classified.groupBy(station_col).agg(
        F.count_if(F.col("action") == "update").alias("updated"),
        F.count_if(F.col("action") == "insert").alias("inserted"),
        F.count_if(F.col("action") == "unchanged").alias("unchanged"),
    )


def classify_stations(catalog: DataFrame, stored_stations: DataFrame, spec: FeedSpec,
                      digits: int = ROUND_DIGITS) -> DataFrame:
    """Label each catalog station create, update or unchanged.

    ``catalog`` holds one row per station: station_id, location_name,
    longitude, latitude and the derived monitoring_status.
    ``stored_stations`` holds the store's stations of the feed's monitoring
    type, one per station id (the lowest id).  Names are never compared.
    """
    cat = catalog.select(
        "station_id", F.col("location_name").alias("_cat_name"),
        round_places("longitude", digits).alias("longitude"),
        round_places("latitude", digits).alias("latitude"),
        "monitoring_status")
    st = stored_stations.select(
        "station_id", F.col("id").alias("_id"),
        F.col("monitoring_status").alias("_st_status"),
        round_places("longitude", digits).alias("_st_lon"),
        round_places("latitude", digits).alias("_st_lat"),
        F.col("location_name").alias("_st_name"), F.col("owner").alias("_st_owner"))
    joined = cat.join(st, on="station_id", how="left")
    same = rows_equal([
        (F.col("monitoring_status"), F.col("_st_status")),
        (F.col("longitude"), F.col("_st_lon")),
        (F.col("latitude"), F.col("_st_lat")),
    ])
    created = F.col("_id").isNull()
    action = (F.when(created, F.lit("create"))
              .when(same, F.lit("unchanged"))
              .otherwise(F.lit("update")))
    return joined.select(
        "station_id", action.alias("action"), F.col("_id").cast("bigint").alias("id"),
        "monitoring_status", "longitude", "latitude",
        F.when(created, F.col("_cat_name")).otherwise(F.col("_st_name")).alias("location_name"),
        F.when(created, F.lit(spec.owner)).otherwise(F.col("_st_owner")).cast("bigint")
        .alias("owner"))


__all__ = [
    "classify_observations", "new_observations", "changed_observations",
    "first_load_rows", "patch_records", "replace_records", "summarize_actions",
    "classify_stations", "comparable", "incoming_comparable", "nan_to_null",
]
