"""Column expressions shared by every feed.

All of them are built-in Spark expressions, so they run inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a missing value in the sources and in the store.
MISSING_TEXT = ("", "nan", "None")

# Mean radius of the earth in km, used for great-circle distances.
EARTH_RADIUS_KM = 6371.0


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def nan_to_null(col: Column | str) -> Column:
    """A double with NaN made null, so that null and NaN compare alike."""
    c = _c(col)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def blank_to_null(col: Column | str) -> Column:
    """Text with '', 'nan' and 'None' made null; other text is kept exactly."""
    c = _c(col)
    return F.when(c.isin(*MISSING_TEXT), F.lit(None).cast("string")).otherwise(c)


def round_places(col: Column | str, digits: int = 5) -> Column:
    """Round to ``digits`` decimal places: scale, round half to even, unscale.

    ``rint`` is used instead of ``round``/``bround`` because those round the
    decimal value, which differs from rounding the scaled double on ties
    (0.000035 gives 0.00003 here).  NaN becomes null first.
    """
    scale = float(10 ** digits)
    return F.rint(nan_to_null(col) * F.lit(scale)) / F.lit(scale)


def recode_status(col: Column | str) -> Column:
    """'ACTIVE-REALTIME' becomes 'ACTIVE'; any other value, null included, stays."""
    c = _c(col)
    return F.when(c == F.lit("ACTIVE-REALTIME"), F.lit("ACTIVE")).otherwise(c)


def published_flag(flow_status: Column | str, level_status: Column | str) -> Column:
    """True exactly when the flow status, else the level status, is 'Published'."""
    return F.coalesce(_c(flow_status), _c(level_status)).eqNullSafe(F.lit("Published"))


def record_day(col: Column | str) -> Column:
    """The date written in the first ten characters of an ISO datetime text.

    No zone conversion happens: '2023-05-01T23:30:00-08:00' is 2023-05-01.
    Text that does not start with a date gives null.
    """
    c = _c(col)
    # A cast is twice as fast as parsing by a pattern, but also takes texts like '2023-5-1'.
    shaped = ((F.substring(c, 5, 1) == "-") & (F.substring(c, 8, 1) == "-")
              & F.substring(c, 10, 1).between("0", "9"))
    return F.when(shaped, F.substring(c, 1, 10).try_cast("date"))


def station_id_text(col: Column | str) -> Column:
    """A numeric station id as integer text: 100123.0 gives '100123'; null stays."""
    c = _c(col)
    return F.when(c.isNull() | F.isnan(c), F.lit(None).cast("string")).otherwise(
        c.cast("decimal(38,0)").cast("bigint").cast("string"))


def _year(value: dt.date | str) -> int:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value[:10])
    return value.year


def status_from_end_date(col: Column | str, as_of: dt.date | str) -> Column:
    """'ACTIVE' when the end date's year is at least year(as_of) - 1."""
    cutoff = _year(as_of) - 1
    return F.when(F.year(_c(col)) >= F.lit(cutoff), F.lit("ACTIVE")).otherwise(
        F.lit("DISCONTINUED"))


def status_from_last_years(cols: Iterable[Column | str], as_of: dt.date | str) -> Column:
    """'ACTIVE' when any of the record years reaches year(as_of) - 1.

    Null and NaN years never count.
    """
    cutoff = _year(as_of) - 1
    latest = F.greatest(*[nan_to_null(c) for c in cols])
    return F.when(latest >= F.lit(float(cutoff)), F.lit("ACTIVE")).otherwise(
        F.lit("DISCONTINUED"))


def month_start(col: Column | str) -> Column:
    """The first day of the date's calendar month."""
    return F.trunc(_c(col), "month")


def water_year(col: Column | str) -> Column:
    """Water year (1 October to 30 September), named by the year it ends in."""
    c = _c(col)
    return (F.year(c) + F.when(F.month(c) >= 10, 1).otherwise(0)).cast("int")


def haversine_km(lat1: Column | str, lon1: Column | str,
                 lat2: Column | str, lon2: Column | str) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km."""
    p1, p2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dp = p2 - p1
    dl = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.lit(1.0), F.sqrt(a)))


def rows_equal(pairs: Iterable[tuple[Column, Column]]) -> Column:
    """All pairs equal, null equal to null."""
    cond = F.lit(True)
    for left, right in pairs:
        cond = cond & left.eqNullSafe(right)
    return cond
