"""Resolving job parameters: date windows, as-of dates and run dates.

Operators never read the clock.  A job given no window works on a window
taken from the data: either the whole history the sources hold, or the
trailing 31 days (32 dates) ending at the latest reading, which is the
nightly sync's window.  Finding those dates is one small aggregate.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.sources.tables import as_date

# Days before the end date that the nightly window starts: 31 days back, 32 dates.
TRAILING_DAYS = 31


@dataclass(frozen=True)
class DateWindow:
    start: dt.date
    end: dt.date

    @property
    def padded_start(self) -> dt.date:
        """Stored data is fetched one day wider on each side."""
        return self.start - dt.timedelta(days=1)

    @property
    def padded_end(self) -> dt.date:
        return self.end + dt.timedelta(days=1)


def date_bounds(frames: list[tuple[DataFrame, str]]) -> tuple[dt.date | None, dt.date | None]:
    """Earliest and latest date over several (frame, date column) pairs."""
    dates = None
    for df, col in frames:
        part = df.select(F.col(col).cast("date").alias("d"))
        dates = part if dates is None else dates.unionByName(part)
    if dates is None:
        return None, None
    row = dates.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).first()
    return (None, None) if row is None else (row["lo"], row["hi"])


def sync_window(as_of, start=None, end=None) -> DateWindow:
    """The default nightly window: from 31 days before ``as_of`` to ``as_of``."""
    end_d = as_date(end) if end is not None else as_date(as_of)
    start_d = as_date(start) if start is not None else end_d - dt.timedelta(days=TRAILING_DAYS)
    return DateWindow(start_d, end_d)


def history_window(frames: list[tuple[DataFrame, str]], start=None, end=None) -> DateWindow:
    """A window over the whole history the sources hold, unless bounds are given."""
    if start is not None and end is not None:
        return DateWindow(as_date(start), as_date(end))
    lo, hi = date_bounds(frames)
    if lo is None:
        lo = hi = dt.date(1970, 1, 1)
    return DateWindow(as_date(start) if start is not None else lo,
                      as_date(end) if end is not None else hi)


def latest_date(frames: list[tuple[DataFrame, str]]) -> dt.date:
    _, hi = date_bounds(frames)
    return hi if hi is not None else dt.date(1970, 1, 1)
