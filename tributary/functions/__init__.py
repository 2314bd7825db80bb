"""Column expressions: missing values, rounding, status rules, dates, distances."""

from tributary.functions.expressions import (
    blank_to_null,
    haversine_km,
    month_start,
    nan_to_null,
    published_flag,
    record_day,
    recode_status,
    round_places,
    rows_equal,
    station_id_text,
    status_from_end_date,
    status_from_last_years,
    water_year,
)

__all__ = [
    "blank_to_null", "haversine_km", "month_start", "nan_to_null",
    "published_flag", "record_day", "recode_status", "round_places", "rows_equal",
    "station_id_text", "status_from_end_date", "status_from_last_years", "water_year",
]
