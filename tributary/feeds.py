"""Declarative descriptions of the three source feeds.

The observation sync, station sync, patching and staging are one code path;
a ``FeedSpec`` tells it which columns hold the station, the day and the
compared values of a feed, and how they are named in the target store.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Compared:
    """One compared column: its name in the feed, in the store, and its kind."""

    feed: str
    target: str
    kind: str  # "double", "text" or "boolean"


@dataclass(frozen=True)
class FeedSpec:
    name: str
    monitoring_type: str
    owner: int
    station_col: str
    date_col: str
    compared: tuple[Compared, ...]
    records_table: str
    name_col: str | None = None
    published_constant: bool | None = None
    province: str = "BC"

    @property
    def compared_feed(self) -> list[str]:
        return [c.feed for c in self.compared]

    @property
    def compared_target(self) -> list[str]:
        return [c.target for c in self.compared]


# Hydrometric feed: flow and level joined per station and day.
HYDRO = FeedSpec(
    name="hydro",
    monitoring_type="SURFACE_WATER",
    owner=7,
    station_col="STATION_NUMBER",
    date_col="Date",
    compared=(
        Compared("flow", "water_flow_calibrated_mps", "double"),
        Compared("level", "water_level_staff_gauge_calibrated", "double"),
        Compared("pub_status", "published", "boolean"),
    ),
    records_table="water_records",
)

# Sensor feed: long readings pivoted to four measures per station and day.
SENSOR = FeedSpec(
    name="sensor",
    monitoring_type="SURFACE_WATER",
    owner=9,
    station_col="station_number",
    date_col="datetime",
    name_col="station_name",
    compared=(
        Compared("water_level", "water_level_staff_gauge_calibrated", "double"),
        Compared("sensor_depth", "water_level_compensated_m", "double"),
        Compared("pressure", "barometric_pressure_m", "double"),
        Compared("water_temperature", "temperature_c", "double"),
    ),
    records_table="water_records",
    published_constant=True,
)

# Climate measures in feed order, with their store names; each measure is
# followed by its quality flag.  The store spells the first flag
# 'max_temp_flag' and the others '<store stem>_flag'.
CLIMATE_MEASURES = (
    ("max_temp", "max_temperature_c", "max_temp_flag"),
    ("min_temp", "min_temperature_c", "min_temperature_flag"),
    ("mean_temp", "mean_temperature_c", "mean_temperature_flag"),
    ("heat_deg_days", "heat_degree_days_c", "heat_degree_days_flag"),
    ("cool_deg_days", "cool_degree_days_c", "cool_degree_days_flag"),
    ("total_rain", "total_rain_mm", "total_rain_flag"),
    ("total_snow", "total_snow_cm", "total_snow_flag"),
    ("total_precip", "total_precipitation_mm", "total_precipitation_flag"),
    ("snow_on_grnd", "snow_on_ground_cm", "snow_on_ground_flag"),
    ("dir_of_max_gust", "direction_max_gust_tens_degree", "direction_max_gust_flag"),
    ("spd_of_max_gust", "speed_max_gust_kmh", "speed_max_gust_flag"),
)


def _climate_compared() -> tuple[Compared, ...]:
    out = []
    for feed, target, target_flag in CLIMATE_MEASURES:
        out.append(Compared(feed, target, "double"))
        out.append(Compared(f"{feed}_flag", target_flag, "text"))
    return tuple(out)


CLIMATE = FeedSpec(
    name="climate",
    monitoring_type="CLIMATE",
    owner=8,
    station_col="ec_station_id",
    date_col="datetime",
    name_col="station_name",
    compared=_climate_compared(),
    records_table="climate_records",
    published_constant=True,
)

FEEDS = {"hydro": HYDRO, "sensor": SENSOR, "climate": CLIMATE}

# The sensor parameters that become columns of the wide sensor table, with the
# exact labels the long table uses.
SENSOR_PARAMETERS = ("Water Level", "Water Temperature", "Sensor Depth", "Pressure")

# Readings of this label are not synced.
SENSOR_EXCLUDED_PARAMETERS = ("Air Temperature",)

# Columns of the cleaned hydrometric catalog, in export order.
HYDRO_CATALOG_COLUMNS = (
    "STATION_NUMBER", "STATION_NAME", "STATION_STATUS", "DRAINAGE_AREA_GROSS",
    "DRAINAGE_AREA_EFFECT", "RHBN", "REAL_TIME", "LONGITUDE", "LATITUDE", "DATUM_ID",
)

CLIMATE_DAILY_COLUMNS = ("ec_station_id", "station_name", "datetime") + tuple(
    c for feed, _, _ in CLIMATE_MEASURES for c in (feed, f"{feed}_flag"))

WATER_RECORD_COLUMNS = (
    "id", "datetime", "station", "water_flow_calibrated_mps",
    "water_level_staff_gauge_calibrated", "water_level_compensated_m",
    "barometric_pressure_m", "temperature_c", "owner", "comments", "published",
)

CLIMATE_RECORD_COLUMNS = ("id", "datetime", "station") + tuple(
    c for _, target, flag in CLIMATE_MEASURES for c in (target, flag)) + (
    "owner", "comments", "published")

STATION_COLUMNS = (
    "id", "station_id", "monitoring_type", "owner", "location_name", "longitude",
    "latitude", "prov_terr_state_lc", "monitoring_status",
)
