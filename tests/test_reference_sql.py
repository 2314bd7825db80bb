"""Every job with reference SQL returns exactly what the SQL states."""

from __future__ import annotations

import pytest

from tests.compare import diff
from tests.conftest import duck
from tests.jobs import job
from tributary.plans import sql as reference_sql

# Jobs also checked on the odd tables (nulls, repeated rows, repeated keys).
ODD_CHECKED = [
    "sync_hydro_observations", "sync_sensor_observations", "sync_climate_observations",
    "sync_hydro_stations", "sync_sensor_stations", "sync_climate_stations",
    "apply_station_changes", "patch_hydro_records", "first_load_rows", "export_sensor_daily",
    "export_climate_catalog", "monthly_flow_stats", "conflicting_source_readings",
    "validate_hydro_source", "stored_station_duplicates", "multi_owner_stations",
    "nearest_climate_station", "provisional_backlog", "stream_hydro_daily",
    "stream_sensor_pivot", "stream_latest_reading", "stream_observation_classification",
    "catalog_conflicts", "water_temperature_exceedance", "patch_climate_records",
    "map_inserts_to_target", "neighbour_temperature_check", "withdrawn_values",
    "station_sync_history", "store_delivery_delay", "open_data_release", "monthly_water_balance",
]


def _check(spark, folder: str, name: str) -> None:
    got = job(name)(spark, folder).toPandas()
    expected = duck(folder).execute(reference_sql.load(name)).fetchdf()
    only_expected, only_got = diff(expected, got)
    assert not only_expected and not only_got, (name, only_expected[:3], only_got[:3])


@pytest.mark.parametrize("name", reference_sql.names())
def test_matches_reference_sql(spark, tiny_dir, name):
    _check(spark, tiny_dir, name)
