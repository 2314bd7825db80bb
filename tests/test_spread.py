"""Tasks stay small however large a table is: more rows give more tasks."""

from __future__ import annotations

import pytest

from tributary.operators import spread
from tributary.plans import hydrology, quality
from tributary.sources.tables import scan_table


@pytest.mark.parametrize("job, tables", [
    (hydrology.flow_level_correlation, ["hydro_flow"]),
    (hydrology.rating_curve_fit, ["hydro_level"]),
    (quality.late_arrivals, ["hydro_flow", "hydro_level", "sensor_daily", "climate_daily"]),
    (quality.conflicting_source_readings, ["hydro_flow", "hydro_level"]),
])
def test_tasks_grow_with_the_rows(spark, tiny_dir, monkeypatch, capsys, job, tables):
    monkeypatch.setattr(spread, "ROWS_PER_TASK", 20)
    job(spark, tiny_dir).explain()
    plan = capsys.readouterr().out
    for table in tables:
        tasks = -(-scan_table(spark, tiny_dir, table).count() // 20)
        assert tasks > 8 and f", {tasks}), REPARTITION_BY_NUM" in plan
