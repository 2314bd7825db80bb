"""Physical plan checks: filters reach the scan, no Python rows, no cartesian products."""

from __future__ import annotations

from tributary.feeds import HYDRO
from tributary.plans import observations
from tributary.plans.gather import hydro_history
from tributary.plans.prepare import prepared_hydro
from tributary.sources.tables import Tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_sync_plan_pushes_filters_and_stays_in_the_jvm(spark, tiny_dir):
    t = Tables(spark, tiny_dir)
    window = hydro_history(t, "2024-01-01", "2024-01-31")
    labelled = observations.classify(
        observations.incoming_one_per_key(prepared_hydro(t, window), HYDRO), t.water_records, HYDRO, window)
    plan = _plan(labelled)
    assert "PushedFilters: [IsNotNull(Date), GreaterThanOrEqual(Date,2024-01-01)" in plan
    assert "GreaterThanOrEqual(datetime,2023-12-31)" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def test_scans_read_only_needed_columns(spark, tiny_dir):
    t = Tables(spark, tiny_dir)
    window = hydro_history(t, "2024-01-01", "2024-01-31")
    plan = _plan(prepared_hydro(t, window))
    assert "ReadSchema: struct<STATION_NUMBER:string,Date:date,Value:double,pub_status:string>" in plan
    assert "SYMBOL" not in plan
