"""Model jobs on made-up stations whose true relationships are known."""

from __future__ import annotations

import numpy as np
import pandas as pd

from tributary.plans import models


def _write_tables(spark, folder: str, flows: dict, coords: dict) -> None:
    rows = []
    for sid, series in flows.items():
        for day, q in series.items():
            if q is not None:
                rows.append((sid, day.date(), float(q), None, "Published"))
    spark.createDataFrame(rows, "STATION_NUMBER string, Date date, Value double, SYMBOL string, "
                                "pub_status string").write.parquet(f"{folder}/hydro_flow.parquet")
    cat = [(sid, f"made-up {sid}", "BC", "1", "ACTIVE", None, lat, lon, 10.0, 9.0, "0", "1", 1, 1.0)
           for sid, (lat, lon) in coords.items()]
    spark.createDataFrame(cat, "STATION_NUMBER string, STATION_NAME string, PROV_TERR_STATE_LOC string, "
                               "REGIONAL_OFFICE_ID string, HYD_STATUS string, SED_STATUS string, "
                               "LATITUDE double, LONGITUDE double, DRAINAGE_AREA_GROSS double, "
                               "DRAINAGE_AREA_EFFECT double, RHBN string, REAL_TIME string, "
                               "CONTRIBUTOR_ID bigint, DATUM_ID double").write.parquet(
        f"{folder}/hydro_stations.parquet")


def test_imputation_recovers_a_known_relation(spark, scratch):
    # Made-up pair: B's flow is 2 * A^0.8 with a seasonal factor and small noise.
    days = pd.date_range("2023-07-01", "2024-12-31", freq="D")
    rng = np.random.default_rng(3)
    a = np.exp(1 + 0.8 * np.sin(2 * np.pi * days.dayofyear / 365.25) + rng.normal(0, 0.3, len(days)))
    b = 2 * a ** 0.8 * np.exp(0.2 * np.cos(2 * np.pi * days.dayofyear / 365.25)
                              + rng.normal(0, 0.02, len(days)))
    truth = dict(zip(days, b))
    gap = (days >= "2024-05-01") & (days < "2024-05-15")
    b_obs = {d: (None if g else v) for d, v, g in zip(days, b, gap)}
    _write_tables(spark, scratch, {"A": dict(zip(days, a)), "B": b_obs},
                  {"A": (50.0, -120.0), "B": (50.1, -120.1)})
    out = models.flow_imputation_model(spark, scratch).toPandas()
    filled = out[out.STATION_NUMBER == "B"]
    assert len(filled) == gap.sum()
    assert (filled.neighbour == "A").all() and filled.holdout_r2.iloc[0] > 0.9
    err = [abs(np.log(r.predicted_flow) - np.log(truth[pd.Timestamp(r.Date)]))
           for r in filled.itertuples()]
    assert max(err) < 0.15


def test_clustering_separates_two_regimes(spark, scratch):
    # Made-up stations: four with a spring melt peak, four with a winter rain peak.
    days = pd.date_range("2023-07-01", "2024-12-31", freq="D")
    flows, coords = {}, {}
    for i in range(8):
        peak = 140 if i < 4 else 15
        shape = np.exp(1.5 * np.cos(2 * np.pi * (days.dayofyear - peak) / 365.25))
        flows[f"S{i}"] = dict(zip(days, (i + 1) * shape))
        coords[f"S{i}"] = (50.0 + i, -120.0)
    _write_tables(spark, scratch, flows, coords)
    out = models.station_regime_clustering(spark, scratch, k=2).toPandas()
    melt = set(out[out.STATION_NUMBER.isin(["S0", "S1", "S2", "S3"])].cluster)
    rain = set(out[out.STATION_NUMBER.isin(["S4", "S5", "S6", "S7"])].cluster)
    assert len(melt) == 1 and len(rain) == 1 and melt != rain
    assert set(out[out.STATION_NUMBER == "S0"].peak_month) == {5}


def test_every_missing_day_is_filled(spark, scratch):
    # Made-up stations: C has no coordinates, D is nearest to A but has no flow at all.
    days = pd.date_range("2024-01-01", "2024-06-30", freq="D")
    gap = {d: None if d.month == 3 or d.day == 9 else 5.0 + d.month for d in days}
    _write_tables(spark, scratch, {"A": gap, "B": dict.fromkeys(days, 3.0), "C": gap},
                  {"A": (50.0, -120.0), "B": (51.0, -120.0), "D": (50.01, -120.0)})
    out = models.flow_imputation_model(spark, scratch).toPandas()
    missing = {d.date() for d, v in gap.items() if v is None and d < days[-1]}
    for station, methods in (("A", {"neighbour"}), ("C", {"month", "record"})):
        rows = out[out.STATION_NUMBER == station]
        assert set(rows.Date) == missing and len(rows) == len(missing)
        assert set(rows.method) == methods and rows.predicted_flow.gt(0).all()
    assert set(out[out.STATION_NUMBER == "A"].neighbour) == {"B"}
    may = out[(out.STATION_NUMBER == "C") & (out.Date == pd.Timestamp("2024-05-09").date())]
    assert may.predicted_flow.iloc[0] == 10.0


def test_dry_months_and_short_records_keep_their_stations(spark, scratch):
    # Made-up stations: one dry in summer, one always dry, one with a single reading.
    days = pd.date_range("2023-01-01", "2023-12-31", freq="D")
    _write_tables(spark, scratch, {
        "SUMMER": {d: 0.0 if d.month in (7, 8) else 6.0 for d in days},
        "DRY": dict.fromkeys(days, 0.0), "NEW": {days[0]: 2.0}}, {"NEW": (50.0, -120.0)})
    out = models.station_regime_clustering(spark, scratch).toPandas().set_index("STATION_NUMBER")
    assert set(out.index) == {"SUMMER", "DRY", "NEW"}
    assert list(out.loc["SUMMER", "regime"])[6:8] == [0.0, 0.0]
    assert list(out.loc["DRY", "regime"]) == [1.0] * 12
    assert dict(out.months_observed) == {"SUMMER": 12, "DRY": 12, "NEW": 1}
