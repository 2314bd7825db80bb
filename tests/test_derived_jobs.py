"""Jobs without reference SQL, checked against brute force or by their guarantees."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from tributary.operators.spatial import chord_for, nearest, pairs_within, with_cell, with_cells_in_reach
from tributary.plans import climate, hydrology, quality, store_audit
from tributary.plans.hydrology import daily_values
from tributary.sources.tables import Tables


def _brute_baseflow(q: np.ndarray) -> np.ndarray:
    quick = np.zeros_like(q)
    for i in range(1, len(q)):
        v = 0.925 * quick[i - 1] + 0.9625 * (q[i] - q[i - 1])
        quick[i] = min(max(v, 0.0), q[i])
    return q - quick


def test_baseflow_matches_a_direct_loop(spark, tiny_dir):
    got = hydrology.baseflow_separation(spark, tiny_dir).toPandas()
    daily = daily_values(Tables(spark, tiny_dir).hydro_flow, "flow").toPandas()
    for station, grp in daily.groupby("STATION_NUMBER"):
        grp = grp.sort_values("Date")
        base = _brute_baseflow(grp["flow"].to_numpy())
        mine = got[got.STATION_NUMBER == station].sort_values("Date")
        assert np.allclose(mine["baseflow"].to_numpy(), base)
        assert math.isclose(mine["bfi"].iloc[0], base.sum() / grp["flow"].sum())


def test_percentiles_are_daily_flows_of_the_right_rank(spark, small_dir):
    got = hydrology.flow_percentiles_approx(spark, small_dir).toPandas()
    daily = daily_values(Tables(spark, small_dir).hydro_flow, "flow").toPandas()
    for _, row in got.iterrows():
        values = np.sort(daily[daily.STATION_NUMBER == row.STATION_NUMBER]["flow"].to_numpy())
        assert row.n == len(values)
        for p, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            ranks = np.nonzero(values == row[col])[0] + 1
            target = math.ceil(p * len(values))
            assert len(ranks) and min(abs(ranks - target)) <= 0.01 * len(values) + 1e-9


def test_distinct_station_estimates(spark, small_dir):
    got = store_audit.approx_stations_reporting(spark, small_dir).toPandas()
    t = Tables(spark, small_dir)
    exact = t.hydro_flow.groupBy(F.col("Date").alias("day")).agg(
        F.count_distinct("STATION_NUMBER").alias("n")).toPandas()
    m = got[got.source == "hydro_flow"].merge(exact, on="day")
    assert len(m) == len(exact)
    for _, r in m.iterrows():
        assert r.stations == r.n if r.n < 100 else abs(r.stations - r.n) <= 0.05 * r.n


def test_heavy_stations_are_exact_top_counts(spark, small_dir):
    got = store_audit.heavy_station_records(spark, small_dir).toPandas()
    rec = Tables(spark, small_dir).water_records.select("station.station_id").toPandas()
    counts = rec["station_id"].value_counts()
    assert len(got) <= 20
    for _, r in got.iterrows():
        assert counts[r.station_id] == r.records
    heavy = counts[counts > 0.01 * len(rec)]
    if len(heavy) <= 20:
        assert set(heavy.index) <= set(got.station_id)
    assert list(got.records) == sorted(counts.to_numpy(), reverse=True)[:len(got)]


def test_sample_is_reproducible_and_near_one_percent(spark, small_dir):
    a = climate.sample_station_days(spark, small_dir, seed=7).toPandas()
    b = climate.sample_station_days(spark, small_dir, seed=7).toPandas()
    assert a.sort_values(list(a.columns)).equals(b.sort_values(list(b.columns)))
    # A key space larger than the tables, built for this check: the kept share.
    keys = spark.range(200_000).select(
        F.format_string("S%05d", (F.col("id") % 500).cast("int")).alias("ec_station_id"),
        F.date_add(F.lit(dt.date(2020, 1, 1)), (F.col("id") / 500).cast("int")).alias("datetime"))
    bucket = F.pmod(F.xxhash64(F.lit(7), "ec_station_id", "datetime"), F.lit(climate.SAMPLE_BUCKETS))
    share = keys.where(bucket < 10_000).count() / 200_000
    assert abs(share - 0.01) <= 0.002


def test_change_point_finds_a_planted_step(spark, scratch):
    # Twenty made-up stations sharing a seasonal cycle; X1 steps up by 3 C on 2024-03-01.
    days = pd.date_range("2023-07-01", "2024-12-31", freq="D")
    rng = np.random.default_rng(0)
    season = 10 * np.sin(2 * np.pi * days.dayofyear / 365.25)
    frames = []
    for s in range(20):
        temp = season + s + rng.normal(0, 0.5, len(days))
        if s == 1:
            temp = temp + np.where(days >= "2024-03-01", 3.0, 0.0)
        frames.append(pd.DataFrame({"ec_station_id": f"X{s}", "station_name": "made up",
                                    "datetime": days.date, "mean_temp": temp}))
    pdf = pd.concat(frames)
    from tributary.plans.prepare import CLIMATE_DAILY_SCHEMA
    for f in CLIMATE_DAILY_SCHEMA.fields:
        if f.name not in pdf:
            pdf[f.name] = np.nan if f.dataType.typeName() == "double" else None
    spark.createDataFrame(pdf[[f.name for f in CLIMATE_DAILY_SCHEMA.fields]],
                          CLIMATE_DAILY_SCHEMA).write.parquet(f"{scratch}/climate_daily.parquet")
    rows = {r["ec_station_id"]: r for r in climate.climate_change_points(spark, scratch).collect()}
    hit = rows["X1"]
    assert hit["shift_detected"] and abs(hit["shift"] - 3.0) < 0.5
    assert abs((hit["change_date"] - dt.date(2024, 3, 1)).days) <= 3
    assert not any(r["shift_detected"] for k, r in rows.items() if k != "X1")


def test_change_points_list_every_station(spark, small_dir):
    daily = pd.read_parquet(f"{small_dir}/climate_daily.parquet", columns=["ec_station_id", "datetime", "mean_temp"])
    days = daily.dropna(subset="mean_temp").groupby("ec_station_id")["datetime"].nunique()
    got = climate.climate_change_points(spark, small_dir).collect()
    assert sorted(r["ec_station_id"] for r in got) == sorted(daily["ec_station_id"].unique())
    short = [r for r in got if r["change_date"] is None]
    assert short and all(r["days"] < 2 * climate.MIN_SEGMENT_DAYS and r["shift_detected"] is None for r in short)
    assert all(r["days"] == days.get(r["ec_station_id"], 0) for r in got)


def test_late_arrivals_match_a_scan_in_file_order(spark, tiny_dir):
    got = quality.late_arrivals(spark, tiny_dir).where("source = 'hydro_flow'").toPandas()
    flow = pd.read_parquet(f"{tiny_dir}/hydro_flow.parquet")
    expected, latest = [], {}
    for sid, day in zip(flow.STATION_NUMBER, flow.Date):
        if sid in latest and day < latest[sid]:
            expected.append((sid, pd.Timestamp(day).date(), (latest[sid] - day).days))
        latest[sid] = max(latest.get(sid, day), day)
    mine = sorted(zip(got.station_id, got.day, got.days_late))
    assert mine == sorted(expected)


def test_nearest_matches_brute_force_with_isolated_points(spark):
    rng = np.random.default_rng(1)
    left = pd.DataFrame({"lk": [f"L{i}" for i in range(60)],
                         "la": rng.uniform(48, 60, 60), "lo": rng.uniform(-139, -114, 60)})
    right = pd.DataFrame({"rk": [f"R{i}" for i in range(40)],
                          "ra": rng.uniform(48, 60, 40), "ro": rng.uniform(-139, -114, 40)})
    # Points far from everything, to force the widest rings.
    left.loc[len(left)] = ["Lfar", -40.0, 170.0]
    right.loc[len(right)] = ["Rfar", 10.0, 20.0]
    got = nearest(spark.createDataFrame(left), spark.createDataFrame(right), left_key="lk",
                  right_key="rk", left_cols=("la", "lo"), right_cols=("ra", "ro")).toPandas()

    def hav(a1, o1, a2, o2):
        p1, p2 = np.radians(a1), np.radians(a2)
        h = np.sin((p2 - p1) / 2) ** 2 + np.cos(p1) * np.cos(p2) * np.sin(np.radians(o2 - o1) / 2) ** 2
        return 2 * 6371.0 * np.arcsin(np.minimum(1.0, np.sqrt(h)))

    assert len(got) == len(left)
    for _, l in left.iterrows():
        d = hav(l.la, l.lo, right.ra.to_numpy(), right.ro.to_numpy())
        row = got[got.lk == l.lk].iloc[0]
        assert math.isclose(row.distance_km, d.min(), rel_tol=1e-9)
    pairs = pairs_within(spark.createDataFrame(left), spark.createDataFrame(right), 150.0,
                         left_cols=("la", "lo"), right_cols=("ra", "ro")).count()
    brute = sum(int((hav(l.la, l.lo, right.ra.to_numpy(), right.ro.to_numpy()) <= 150.0).sum())
                for _, l in left.iterrows())
    assert pairs == brute


def test_clean_rows_are_source_rows_with_all_columns(spark, odd_dir):
    from tributary.plans.quality import validate_hydro_rows
    from tributary.sources.tables import Tables

    found = validate_hydro_rows(spark, odd_dir)
    t = Tables(spark, odd_dir)
    key = ["STATION_NUMBER", "Date", "Value", "pub_status"]
    for source, rows in (("flow", t.hydro_flow), ("level", t.hydro_level)):
        clean = found.clean[source]
        assert clean.columns == rows.columns and clean.count() > 0
        assert clean.exceptAll(rows).isEmpty()
        # What is not clean is in quarantine, once for each reason.
        failed = found.failures.where(f"source = '{source}'").select(*key).distinct()
        assert rows.exceptAll(clean).select(*key).distinct().exceptAll(failed).isEmpty()
        assert rows.count() == clean.count() + rows.exceptAll(clean).count()


def test_points_in_reach_meet_in_the_cell_of_one_of_them(spark):
    rng = np.random.default_rng(3)
    lat, lon = rng.uniform(-90, 90, 400), rng.uniform(-180, 180, 400)
    points = spark.createDataFrame([(i, float(a), float(b)) for i, (a, b) in enumerate(zip(lat, lon))],
                                   "id int, lat double, lon double")
    reach = chord_for(900.0)
    sent = with_cells_in_reach(points, "lat", "lon", 3 * reach, reach).select("cell", F.col("id").alias("other"))
    met = {tuple(r) for r in with_cell(points, "lat", "lon", 3 * reach).join(sent, "cell").select("id", "other").collect()}
    near = pairs_within(points.toDF("a", "a_lat", "a_lon"), points.toDF("b", "b_lat", "b_lon"), 899.9,
                        left_cols=("a_lat", "a_lon"), right_cols=("b_lat", "b_lon"))
    near = {(r["a"], r["b"]) for r in near.collect()}
    assert len(near) > 400 and near <= met and sent.count() < 5 * 400
