"""Whole-sync properties: partitions of the input, convergence, no lost records, resumption."""

from __future__ import annotations

from pyspark.sql import functions as F

from tributary.feeds import HYDRO
from tributary.plans import observations, post, stations
from tributary.plans.gather import hydro_history
from tributary.plans.prepare import prepared_hydro
from tributary.sources.store import SnapshotStore
from tributary.sources.tables import Tables


def test_actions_partition_the_incoming_keys(spark, odd_dir, scratch):
    t = Tables(spark, odd_dir)
    window = hydro_history(t)
    keys = prepared_hydro(t, window).select("STATION_NUMBER", "Date").distinct().count()
    labelled = observations.sync_hydro_observations(spark, odd_dir, store_dir=scratch)
    assert labelled.count() == keys
    assert labelled.select("STATION_NUMBER", "Date").distinct().count() == keys
    assert labelled.where("action = 'update'").where(F.col("id").isNull()).count() == 0


def test_second_sync_after_patching_finds_no_updates(spark, odd_dir, scratch):
    first = observations.run_feed_sync(spark, odd_dir, HYDRO, store_dir=scratch)
    updates = first.classified.where("action = 'update'").count()
    assert updates > 0
    snapshot = first.snapshot
    assert snapshot.count() == Tables(spark, odd_dir).water_records.count()
    assert snapshot.select("id").distinct().count() == snapshot.count()
    second = observations.run_feed_sync(spark, odd_dir, HYDRO, store_dir=scratch)
    assert second.classified.where("action = 'update'").count() == 0
    assert second.classified.where("action = 'insert'").count() == \
        first.classified.where("action = 'insert'").count()


def test_station_sync_converges(spark, odd_dir, scratch):
    t = Tables(spark, odd_dir)
    store = SnapshotStore(spark, f"{scratch}/stations", t.path("target_stations"))
    first = stations.sync_feed_stations(spark, t, HYDRO, store, "2024-12-31")
    assert first.changes.where("action <> 'unchanged'").count() > 0
    second = stations.sync_feed_stations(spark, t, HYDRO, store, "2024-12-31")
    assert second.changes.where("action <> 'unchanged'").count() == 0
    snap = spark.read.parquet(second.snapshot_path)
    assert snap.select("id").distinct().count() == snap.count()
    assert snap.count() == t.target_stations.count() + first.changes.where(
        "action = 'create'").count()


def test_commit_is_idempotent_per_key(spark, scratch, tiny_dir):
    t = Tables(spark, tiny_dir)
    store = SnapshotStore(spark, scratch, t.path("water_records"))
    p1 = store.commit(t.water_records.limit(5), "k1")
    p2 = store.commit(t.water_records, "k1")
    assert p1 == p2 and store.read().count() == 5


def test_a_sync_stopped_at_its_commit_reports_its_updates_when_run_again(spark, tiny_dir, scratch, monkeypatch):
    from tributary.sources import store as store_module

    real_commit = store_module.SnapshotStore.commit_months

    def dies(self, rows, months, key):
        raise RuntimeError("stopped before the commit")

    def counts(result):
        return sorted(map(tuple, result.summary.collect()))

    monkeypatch.setattr(store_module.SnapshotStore, "commit_months", dies)
    try:
        observations.run_feed_sync(spark, tiny_dir, HYDRO, store_dir=f"{scratch}/a")
    except RuntimeError:
        pass
    monkeypatch.setattr(store_module.SnapshotStore, "commit_months", real_commit)
    again = observations.run_feed_sync(spark, tiny_dir, HYDRO, store_dir=f"{scratch}/a")
    once = observations.run_feed_sync(spark, tiny_dir, HYDRO, store_dir=f"{scratch}/b")
    assert counts(again) == counts(once)
    assert again.snapshot.exceptAll(once.snapshot).isEmpty()

    third = observations.run_feed_sync(spark, tiny_dir, HYDRO, store_dir=f"{scratch}/a")
    assert third.patches.isEmpty()
    assert spark.read.parquet(f"{scratch}/a/water_records/_manifest/*").count() == 1


def test_backfill_restarts_at_month_granularity(spark, tiny_dir, scratch, monkeypatch):
    from tributary.plans.gather import hydro_history
    from tributary.plans.prepare import prepared_hydro
    from tributary.sources import store as store_module
    from tributary.sources.store import Ledger

    t = Tables(spark, tiny_dir)
    history = hydro_history(t)
    real_commit = store_module.SnapshotStore.commit_months

    def dies(self, rows, months, key):
        raise RuntimeError("stopped before the final commit")

    monkeypatch.setattr(store_module.SnapshotStore, "commit_months", dies)
    try:
        observations.backfill_feed(spark, t, HYDRO, history, scratch, prepared_hydro)
    except RuntimeError:
        pass
    months = Ledger(spark, f"{scratch}/_months").frame().count()
    assert months == len(observations.month_windows(history))
    monkeypatch.setattr(store_module.SnapshotStore, "commit_months", real_commit)
    calls = []
    original = observations.label_once
    monkeypatch.setattr(observations, "label_once",
                        lambda *a, **k: calls.append(1) or original(*a, **k))
    labelled, snapshot = observations.backfill_feed(spark, t, HYDRO, history, scratch, prepared_hydro)
    assert calls == []
    once = observations.sync_hydro_observations(spark, tiny_dir, store_dir=f"{scratch}/once")
    assert labelled.count() == once.count()
    assert snapshot.count() == t.water_records.count()


def test_rerun_of_the_post_phase_finds_nothing_to_do(spark, tiny_dir, scratch):
    from tributary.plans.post import post_all_feeds

    first = {(r["feed"], r["stage"], r["action"]): r["rows"]
             for r in post_all_feeds(spark, tiny_dir, store_dir=scratch).collect()}
    assert sum(v for (f, s, a), v in first.items() if a != "unchanged") > 0
    again = post_all_feeds(spark, tiny_dir, store_dir=scratch).collect()
    changes = [(r["feed"], r["stage"], r["action"], r["rows"]) for r in again
               if r["action"] not in ("unchanged",)]
    assert changes == []


def test_labels_do_not_depend_on_partitions_or_time_zone(spark, odd_dir, scratch):
    from tests.compare import diff

    t = Tables(spark, odd_dir)
    window = hydro_history(t)

    def labels():
        one = observations.incoming_one_per_key(prepared_hydro(t, window), HYDRO)
        return observations.classify(one, t.water_records, HYDRO, window).toPandas()

    base = labels()
    old_parts = spark.conf.get("spark.sql.shuffle.partitions")
    old_zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        spark.conf.set("spark.sql.session.timeZone", "America/Vancouver")
        other = labels()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old_parts)
        spark.conf.set("spark.sql.session.timeZone", old_zone)
    a, b = diff(base, other)
    assert not a and not b


def test_loaded_records_carry_the_station_names_of_their_feed(spark, odd_dir, scratch):
    t = Tables(spark, odd_dir)
    post.post_all_feeds(spark, odd_dir, store_dir=scratch).collect()
    loaded = SnapshotStore(spark, f"{scratch}/climate_records", t.path("climate_records")).read().join(
        t.climate_records.select("id"), "id", "left_anti")
    got = {(r.station.station_id, str(r.datetime)[:10]): r.station.location_name for r in loaded.collect()}
    names = t.climate_daily.selectExpr("cast(cast(ec_station_id as bigint) as string)",
                                       "cast(cast(datetime as date) as string)", "station_name").collect()
    known = {}
    for station, day, name in names:
        if name is not None:
            known[station, day] = min(name, known.get((station, day), name))
    assert got and any(got.values())
    assert got == {key: known.get(key) for key in got}
