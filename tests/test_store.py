"""Month-level versions of a store table: replacement, idempotency, compaction."""

from __future__ import annotations

from tributary.sources.store import SnapshotStore, in_months, months_between

SCHEMA = "id bigint, datetime string, v double"


def _rows(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_months_are_replaced_and_others_kept(spark, scratch):
    base = _rows(spark, [(1, "2024-01-05T00:00:00-08:00", 1.0), (2, "2024-02-01", 2.0),
                         (3, "garbage", 3.0)])
    base.write.parquet(f"{scratch}/base")
    store = SnapshotStore(spark, f"{scratch}/store", f"{scratch}/base")
    jan = store.read().where(in_months(["2024-01"]))
    assert [r["id"] for r in jan.collect()] == [1]
    store.commit_months(_rows(spark, [(1, "2024-01-05T00:00:00-08:00", 9.0),
                                      (4, "2024-01-31", 4.0)]), ["2024-01"], "k1")
    got = {r["id"]: r["v"] for r in store.read().collect()}
    assert got == {1: 9.0, 2: 2.0, 3: 3.0, 4: 4.0}
    # The same key again changes nothing.
    store.commit_months(_rows(spark, [(1, "2024-01-05", 0.0)]), ["2024-01"], "k1")
    assert {r["id"]: r["v"] for r in store.read().collect()} == got


def test_commits_write_only_their_months(spark, scratch):
    base = [(m, f"2024-{m:02d}-01", float(m)) for m in range(1, 13)]
    _rows(spark, base).write.parquet(f"{scratch}/b")
    store = SnapshotStore(spark, f"{scratch}/s", f"{scratch}/b")
    store.commit_months(_rows(spark, [(m, d, v + 100) for m, d, v in base[:9]]),
                        [d[:7] for _, d, _ in base[:10]], "long")
    for i in range(10):
        path = store.commit_months(_rows(spark, [(1, "2024-01-01", float(i))]), ["2024-01"], f"k{i}")
        assert spark.read.parquet(path).count() == 1
    assert store.current() == (11, f"{scratch}/b")
    assert {r["id"]: r["v"] for r in store.read().collect()} == {
        1: 9.0, **{m: m + 100.0 for m in range(2, 10)}, 11: 11.0, 12: 12.0}


def test_months_between():
    import datetime as dt

    assert months_between(dt.date(2023, 11, 30), dt.date(2024, 1, 1)) == [
        "2023-11", "2023-12", "2024-01"]
