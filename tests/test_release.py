"""Open data releases: readers keep the earlier one until the next is complete."""

from __future__ import annotations

import pytest

from tributary.plans.release import open_data_release, read_release
from tributary.sources.store import SnapshotStore


def test_an_earlier_release_stays_readable(spark, tiny_dir, odd_dir, scratch, monkeypatch):
    first = open_data_release(spark, tiny_dir, scratch)
    count = first.count()
    assert count > 0 and read_release(spark, scratch).count() == count

    def stops(self, *args, **more):
        raise RuntimeError("stopped before the switch")

    with monkeypatch.context() as patch:
        patch.setattr(SnapshotStore, "_switch", stops)
        with pytest.raises(RuntimeError):
            open_data_release(spark, odd_dir, scratch)
    assert read_release(spark, scratch).count() == count
    second = open_data_release(spark, odd_dir, scratch)
    assert read_release(spark, scratch).count() == second.count() != count
    assert first.count() == count
