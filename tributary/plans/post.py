"""Post phase entry point: the whole sync of all feeds, staged inserts loaded."""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.feeds import CLIMATE, HYDRO, SENSOR, FeedSpec
from tributary.plans.gather import all_sources_latest
from tributary.plans.loading import load_backlog
from tributary.plans.observations import sync_feed_observations
from tributary.plans.params import sync_window
from tributary.plans.prepare import prepared_climate, prepared_hydro, prepared_sensor
from tributary.plans.stations import sync_feed_stations
from tributary.session import work_dir
from tributary.sources.store import SnapshotStore
from tributary.sources.tables import Tables, as_date

# Feeds in the order the post phase syncs them; each sees the snapshots the
# feeds before it wrote.
POST_ORDER = (SENSOR, CLIMATE, HYDRO)
PREPARED = {"sensor": prepared_sensor, "climate": prepared_climate, "hydro": prepared_hydro}


def post_all_feeds(spark: SparkSession, data_dir: str, start=None, end=None, as_of=None,
                   run_date=None, store_dir: str | None = None,
                   load_inserts: bool = True) -> DataFrame:
    """Sync stations, then observations, of every feed for one window and as-of date.

    Without bounds, as_of is the latest reading in the sources, the window
    ends at as_of and starts 31 days earlier.  Each feed's staged inserts are
    then bulk-loaded into its records store (unless ``load_inserts`` is off), with
    those of earlier run dates that are still waiting,
    so a rerun after a complete run finds nothing to create, update or
    insert.  Returns the number of rows of each (feed, stage, action).

    Feeds sync in the order sensor, climate, hydro wherever they share a
    table: the station syncs one after another, the feeds of one records
    table one after another, and each feed's observations after its
    stations.  Steps on different tables run as concurrent Spark jobs.
    """
    t = Tables(spark, data_dir)
    as_of_d = as_date(as_of) if as_of is not None else all_sources_latest(t)
    window = sync_window(as_of_d, start, end)
    run_day = run_date or window.end
    root = store_dir or work_dir(spark, "post_all_feeds")
    stations = SnapshotStore(spark, f"{root}/target_stations", t.path("target_stations"))
    stores = {
        "water_records": SnapshotStore(spark, f"{root}/water_records", t.path("water_records")),
        "climate_records": SnapshotStore(spark, f"{root}/climate_records",
                                         t.path("climate_records")),
    }
    station_done = {spec.name: threading.Event() for spec in POST_ORDER}

    def station_chain() -> dict:
        # One station table: the feeds' station syncs run one after another.
        out = {}
        try:
            for spec in POST_ORDER:
                out[spec.name] = sync_feed_stations(spark, t, spec, stations, as_of_d).changes
                station_done[spec.name].set()
        finally:
            # A failed station sync must not leave observation syncs waiting;
            # its error is raised when the results are gathered.
            for event in station_done.values():
                event.set()
        return out

    def observation_chain(specs: list[FeedSpec]) -> dict:
        # Feeds sharing a records table sync one after another, each after its stations.
        out = {}
        for spec in specs:
            station_done[spec.name].wait()
            result = sync_feed_observations(spark, spec, PREPARED[spec.name](t, window),
                                            stores[spec.records_table], window, run_day,
                                            f"{root}/staged/{spec.name}")
            if load_inserts:
                load_backlog(spark, stores[spec.records_table], {spec: result.stage_root},
                             f"{root}/load_ledger/{spec.name}")
            out[spec.name] = result.classified
        return out

    tables = sorted({spec.records_table for spec in POST_ORDER})
    with ThreadPoolExecutor(max_workers=1 + len(tables)) as pool:
        station_future = pool.submit(station_chain)
        obs_futures = [pool.submit(observation_chain,
                                   [s for s in POST_ORDER if s.records_table == table])
                       for table in tables]
        changes = station_future.result()
        labelled = {}
        for future in obs_futures:
            labelled.update(future.result())
    counts = None
    for spec in POST_ORDER:
        part = (changes[spec.name].groupBy("action").count().select(
            F.lit(spec.name).alias("feed"), F.lit("stations").alias("stage"), "action",
            F.col("count").alias("rows"))
            .unionByName(labelled[spec.name].groupBy("action").count().select(
                F.lit(spec.name).alias("feed"), F.lit("observations").alias("stage"), "action",
                F.col("count").alias("rows"))))
        counts = part if counts is None else counts.unionByName(part)
    return counts
