"""Spark session set-up and the shared working folder.

Jobs that write intermediate tables (classified change sets, snapshots, staged
files) put them under the cluster's shared checkpoint folder, named by the
``spark.checkpoint.dir`` setting.  On a cluster that setting points at shared
storage; a local folder is only chosen when the setting is absent, as in tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "tributary",
                  **settings: str) -> SparkSession:
    """A session configured the way the jobs expect: AQE on, UTC, no UI.

    ``master`` is left to the launcher unless given; ``settings`` are further
    Spark settings, with ``__`` for the dots in their names.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in settings.items():
        builder = builder.config(key.replace("__", "."), str(value))
    return (
        builder
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Split a skewed join even when the aggregation after it then needs a shuffle.
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the session has no such setting and runs in local mode (a test or a
    laptop), a fresh local folder is created and registered, so later calls
    see the same folder.  A cluster session without the setting is an error:
    executors on other machines could not see a local folder.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_KEY} to a folder on storage shared by all executors")
        root = tempfile.mkdtemp(prefix="tributary-checkpoints-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, *parts: str, unique: bool = True) -> str:
    """A folder for one run's outputs below the shared checkpoint folder."""
    pieces = [checkpoint_root(spark), "tributary", *parts]
    if unique:
        pieces.append(uuid.uuid4().hex[:12])
    return "/".join(pieces)
