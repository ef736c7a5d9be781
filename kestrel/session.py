"""Session helpers shared by the command-line jobs and the iterative operators."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution (partition
# coalescing, skew-join splitting, runtime broadcast conversion) and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


# State for the streaming jobs: keyed aggregates, sessions and de-duplication keep state
# for every key they have seen, which outgrows executor memory at scale. RocksDB keeps it
# on local disk and, with changelog checkpointing, uploads only each batch's changes to
# the query's checkpoint folder.
STREAMING_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str, master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Return a session configured for kestrel jobs.

    On a cluster the master and resources come from ``spark-submit``; ``master`` is only
    used when given explicitly (for example ``local[8]`` on a workstation).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    Iterative jobs cut lineage there and streaming jobs keep their progress there. The
    cluster's setting is always used when present; only when nothing is configured (a
    local session, as in tests) is a fresh folder created and registered.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        # A folder on one machine cannot hold state that other executors read back.
        raise ValueError("set spark.checkpoint.dir to a folder that every executor can read")
    local = tempfile.mkdtemp(prefix="kestrel-checkpoints-")
    sc.setCheckpointDir(local)
    spark.conf.set("spark.checkpoint.dir", local)
    return local


def scratch_location(spark: SparkSession, label: str) -> str:
    """A new, unique folder name under the shared checkpoint folder for one run's state."""
    return os.path.join(checkpoint_root(spark), "kestrel", f"{label}-{uuid.uuid4().hex[:12]}")
