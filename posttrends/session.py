"""Session defaults and the shared work folder used for written outputs."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Capture start, 2024-03-04 09:00:00 UTC, in epoch milliseconds. Hour buckets
# count whole hours from this instant.
CAPTURE_START_MS = 1709542800000
HOUR_MS = 3_600_000

_WORK_SUBDIR = "posttrends-runs"


def build_session(master: str | None = None, app_name: str = "posttrends", **conf: str) -> SparkSession:
    """Return a session with the settings the jobs are tuned for.

    Adaptive execution coalesces small shuffle partitions and splits skewed
    ones at run time, so ``spark.sql.shuffle.partitions`` can be sized for
    the largest input without hurting small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        # Streaming state (live counts per hour and key, dedup ids) can grow
        # large; RocksDB keeps it off the JVM heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all "
            "executors (for example on the cluster file system) before running jobs"
        )
    # Local mode only: every task runs on this machine, so a local folder is shared.
    root = tempfile.mkdtemp(prefix="posttrends-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder, setting a local one in local mode."""
    return _checkpoint_root(spark)


def work_dir(spark: SparkSession, name: str) -> str:
    """Return a fresh, not yet existing folder for one run of job ``name``.

    The folder lives in the shared checkpoint location of the session, so it
    survives the loss of any executor. Each call gets a new folder; nothing
    is ever deleted.
    """
    root = _checkpoint_root(spark).rstrip("/")
    return f"{root}/{_WORK_SUBDIR}/{name}-{uuid.uuid4().hex[:12]}"
