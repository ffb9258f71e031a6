"""Session helpers: a tuned SparkSession and a shared scratch location.

Jobs that must cut lineage or stage files write below the folder the cluster
names in ``spark.checkpoint.dir``.  That folder is shared by all executors, so
a lost executor never takes the only copy of an intermediate result with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed around: adaptive execution re-plans joins from
# measured sizes (broadcasting only what turned out small) and splits skewed
# shuffle partitions; UTC keeps landing timestamps unambiguous; streaming state
# (one key per landed response for exact deduplication) lives in RocksDB on
# local disk with checkpointed snapshots instead of the JVM heap; checkpoints of a
# load job are removed once nothing refers to them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "vitrine",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder configured for this session.

    Raises when none is configured: a machine-local default would break on a
    cluster, so the caller (or the cluster configuration) must name one.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; configure a shared folder for "
            "checkpoints and staged tables")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
