"""Session construction and shared storage locations.

Jobs that cut lineage or keep state write under the folder the cluster names in
``spark.checkpoint.dir`` (shared storage on a real cluster). A caller that runs
locally, such as a test, sets one first with :func:`ensure_checkpoint_dir`.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every paystar application relies on: runtime re-planning (AQE)
# with skew-join splitting, UTC wall clock, and no web UI.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "paystar",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings paystar jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, or None when unset."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:  # Spark Connect sessions have no SparkContext
        return None


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Return the session's checkpoint folder, setting ``fallback`` only if unset."""
    current = checkpoint_dir(spark)
    if current:
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    return checkpoint_dir(spark) or fallback


def default_checkpoint_root(spark: SparkSession) -> str:
    """Where checkpoints go when the session names no checkpoint folder: a
    folder inside the session's warehouse directory (shared on a cluster)."""
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return f"{warehouse.rstrip('/')}/_paystar_checkpoints"


def ensure_default_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to :func:`default_checkpoint_root` if unset."""
    return checkpoint_dir(spark) or ensure_checkpoint_dir(spark, default_checkpoint_root(spark))


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run.

    If the session has no checkpoint folder yet, one is set inside the
    warehouse directory (see :func:`default_checkpoint_root`).
    """
    root = ensure_default_checkpoint_dir(spark)
    return f"{root.rstrip('/')}/paystar/{name}-{uuid.uuid4().hex[:12]}"
