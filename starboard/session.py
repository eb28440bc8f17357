"""Session helpers: a tuned SparkSession and the shared work folder.

Jobs that materialize intermediate tables write them below the folder the
cluster names in ``spark.checkpoint.dir``.  Only when that setting is absent and
Spark runs in local mode (tests, a laptop) does the library pick a private
folder of its own and register it as the checkpoint directory.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

_LOCAL_WORK_DIRS: dict[str, str] = {}


def build_session(app_name: str = "starboard", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession configured for these jobs.

    AQE is on so joins whose side turns out small at run time become broadcast
    joins, skewed join partitions are split, and shuffle partitions coalesce.
    The session zone is pinned to UTC only for display; every time feature is
    computed zone-independently.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # The penalty sweep aggregates one column per grid point (over 100);
        # above the default field limit its stage would run without
        # whole-stage code generation.
        "spark.sql.codegen.maxFields": "256",
        # Streaming state (deduplication, aggregates) lives on local disk in
        # RocksDB rather than on the executor heap, so it may outgrow memory.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    try:
        master = spark.sparkContext.master
    except Exception:
        master = spark.conf.get("spark.master", "")
    return str(master).startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for materialized tables and streaming checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint directory).
    If neither is set and Spark runs locally, a fresh private folder is created
    once per application and registered as the checkpoint directory.  On a
    cluster with no setting this raises: a machine-local folder would not be
    visible to executors and would not survive their loss.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    try:
        current = spark.sparkContext.getCheckpointDir()
    except Exception:
        current = None
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder")
    app_id = spark.sparkContext.applicationId
    if app_id not in _LOCAL_WORK_DIRS:
        path = tempfile.mkdtemp(prefix="starboard-")
        spark.sparkContext.setCheckpointDir(path)
        _LOCAL_WORK_DIRS[app_id] = spark.sparkContext.getCheckpointDir() or path
    return _LOCAL_WORK_DIRS[app_id].rstrip("/")
