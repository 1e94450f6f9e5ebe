"""Session construction and shared storage locations.

Jobs that write tables (the warehouse build, staged inputs, keyed merges, streaming sinks) need a
folder every executor can reach. That folder is the one the cluster names in
``spark.checkpoint.dir``; jobs place their tables under it. Only when the setting is absent and the
session runs in local mode does :func:`shared_root` create a private scratch folder, so tests and
single-machine runs work without configuration. On a cluster an unset checkpoint directory is an
error rather than a silent fall back to a machine-local path.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(app_name: str = "starmart", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  advisory_partition_size: str = "128m") -> SparkSession:
    """Return a session with the settings the jobs are written for.

    Adaptive execution coalesces small shuffle partitions and splits skewed ones at run time, so a
    hot port or state code does not leave one straggler task; ``advisory_partition_size`` is the
    size it aims for. ``shuffle_partitions`` is the starting partition count before coalescing; for
    very large inputs set it so that input size divided by it is near the advisory size (and set it
    before a streaming job first runs: its state keeps the partition count of that first run).
    Streaming state lives in RocksDB, so the dedupe job's state can outgrow memory. Timestamps are
    pinned to UTC. The web UI is off: batch jobs do not need it.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", advisory_partition_size)
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables: ``spark.checkpoint.dir`` of the session.

    When it is unset, a local session gets a fresh scratch folder (also registered as its checkpoint
    directory); a cluster session raises, because a machine-local folder is not visible to executors.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        configured = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at a folder shared by all executors")
    scratch = tempfile.mkdtemp(prefix="starmart-")
    spark.conf.set(CHECKPOINT_CONF, scratch)
    spark.sparkContext.setCheckpointDir(scratch)
    return scratch


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder name, unique to this run, under the shared root; nothing is created yet."""
    return f"{shared_root(spark)}/starmart/{label}-{uuid.uuid4().hex[:12]}"


def table_path(root: str, name: str) -> str:
    """Path of input table ``name`` stored as Parquet under ``root``."""
    return os.path.join(root, f"{name}.parquet") if "://" not in root else f"{root.rstrip('/')}/{name}.parquet"
