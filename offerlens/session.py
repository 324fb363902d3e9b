"""Spark session helpers and the shared work folder.

Jobs that cut lineage, keep streaming checkpoints or write intermediate
tables do so under the folder the cluster names in ``spark.checkpoint.dir``.
On a cluster that folder must be shared storage (HDFS, S3, ...); a job never
falls back to a machine-local temporary folder there.  Only a local-mode
session without the setting gets a fresh temporary folder, which is what
tests and laptops use.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "offerlens",
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution is on so that joins switch to broadcast only when the
    runtime size of a side is below the threshold, skewed shuffle partitions
    are split, and small shuffle partitions are coalesced.  Streaming state
    uses the RocksDB provider.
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
        "spark.ui.enabled": "false",
        # streaming deduplication keeps its key set on disk, not in memory
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder for checkpoints and work tables.

    Reads ``spark.checkpoint.dir`` from the session.  When it is unset and
    the session runs in local mode, a new temporary folder is created and
    registered as the checkpoint folder.  On a cluster an unset value is an
    error, because executors cannot share a local folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir")
    if root:
        return root
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="offerlens-"))
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared work folder for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/offerlens/{name}-{uuid.uuid4().hex[:12]}"


def table_path(base_dir: str, name: str) -> str:
    """Path of a Parquet table named ``name`` inside ``base_dir``."""
    return os.path.join(base_dir, f"{name}.parquet")


def stream_source(base_dir: str, name: str) -> str:
    """Streaming source path for table ``name`` in ``base_dir``.

    A file stream needs a folder or a glob; the glob matches exactly the
    table's path, whether that is one Parquet file or a folder of parts.
    """
    return os.path.join(base_dir, f"{name}.parque[t]")
