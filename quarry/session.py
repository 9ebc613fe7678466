"""Where jobs keep the files they write: the cluster's shared checkpoint folder.

Jobs that cut lineage, keep streaming checkpoints, save models or write
result tables put them under the folder that the session names in
``spark.checkpoint.dir``.  On a cluster that folder must be shared storage
(HDFS, object store); it is read from the session and never invented.  Only a
``local[...]`` session without the setting gets a private temporary folder,
which is what unit tests use.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for job outputs, setting one only in local mode."""
    root = spark.conf.get(_CONF_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{_CONF_KEY} is not set; point it at shared storage visible to all executors"
            )
        root = tempfile.mkdtemp(prefix="quarry-")
        try:
            spark.conf.set(_CONF_KEY, root)
        except Exception:  # a static setting: the folder is still used below
            pass
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared root for one run of a job."""
    return os.path.join(shared_root(spark), "quarry", f"{name}-{uuid.uuid4().hex[:12]}")


def stable_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared root whose name is fixed by ``parts`` (model stores)."""
    return os.path.join(shared_root(spark), "quarry", *parts)


def cluster_settings(
    input_bytes: int,
    executors: int,
    cores_per_executor: int,
    target_partition_bytes: int = 256 * 1024 * 1024,
) -> dict[str, str]:
    """Spark settings sized for a job reading ``input_bytes`` on the given cluster.

    Shuffle partitions are sized so that one partition holds about
    ``target_partition_bytes`` of the input (at least two waves of tasks),
    and adaptive execution coalesces small partitions and splits skewed
    ones at run time.  Streaming state lives in RocksDB, off the JVM heap.
    Apply with ``SparkSession.builder.config(map=...)`` before the session
    starts; none of the jobs sets these itself.
    """
    slots = max(1, executors * cores_per_executor)
    partitions = max(2 * slots, -(-input_bytes // target_partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.parquet.filterPushdown": "true",
    }


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and return a frame reading it back.

    An eager checkpoint computes the rows once while writing them; the cut
    lineage means a lost executor re-reads files instead of recomputing the
    upstream stages, and later jobs never repeat the work.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def partitioning_kept(spark: SparkSession) -> Iterator[None]:
    """Frames materialized inside keep their partitioning, so joining them again by the same keys needs no shuffle.

    Adaptive execution, which forgets it, is off meanwhile.
    """
    name = "spark.sql.adaptive.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)
