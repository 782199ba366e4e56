"""SparkSession factories and accessors for job configuration."""

import math
import os

from pyspark.sql import SparkSession

BROADCAST_BYTES_CONF = "spark.footfall.broadcastBytes"
HOT_GROUP_ROWS_CONF = "spark.footfall.hotGroupRows"
TASK_ROWS_CONF = "spark.footfall.taskRows"

_SHUFFLE_PARTITIONS_CONF = "spark.sql.shuffle.partitions"

_COMMON_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # With a class loader per session, generated code would be recompiled every time a stream starts.
    "spark.sql.artifact.isolation.enabled": "false",
}

# Streaming state holds days of IP addresses and sessions, so on a cluster keep it on disk instead of on the heap.
_CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_LOCAL_SETTINGS = {
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g -XX:MetaspaceSize=256m -XX:ReservedCodeCacheSize=512m",
    "spark.ui.showConsoleProgress": "false",
    # Tables of a few megabytes should still use every core.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    # Without Hadoop's native library, every local file and its checksum file each spawn a subprocess.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


def create_cluster_session() -> SparkSession:
    """Create a session for ``spark-submit``, which supplies the master and resource settings."""
    return (
        SparkSession.builder.appName("footfall")
        .config(map=_COMMON_SETTINGS | _CLUSTER_SETTINGS)
        .getOrCreate()
    )


def create_local_session(
    cores: int | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Create a local-mode session, using all cores by default."""
    cores = cores or os.cpu_count() or 1
    config = (
        _COMMON_SETTINGS
        | _LOCAL_SETTINGS
        | {_SHUFFLE_PARTITIONS_CONF: str(cores)}
        | (settings or {})
    )
    return (
        SparkSession.builder.appName("footfall")
        .master(f"local[{cores}]")
        .config(map=config)
        .getOrCreate()
    )


def clone_session(spark: SparkSession, settings: dict[str, str]) -> SparkSession:
    """Copy the configuration of ``spark`` to a new session and apply ``settings`` to the new session only."""
    new_session = spark.newSession()
    for key, value in (
        spark.conf.getAll | settings
    ).items() - new_session.conf.getAll.items():
        new_session.conf.set(key, value)
    return new_session


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_CONF, str(32 << 20)))


def get_skew_threshold(spark: SparkSession) -> int:
    """Return the row count above which a group may be split across tasks."""
    return int(spark.conf.get(HOT_GROUP_ROWS_CONF, "50000"))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows per sort or aggregation task."""
    return int(spark.conf.get(TASK_ROWS_CONF, "500000"))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get(_SHUFFLE_PARTITIONS_CONF))


def compute_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Compute the partition count for a sort or aggregation, scaling with ``row_count`` to bound task size.

    Spark sizes tasks by compressed bytes, but events are many times larger in memory.
    """
    min_partitions = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return max(min_partitions, math.ceil(row_count / get_rows_per_task(spark)))
