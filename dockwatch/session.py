"""Spark settings that the library depends on."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Required for correct results, so these are always set.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Keep the last value when a JSON object has duplicate keys.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# These only affect performance, so values already set on the session take precedence.
DEFAULT_SETTINGS = {
    # Unlike INT96, this type has Parquet statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Payloads can reach 1 MB, so the default batch of 4,096 rows would overflow a column vector.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Spark chooses broadcast joins by file size, and these tables compress to about one byte per row.
    "spark.sql.sources.fileCompressionFactor": "10",
    # For the same reason, the default 128 MB input partition would give one task tens of millions of rows.
    "spark.sql.files.maxPartitionBytes": "16m",
    # Concurrent writers avoid a sort when a task writes only a few day or batch partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "5",
    # One city can hold a third of all rows. Split skewed join partitions even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Merge a station's session windows both before and after the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# Additional defaults for local mode.
LOCAL_SETTINGS = {
    # Feed data compresses up to 70x, so even a file of a few megabytes is worth splitting.
    "spark.sql.files.openCostInBytes": str(128 * 1024),
    # Keep small shuffles parallel across cores, whether they write one day partition or dozens.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Let AQE prefer a shuffled hash join to a sort-merge join when every partition on one side fits this limit.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16m",
    # Listing local directories on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "2000",
    # On local disk, the default manager spawns subprocesses for each rename, and files already have checksums.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}

# Use RocksDB on a cluster, where streaming state is too large for the JVM heap.
CLUSTER_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# These can only be set when a session starts.
STARTUP_SETTINGS = {
    # Recording the Python call site of every column expression makes plans ten times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode, as in tests."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to an existing session and return it."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    if is_local_mode(spark):
        # Streams keep one state store per shuffle partition, and the default of 200 overloads a single machine.
        shuffle_settings = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
        defaults = DEFAULT_SETTINGS | LOCAL_SETTINGS | shuffle_settings
    else:
        defaults = DEFAULT_SETTINGS | CLUSTER_SETTINGS
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def temporary_setting(
    spark: SparkSession, key: str, value: int | str
) -> Iterator[None]:
    """Override a Spark setting within a block, restoring the previous value on exit."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a configured session. The master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map=STARTUP_SETTINGS | dict(settings or {})
    )
    return configure(builder.getOrCreate())
