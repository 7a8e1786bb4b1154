"""Default Spark settings for streaming queries, applied unless already set on the session."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from bandwatch.sources.folders import Folder, is_local_mode

# Use RocksDB to keep state off the JVM heap, since a backlog has all of its windows open at once.
# Disable state row tracking, which costs a read per write. Merge session windows before shuffling.
_STREAM_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

# Changelog checkpointing uploads only state changes, making frequent micro-batches cheap. A job
# that stops after every run would replay the changelog on each start, so it uses full snapshots.
_ALWAYS_ON_CONF = {
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true"
}

# On a local disk, the default checkpoint file manager spawns several shell processes per rename.
_LOCAL_CHECKPOINT_CONF = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing"
        ".FileSystemBasedCheckpointFileManager"
    )
}

_start_lock = threading.Lock()


@contextmanager
def stream_settings(
    spark: SparkSession, progress: str, always_on: bool
) -> Iterator[None]:
    """Apply the defaults while a query starts and copies them, then restore the session config."""
    settings = dict(_STREAM_CONF)
    if always_on:
        settings |= _ALWAYS_ON_CONF
    if Folder(spark, progress).is_local():
        settings |= _LOCAL_CHECKPOINT_CONF
    if is_local_mode(spark):
        # Each shuffle partition has its own state store, and Spark defaults to 200 partitions.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )

    with _start_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
