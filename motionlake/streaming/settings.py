"""Default Spark configuration for streaming queries. Explicit session settings take precedence."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

from motionlake.common.files import Location
from motionlake.common.workspace import is_one_machine

# Most jobs accept arbitrarily late data, so on a cluster their state outgrows the JVM heap.
ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Without Hadoop's native library, the default manager spawns subprocesses to rename a local file.
LOCAL_CHECKPOINT_CONFIG = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}

_start_lock = Lock()


@contextmanager
def stream_defaults(spark: SparkSession, checkpoint: str) -> Iterator[None]:
    """Temporarily apply streaming defaults for config keys the session has not set.

    A query copies the session config at startup, so it keeps the defaults after the context exits.
    """
    if is_one_machine(spark):
        # Streaming never coalesces the default 200 partitions, and each writes files per batch.
        defaults = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
    else:
        defaults = dict(ROCKSDB_STATE_CONFIG)
    if Location(spark, checkpoint).uri.startswith("file:"):
        defaults |= LOCAL_CHECKPOINT_CONFIG
    with _start_lock:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        try:
            for key in unset_keys:
                spark.conf.set(key, defaults[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
