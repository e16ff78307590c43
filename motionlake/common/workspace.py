"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from motionlake.common.files import OwnedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_pending_cleanup: ContextVar[list[OwnedFolder] | None] = ContextVar(
    "to_free", default=None
)


def is_one_machine(spark: SparkSession) -> bool:
    """Return whether all executors run on this machine."""
    return spark.sparkContext.master.startswith("local")


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether all tasks run in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path below the shared folder that the session names in ``spark.checkpoint.dir``."""
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_one_machine(spark):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        root = _local_temp_folder().name
    return f"{root.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, purpose: str, lasting: bool = False) -> DataFrame:
    """Write a DataFrame to shared storage as Parquet and read it back to truncate its lineage.

    Inside ``freeing_scratch``, the table is deleted when the block exits unless ``lasting`` is set.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, purpose)
    if not lasting and (scratch_dirs := _pending_cleanup.get()) is not None:
        scratch_dirs.append(OwnedFolder(spark, path))
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def freeing_scratch() -> Iterator[None]:
    """On exit, delete the scratch tables materialized within the block or decorated function."""
    scratch_dirs: list[OwnedFolder] = []
    token = _pending_cleanup.set(scratch_dirs)
    try:
        yield
    finally:
        _pending_cleanup.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir.remove()


@cache
def _local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch directory for local sessions, deleted on process exit."""
    return tempfile.TemporaryDirectory(prefix="motionlake-", ignore_cleanup_errors=True)
