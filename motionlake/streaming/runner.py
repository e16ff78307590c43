"""Start and await streaming queries.

Every job takes a trigger interval: a duration such as ``"10 seconds"`` to keep running, or ``None``
to process the available data and then stop. Either way it resumes from its checkpoint.
"""

from collections.abc import Callable, Sequence
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from motionlake.common.files import Location
from motionlake.common.workspace import freeing_scratch
from motionlake.streaming.progress import ProgressLogger
from motionlake.streaming.settings import stream_defaults

POLL_SECONDS = 1


class Sink(Protocol):
    def exists(self) -> bool: ...


class LostCheckpointError(RuntimeError):
    """Raised when a sink already contains data but the job's checkpoint is missing."""


def start_foreach_batch(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    sinks: Sequence[Sink],
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Pass each micro-batch's new or updated rows to ``write_batch``, which must be idempotent.

    Any intermediate tables it materializes are released after each micro-batch.
    """
    _require_checkpoint(stream_df, sinks, checkpoint)
    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        freeing_scratch()(write_batch)
    )
    with stream_defaults(stream_df.sparkSession, checkpoint):
        return _start_query(writer, checkpoint, trigger_interval)


def start_parquet_sink(
    stream_df: DataFrame,
    path: str,
    partition_by: str,
    checkpoint: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append a stream to partitioned Parquet files with exactly-once semantics."""
    sink_metadata = Location(stream_df.sparkSession, f"{path}/_spark_metadata")
    _require_checkpoint(stream_df, [sink_metadata], checkpoint)
    writer = (
        stream_df.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(partition_by)
    )
    with stream_defaults(stream_df.sparkSession, checkpoint):
        return _start_query(writer, checkpoint, trigger_interval)


def await_queries(*queries: StreamingQuery) -> None:
    """Log progress until all queries terminate. If one fails, stop the others and raise."""
    active_queries, progress_loggers = list(queries), [
        ProgressLogger(query) for query in queries
    ]
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(POLL_SECONDS)
            ]
            for progress_logger in progress_loggers:
                progress_logger.catch_up()
    finally:
        for query in active_queries:
            query.stop()


def _start_query(
    writer: DataStreamWriter, checkpoint: str, trigger_interval: str | None
) -> StreamingQuery:
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def _require_checkpoint(
    stream_df: DataFrame, sinks: Sequence[Sink], checkpoint: str
) -> None:
    """Raise ``LostCheckpointError`` if a sink exists but the checkpoint does not.

    A new checkpoint restarts batch IDs at 0, so an existing sink would treat new batches as retries.
    """
    if Location(stream_df.sparkSession, f"{checkpoint}/metadata").exists():
        return
    for sink in sinks:
        if sink.exists():
            raise LostCheckpointError(
                f"{sink} holds data but {checkpoint} holds no checkpoint; "
                "restore the checkpoint, or replay into a new output"
            )
