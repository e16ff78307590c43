"""Ingestion jobs that publish uploads to the message log and archive the log's readings."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    try_add,
    try_multiply,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from motionlake.common.frames import cached
from motionlake.functions.clock import utc_date
from motionlake.operators import uploads as upload_ops
from motionlake.operators.envelopes import flatten_readings
from motionlake.schemas import EVENT_DATE
from motionlake.sources.batch_log import BatchLog
from motionlake.sources.topics import FolderTopic, Topic
from motionlake.streaming.runner import start_foreach_batch, start_parquet_sink

IDS_PER_RECORD = 2**16


def start_ingest(
    uploads: DataFrame,
    topic: Topic,
    quarantine: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Publish valid uploads as timestamped envelopes and quarantine the rest with a reason."""

    def prepare(batch_df: DataFrame) -> DataFrame:
        envelopes = upload_ops.make_envelopes(batch_df)
        return envelopes.withColumn("body", coalesce("envelope", "body")).drop(
            "envelope"
        )

    return _start_publishing(uploads, prepare, topic, quarantine, checkpoint, every)


def start_forwarding(
    uploads: DataFrame,
    topic: Topic,
    quarantine: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Publish well-formed JSON uploads unchanged and quarantine the rest.

    Forwarded messages keep their ``payload``, so the metrics jobs find no readings in them.
    """
    prepare = upload_ops.validate_syntax
    return _start_publishing(uploads, prepare, topic, quarantine, checkpoint, every)


def start_archive(
    records: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append the log's flattened, typed readings to a Parquet table partitioned by event date."""
    return start_parquet_sink(
        to_archive_rows(records), path, EVENT_DATE, checkpoint, every
    )


def to_archive_rows(records: DataFrame) -> DataFrame:
    """Flatten log records into readings with the archive schema.

    ``reading_id`` is derived from the record offset and position, making the archive a drop-in
    replacement for ``sensor_readings``. If the two cannot be packed into 64 bits, they are hashed.
    """
    position = when(col("position") < IDS_PER_RECORD, col("position"))
    packed_id = try_add(try_multiply("record_offset", lit(IDS_PER_RECORD)), position)
    reading_id = coalesce(packed_id, xxhash64("record_offset", "position"))
    derived_columns = {
        "reading_id": reading_id,
        EVENT_DATE: utc_date("sensor_timestamp"),
    }
    return flatten_readings(records).drop("appended_at").withColumns(derived_columns)


def _start_publishing(
    uploads: DataFrame,
    prepare: Callable[[DataFrame], DataFrame],
    topic: Topic,
    quarantine: str,
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Publish accepted uploads to ``topic`` and quarantine rejected ones.

    ``prepare`` adds the validation result and, if accepted, puts the text to publish in ``body``.
    """
    quarantine_log = BatchLog(uploads.sparkSession, quarantine)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(prepare(batch_df)) as validated:
            quarantine_log.append(upload_ops.rejected_uploads(validated), batch_id)
            topic.publish(
                upload_ops.build_accepted_records(validated, "body"), batch_id
            )

    sinks = (
        [quarantine_log, topic] if isinstance(topic, FolderTopic) else [quarantine_log]
    )
    return start_foreach_batch(uploads, write_batch, sinks, checkpoint, every)
