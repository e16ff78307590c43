"""Deduplicate messages that phones sent to the log more than once.

Messages are duplicates if all three identifiers match, regardless of content or arrival time. A
message with a missing identifier is never a duplicate. Among duplicates, the record with the lowest
offset is retained. The job writes two tables under its output path:

* ``records``: an append-only log of the full retained records;
* ``index``: one small row per message, with the retained offset and the number of occurrences.

A new duplicate therefore only appends an updated count to the index and never rewrites readings.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, when
from pyspark.sql.streaming import StreamingQuery

from motionlake.common.frames import cached
from motionlake.operators import envelopes
from motionlake.operators.metrics import newest_revisions
from motionlake.operators.readings import all_not_null
from motionlake.sources.compacted_log import CompactedLog
from motionlake.sources.topics import FolderTopic
from motionlake.streaming.runner import start_foreach_batch

MESSAGE_ID_COLUMNS = ("device_id", "session_id", "message_id")
# If an identifier is missing, ``lone_offset`` is set to the record offset to make the key unique.
MESSAGE_KEY = (*MESSAGE_ID_COLUMNS, "lone_offset")


def start_deduplication(
    records: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Deduplicate the stream and store each message once.

    Read the result with ``read_deduplicated_messages`` and ``read_deduplicated_records``.
    """
    spark = records.sparkSession
    index = _open_index(spark, path)
    message_log = _open_message_log(spark, path)
    messages = _deduplicate_records(records)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            index_updates = batch_df.filter(all_not_null("n_copies")).select(
                *messages.columns
            )
            new_records = batch_df.filter(~all_not_null("n_copies")).select(
                *records.columns
            )
            message_log.publish(
                new_records.join(index_updates, "record_offset", "semi"), batch_id
            )
            index.append(index_updates, batch_id, combine=_current)

    # Raw records bypass the aggregation through a union to keep readings out of the state store.
    combined = messages.unionByName(records, allowMissingColumns=True)
    return start_foreach_batch(
        combined, write_batch, [index, message_log], checkpoint, every
    )


def read_deduplicated_messages(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per message, identifying the retained record. ``n_copies`` includes it."""
    current_index = _current(_open_index(spark, path).read())
    return current_index.select(
        "record_offset", *MESSAGE_ID_COLUMNS, "appended_at", "n_readings", "n_copies"
    )


def read_deduplicated_records(spark: SparkSession, path: str) -> DataFrame:
    """Read the deduplicated message log, for use with any operator that accepts records.

    A lower offset arriving out of order can supersede a stored record, so the index is the source
    of truth.
    """
    return (
        _open_message_log(spark, path)
        .read()
        .join(read_deduplicated_messages(spark, path), "record_offset", "semi")
    )


def _deduplicate_records(records: DataFrame) -> DataFrame:
    """Aggregate records to one row per message key, keeping the lowest offset.

    Unlike ``dropDuplicates``, this combines duplicates before the shuffle and is order-independent.
    """
    return (
        envelopes.parse_headers(records)
        .filter(all_not_null("n_readings"))
        .withColumn(
            "lone_offset",
            when(~all_not_null(*MESSAGE_ID_COLUMNS), col("record_offset")),
        )
        .groupBy(*MESSAGE_KEY)
        .agg(
            F.min("record_offset").alias("record_offset"),
            min_by("appended_at", "record_offset").alias("appended_at"),
            min_by("n_readings", "record_offset").alias("n_readings"),
            count("*").alias("n_copies"),
        )
    )


def _current(index: DataFrame) -> DataFrame:
    return newest_revisions(index, MESSAGE_KEY)


def _open_index(spark: SparkSession, path: str) -> CompactedLog:
    return CompactedLog(spark, f"{path}/index")


def _open_message_log(spark: SparkSession, path: str) -> FolderTopic:
    return FolderTopic(spark, f"{path}/records")
