"""Alerts for readings outside their channel's expected range."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from motionlake.operators.ranges import find_range_violations
from motionlake.sources.batch_log import BatchLog
from motionlake.streaming.runner import start_foreach_batch


def start_range_alerts(
    readings: DataFrame,
    channels: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append one alert per range violation, ignoring duplicate readings."""
    alert_log = BatchLog(readings.sparkSession, path)
    violations = _deduplicate_stream(find_range_violations(readings, channels))
    return start_foreach_batch(
        violations, alert_log.append, [alert_log], checkpoint, every
    )


def _deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle all duplicates of a row to one task; partial aggregation
    collapses them before the shuffle. In a streaming query, ``current_timestamp`` is the
    micro-batch timestamp and is stable across retries.
    """
    return (
        stream.withColumn("batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
