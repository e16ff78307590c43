"""Streaming jobs that aggregate the message log into running windowed means.

Unless stated otherwise, jobs have no watermark: a reading updates its window no matter how late it
arrives, at the cost of keeping one state row per window indefinitely.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    row_number,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from motionlake.common.frames import cached, to_long_form
from motionlake.common.joins import KeyedAggregate
from motionlake.functions.clock import add_seconds, event_period, utc_date
from motionlake.operators.envelopes import flatten_readings
from motionlake.operators.metrics import (
    METRIC_DATE,
    compare_replay,
    newest_revisions,
    compute_window_means,
    with_metric_date,
)
from motionlake.operators.readings import all_not_null
from motionlake.schemas import (
    CHANNEL_WINDOW_KEY,
    CHANNELS,
    MEANS,
    WINDOW_COLUMNS,
    WINDOW_KEY,
    WINDOW_SECONDS,
)
from motionlake.sources.batch_log import BatchLog
from motionlake.sources.compacted_log import CompactedLog
from motionlake.sources.database import MetricsDatabase
from motionlake.sources.versioned_table import VersionedTable
from motionlake.streaming.runner import start_foreach_batch, await_queries

Changelog = BatchLog | MetricsDatabase

DEVICE_WINDOW_KEY = ("device_id", *WINDOW_KEY)
LATENESS_SECONDS = 60


def start_sensor_metrics(
    records: DataFrame,
    changelog: Changelog,
    checkpoint: str,
    every: str | None = None,
    seconds: int = WINDOW_SECONDS,
    slide_seconds: int | None = None,
) -> StreamingQuery:
    """Start the main job, which appends each micro-batch's updated windows to the changelog."""
    means = compute_window_means(
        flatten_readings(records), seconds=seconds, slide_seconds=slide_seconds
    )
    return start_foreach_batch(means, changelog.append, [changelog], checkpoint, every)


def start_dated_metrics(
    records: DataFrame, changelog: BatchLog, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append sensor metrics with ``batch_date``, the UTC date of each revision's latest record."""
    batch_date = utc_date(F.max("appended_at")).alias("batch_date")
    means = compute_window_means(flatten_readings(records), extras=[batch_date])
    return start_foreach_batch(means, changelog.append, [changelog], checkpoint, every)


def number_revisions(dated_changelog: DataFrame) -> DataFrame:
    """Add a 1-based revision number per window to the ``start_dated_metrics`` changelog."""
    revision = row_number().over(Window.partitionBy(*WINDOW_KEY).orderBy("batch_id"))
    return dated_changelog.select(
        "batch_date", *WINDOW_COLUMNS, revision.alias("revision"), "n_readings", *MEANS
    )


def start_device_metrics(
    records: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain means per device, window and sensor. Read them with ``current_device_metrics``."""
    table = CompactedLog(records.sparkSession, path)
    means = compute_window_means(
        flatten_readings(records), keys=["device_id", "sensor_name"]
    )
    write_batch = partial(table.append, combine=current_device_metrics)
    return start_foreach_batch(means, write_batch, [table], checkpoint, every)


def current_device_metrics(stored: DataFrame) -> DataFrame:
    """Return the latest revision for each device, window and sensor."""
    return newest_revisions(stored, DEVICE_WINDOW_KEY)


def start_late_revisions(
    records: DataFrame,
    path: str,
    checkpoint: str,
    every: str | None = None,
    lateness_seconds: int = LATENESS_SECONDS,
) -> StreamingQuery:
    """Log the on-time and overall means for each window and channel that received late data."""
    changelog = BatchLog(records.sparkSession, path)
    readings = flatten_readings(records).filter(all_not_null("sensor_time"))
    readings = readings.withColumn("startdate", event_period(WINDOW_SECONDS))
    readings = readings.withColumn("is_late", _is_late(lateness_seconds))
    on_time_value = when(~col("is_late"), col("value"))
    late_revisions = (
        to_long_form(
            readings, [*WINDOW_KEY, "appended_at", "is_late"], "channel", CHANNELS
        )
        .groupBy(*CHANNEL_WINDOW_KEY)
        .agg(
            count(on_time_value).alias("n_on_time"),
            count_if("is_late").alias("n_late"),
            avg(on_time_value).alias("on_time_mean"),
            avg("value").alias("final_mean"),
            F.max("appended_at").alias("last_appended_at"),
        )
        .filter(col("n_late") > 0)
    )
    return start_foreach_batch(
        late_revisions, changelog.append, [changelog], checkpoint, every
    )


def start_bounded_metrics(
    records: DataFrame,
    changelog: Changelog,
    set_aside: str,
    checkpoint: str,
    every: str | None = None,
    lateness_seconds: int = LATENESS_SECONDS,
    disorder_seconds: int = 0,
) -> StreamingQuery:
    """Compute windowed means, using a watermark to bound state.

    Timestamped readings excluded from the means are written to ``set_aside`` with a ``reason``.
    Acceptance is based only on the broker timestamp: ``appended_at`` must be within
    ``lateness_seconds`` of the reading's window, or it is rejected as 'late' or 'future'. Rejected
    readings never advance the watermark, so one phone's clock skew cannot expire others' windows.

    Windows stay open for an extra ``disorder_seconds`` to allow for out-of-order ``appended_at``
    values across micro-batches, as in a multi-partition topic. Beyond that tolerance, readings
    whose window has already closed are rejected as 'expired'.
    """
    rejection_log = BatchLog(records.sparkSession, set_aside)
    min_append_time = add_seconds(event_period(WINDOW_SECONDS), -lateness_seconds)
    is_future = col("appended_at") < min_append_time
    reason = when(_is_late(lateness_seconds), "late").when(is_future, "future")
    readings = (
        flatten_readings(records)
        .filter(all_not_null("sensor_time"))
        .withColumn("reason", reason)
    )
    # Accepted event times can lead broker time by the allowed lateness plus one window, and their
    # window ends can lag it by the allowed lateness. The delay covers both, so none are dropped.
    watermark_delay = 2 * lateness_seconds + WINDOW_SECONDS + disorder_seconds
    accepted = readings.filter(~all_not_null("reason")).withWatermark(
        "sensor_timestamp", f"{watermark_delay} seconds"
    )
    means = compute_window_means(accepted)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            windows = _get_affected_windows(batch_df)
            n_affected, n_closed = windows.agg(
                count("*"), count_if("is_closed")
            ).first()
            # A no-data micro-batch only evicts state.
            if not n_affected and batch_id > 0:
                return
            changelog.append(
                batch_df.filter(all_not_null("n_readings")).select(*means.columns),
                batch_id,
            )
            new_readings = batch_df.filter(~all_not_null("n_readings")).select(
                *readings.columns
            )
            rejected = new_readings.filter(all_not_null("reason"))
            if n_closed:
                rejected = rejected.unionByName(
                    _get_expired_readings(new_readings, windows.filter("is_closed"))
                )
            rejection_log.append(rejected, batch_id)

    # Union in the raw readings because the aggregation does not report which rows it dropped.
    combined = means.unionByName(readings, allowMissingColumns=True)
    return start_foreach_batch(
        combined, write_batch, [changelog, rejection_log], checkpoint, every
    )


def replay(records: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """Rebuild the current metrics table from the log and report how each window changed.

    If no checkpoint exists, the log is read from the beginning. Revisions are stored alongside the
    checkpoint so that neither is lost without the other. The table is replaced atomically once the
    stream has caught up.
    """
    spark = records.sparkSession
    table = VersionedTable(spark, path, METRIC_DATE)
    before = table.read() if table.exists() else None
    revision_log = BatchLog(spark, f"{checkpoint}/revisions")
    await_queries(start_sensor_metrics(records, revision_log, f"{checkpoint}/stream"))
    table.replace(with_metric_date(newest_revisions(revision_log.read())))
    after = table.read()
    return compare_replay(after.limit(0) if before is None else before, after)


def _get_affected_windows(batch_df: DataFrame) -> DataFrame:
    """Return the batch's windows, marked ``is_closed`` if accepted readings produced no update."""
    window_start = coalesce("startdate", event_period(WINDOW_SECONDS))
    is_closed = bool_or(~all_not_null("reason")) & ~bool_or(all_not_null("n_readings"))
    windows = batch_df.withColumn("startdate", window_start).groupBy(*WINDOW_KEY)
    return windows.agg(is_closed.alias("is_closed"))


def _get_expired_readings(readings: DataFrame, closed_windows: DataFrame) -> DataFrame:
    """Return accepted readings that fall in closed windows, marked as 'expired'."""
    accepted = readings.filter(~all_not_null("reason")).withColumn(
        "startdate", event_period(WINDOW_SECONDS)
    )
    window_keys = KeyedAggregate(closed_windows.select(*WINDOW_KEY), WINDOW_KEY)
    expired = window_keys.join_to(accepted, col("record_offset"), "semi").drop(
        "startdate"
    )
    return expired.withColumn("reason", lit("expired"))


def _is_late(lateness_seconds: int) -> Column:
    deadline = add_seconds(
        event_period(WINDOW_SECONDS), WINDOW_SECONDS + lateness_seconds
    )
    return col("appended_at") > deadline
