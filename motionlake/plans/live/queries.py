"""Streaming queries that aggregate the message log into window means.

All jobs follow the same rules. A reading is included if its ``time`` is an unquoted integer, and
duplicates are counted each time. Windows are ten seconds long and aggregate across devices unless
a query says otherwise. Means ignore nulls but propagate NaN and infinities.
"""

from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from motionlake.common.workspace import new_scratch_path
from motionlake.operators.envelopes import flatten_readings
from motionlake.operators.metrics import newest_revisions, compute_window_means
from motionlake.operators.timing import compute_lateness_losses
from motionlake.schemas import CHANNEL_WINDOW_KEY, MEANS, WINDOW_COLUMNS
from motionlake.sources.batch_log import BatchLog
from motionlake.sources.compacted_log import CompactedLog
from motionlake.sources.database import MetricsDatabase, new_metrics_table
from motionlake.sources.tables import read_table, stream_table
from motionlake.streaming import messages, metrics
from motionlake.streaming.chain import run_pipeline
from motionlake.streaming.runner import await_queries

CHECKPOINT_LOST_AT = datetime(2025, 3, 6, tzinfo=UTC)


def stream_sensor_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main job over the log and return the latest means for each window and sensor.

    Every micro-batch appends the windows that it updated to a changelog, regardless of how late
    the readings arrived.
    """
    changelog, checkpoint = _new_changelog(spark, "sensor-metrics")
    await_queries(
        metrics.start_sensor_metrics(
            _stream_records(spark, data_dir), changelog, checkpoint
        )
    )
    return newest_revisions(changelog.read()).select(*WINDOW_COLUMNS, *MEANS)


def stream_sliding_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute smoothed means over one-minute windows that slide every 10 seconds.

    Each reading falls into six windows and has the same weight in each.
    """
    changelog, checkpoint = _new_changelog(spark, "sliding-metrics")
    records = _stream_records(spark, data_dir)
    window_options = {"seconds": 60, "slide_seconds": 10}
    await_queries(
        metrics.start_sensor_metrics(records, changelog, checkpoint, **window_options)
    )
    return newest_revisions(changelog.read()).drop("batch_id")


def stream_late_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which windows and channels were revised by late readings, and by how much.

    A value is late if it was appended more than a minute after its window ended. Each row compares
    the mean of the on-time values with the mean of all values.
    """
    changelog, checkpoint = _new_changelog(spark, "late-revisions")
    await_queries(
        metrics.start_late_revisions(
            _stream_records(spark, data_dir), changelog.path, checkpoint
        )
    )
    return newest_revisions(changelog.read(), CHANNEL_WINDOW_KEY).drop("batch_id")


def lateness_limit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare lateness limits from ten seconds to a day by the readings and windows they drop."""
    return compute_lateness_losses(
        flatten_readings(read_table(spark, data_dir, "topic_records"))
    )


def stream_device_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream window means per device and sensor into a table and return its final state.

    Each micro-batch writes only the rows that it changed, and keys are deduplicated on read.
    """
    scratch_dir = new_scratch_path(spark, "device-metrics")
    records = _stream_records(spark, data_dir)
    await_queries(
        metrics.start_device_metrics(
            records, f"{scratch_dir}/table", f"{scratch_dir}/checkpoint"
        )
    )
    metrics_df = metrics.current_device_metrics(
        CompactedLog(spark, f"{scratch_dir}/table").read()
    )
    return metrics_df.select("device_id", *WINDOW_COLUMNS, "n_readings", *MEANS)


def stream_deduplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first log record of each message, with the number of times it was sent.

    The deduplication key is device, session and message id. Messages missing any of these are
    always kept.
    """
    return messages.read_deduplicated_messages(spark, _deduplicate(spark, data_dir))


def deduplicated_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute window means from deduplicated messages; dashboard means may include duplicates."""
    return compute_window_means(
        flatten_readings(
            messages.read_deduplicated_records(spark, _deduplicate(spark, data_dir))
        )
    )


def replay_sensor_metrics(
    spark: SparkSession,
    data_dir: str,
    checkpoint_lost_at: datetime = CHECKPOINT_LOST_AT,
) -> DataFrame:
    """Store the metrics up to ``checkpoint_lost_at``, replay the full log and report the changes.

    This simulates checkpoint loss. The replay overwrites the table, and each window's ``outcome``
    is 'new', 'same' or 'revised' based on its reading count.
    """
    scratch_dir = new_scratch_path(spark, "replay")
    records = _stream_records(spark, data_dir)
    records_before_loss = records.filter(col("appended_at") < lit(checkpoint_lost_at))
    metrics.replay(
        records_before_loss, f"{scratch_dir}/table", f"{scratch_dir}/lost-checkpoint"
    )
    return metrics.replay(
        records, f"{scratch_dir}/table", f"{scratch_dir}/new-checkpoint"
    )


def uploads_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on raw uploads and return the dashboard feed.

    The feed holds the final state of each plotted sensor's ten latest windows, with one row per
    series and ``position``.
    """
    uploads_stream = stream_table(spark, data_dir, "device_uploads")
    return run_pipeline(uploads_stream, new_scratch_path(spark, "chain")).read()


def _stream_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "topic_records")


def _deduplicate(spark: SparkSession, data_dir: str) -> str:
    """Write the deduplicated log messages and return the output path."""
    scratch_dir = new_scratch_path(spark, "messages")
    records = _stream_records(spark, data_dir)
    await_queries(
        messages.start_deduplication(
            records, f"{scratch_dir}/tables", f"{scratch_dir}/checkpoint"
        )
    )
    return f"{scratch_dir}/tables"


def _new_changelog(spark: SparkSession, name: str) -> tuple[BatchLog, str]:
    """Return an empty changelog and its checkpoint location."""
    scratch_dir = new_scratch_path(spark, name)
    return BatchLog(spark, f"{scratch_dir}/changelog"), f"{scratch_dir}/checkpoint"
