"""End-to-end streaming pipeline from raw uploads to the dashboard's time series."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from motionlake.operators import series
from motionlake.operators.envelopes import flatten_readings
from motionlake.operators.metrics import compute_window_means
from motionlake.schemas import PLOTTED_SENSORS, TABLE_SCHEMAS
from motionlake.sources.batch_log import BatchLog
from motionlake.sources.database import MetricsDatabase
from motionlake.sources.topics import FolderTopic, Topic
from motionlake.sources.versioned_table import VersionedTable
from motionlake.streaming.ingest import start_ingest
from motionlake.streaming.metrics import Changelog
from motionlake.streaming.runner import start_foreach_batch, await_queries


def run_pipeline(
    uploads: DataFrame,
    output_dir: str,
    topic: Topic | None = None,
    every: str | None = None,
    changelog: Changelog | None = None,
) -> VersionedTable:
    """Ingest uploads, aggregate metrics and refresh the feed. Return the feed table on termination.

    ``output_dir`` contains ``quarantine``, ``feed`` and a checkpoint per stage, plus ``envelopes``
    and ``metrics`` unless a topic or changelog is provided. The feed is updated after each metrics
    micro-batch, at a cost independent of the size of the stored history.
    """
    spark = uploads.sparkSession
    topic = topic or FolderTopic(spark, f"{output_dir}/envelopes")
    changelog = changelog or BatchLog(spark, f"{output_dir}/metrics")
    feed = VersionedTable(spark, f"{output_dir}/feed")

    def write_metrics_and_feed(batch_df: DataFrame, batch_id: int) -> None:
        changelog.append(batch_df, batch_id)
        if isinstance(changelog, MetricsDatabase):
            latest_metrics = changelog.newest_rows(
                PLOTTED_SENSORS, series.PANEL_ROWS, distinct_windows=True
            )
            feed.replace(series.feed(latest_metrics))
        elif feed.exists():
            updated_metrics = changelog.read_batches(
                [batch_id], TABLE_SCHEMAS["sensor_metrics"]
            )
            feed.merge(series.to_series(updated_metrics), series.advance_feed)
        else:
            feed.replace(series.feed(changelog.read(), distinct_windows=True))

    def start_metrics() -> StreamingQuery:
        means = compute_window_means(flatten_readings(topic.stream()))
        checkpoint = f"{output_dir}/checkpoints/metrics"
        return start_foreach_batch(
            means, write_metrics_and_feed, [changelog, feed], checkpoint, every
        )

    quarantine = f"{output_dir}/quarantine"
    checkpoint = f"{output_dir}/checkpoints/ingest"
    ingest_query = start_ingest(uploads, topic, quarantine, checkpoint, every)
    if every is None:
        await_queries(ingest_query)
        await_queries(start_metrics())
    else:
        try:
            await_queries(ingest_query, start_metrics())
        finally:
            ingest_query.stop()
    return feed
