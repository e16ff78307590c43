"""Jobs exposed as CLI subcommands.

Each takes a SparkSession and keyword-only arguments, which become its CLI options. Locations are
paths or URLs on any file system Spark supports. A ``topic`` may also be ``kafka://host:port/name``,
and a ``changelog`` may be ``<JDBC URL>#table?driver=...&batchsize=...&connections=...``.
"""

from datetime import UTC, date, datetime, time
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from motionlake.jobs import application_metrics as application_metrics_job
from motionlake.jobs import (
    curation,
    erasure,
    exports,
    fleet_tables,
    learning,
    metrics_table,
    retention,
    validation,
)
from motionlake.jobs import rollup as rollup_job
from motionlake.jobs.dashboard import DashboardFeed
from motionlake.operators.metrics import (
    METRIC_DATE,
    compute_archive_means,
    newest_revisions,
)
from motionlake.operators.motion import MOTION_WINDOW_KEY
from motionlake.operators.sketches import active_devices, heavy_devices
from motionlake.plans.catalogue import all_queries
from motionlake.schemas import CHANNEL_WINDOW_KEY, WINDOW_SECONDS
from motionlake.sources.batch_log import BatchLog
from motionlake.sources.compacted_log import CompactedLog
from motionlake.sources.database import DatabaseTable, MetricsDatabase
from motionlake.sources.json_files import stream_json_uploads
from motionlake.sources.tables import read_path, stream_path
from motionlake.sources.topics import open_topic
from motionlake.sources.versioned_table import VersionedTable
from motionlake.streaming import alerts, fleet, impacts, messages, serving
from motionlake.streaming import ingest as ingest_jobs
from motionlake.streaming import metrics as metric_jobs
from motionlake.streaming.activity import start_activity_scoring
from motionlake.streaming.chain import run_pipeline
from motionlake.streaming.runner import await_queries

LOG_JOBS = {
    "archive": ingest_jobs.start_archive,
    "device-metrics": metric_jobs.start_device_metrics,
    "late-revisions": metric_jobs.start_late_revisions,
    "messages": messages.start_deduplication,
}
READING_JOBS = {
    "bursts": fleet.start_bursts,
    "heavy-devices": fleet.start_heavy_devices,
    "impacts": impacts.start_impact_rotations,
    "latest-state": fleet.start_latest_state,
    "silences": fleet.start_silences,
}
MOTION_JOBS = {
    "anomalies": learning.score_anomalies,
    "intensity": learning.cluster_windows,
}
# Maps each job that stores revisions or partial results to the function deriving its current result.
RESULTS = {
    "bursts": fleet.device_bursts,
    "count-devices": active_devices,
    "device-metrics": metric_jobs.current_device_metrics,
    "heavy-devices": heavy_devices,
    "late-revisions": partial(newest_revisions, keys=CHANNEL_WINDOW_KEY),
    "latest-state": fleet.latest_state,
    "metrics": newest_revisions,
    "rollup": rollup_job.period_means,
    "score-activity": partial(newest_revisions, keys=MOTION_WINDOW_KEY),
    "silences": fleet.silences,
}


def ingest(
    spark: SparkSession,
    *,
    uploads: str,
    topic: str,
    quarantine: str,
    checkpoint: str,
    every: str | None = None,
    raw: bool = False,
) -> None:
    """Publish valid uploads as envelopes (any JSON unchanged with --raw); quarantine the rest."""
    start_query = ingest_jobs.start_forwarding if raw else ingest_jobs.start_ingest
    stream = stream_path(spark, uploads, "device_uploads")
    await_queries(
        start_query(stream, open_topic(spark, topic), quarantine, checkpoint, every)
    )


def validate(spark: SparkSession, *, uploads: str, folder: str) -> None:
    """Write each upload's validation result and a table of rejected uploads, without publishing."""
    validation.judge_uploads(read_path(spark, uploads, "device_uploads"), folder)


def load_exports(spark: SparkSession, *, folder: str, output: str) -> None:
    """Load new JSON-lines and JSON-array files of raw messages into a typed table."""
    exports.load_folder(spark, folder, output)


def metrics(
    spark: SparkSession,
    *,
    topic: str,
    changelog: str,
    checkpoint: str,
    every: str | None = None,
    window_seconds: int = WINDOW_SECONDS,
    slide_seconds: int | None = None,
) -> None:
    """Append each sensor's updated window means to a changelog."""
    records = open_topic(spark, topic).stream()
    sink = _open_changelog(spark, changelog)
    start_query = metric_jobs.start_sensor_metrics
    await_queries(
        start_query(records, sink, checkpoint, every, window_seconds, slide_seconds)
    )


def bounded_metrics(
    spark: SparkSession,
    *,
    topic: str,
    changelog: str,
    set_aside: str,
    checkpoint: str,
    every: str | None = None,
    lateness_seconds: int = metric_jobs.LATENESS_SECONDS,
    disorder_seconds: int = 0,
) -> None:
    """Compute window means with bounded state; route late and early readings to a side output."""
    records = open_topic(spark, topic).stream()
    sink = _open_changelog(spark, changelog)
    start_query = metric_jobs.start_bounded_metrics
    limits = {
        "lateness_seconds": lateness_seconds,
        "disorder_seconds": disorder_seconds,
    }
    await_queries(start_query(records, sink, set_aside, checkpoint, every, **limits))


def replay(
    spark: SparkSession, *, topic: str, table: str, checkpoint: str, report: str
) -> None:
    """Rebuild the current metrics from the start of the log, and write a report of the changes."""
    metric_jobs.replay(
        open_topic(spark, topic).stream(), table, checkpoint
    ).write.parquet(report)


def dashboard(
    spark: SparkSession,
    *,
    changelog: str,
    feed: str,
    follow: bool = False,
    distinct_windows: bool = False,
) -> None:
    """Refresh the dashboard feed once, or every 10 seconds with --follow."""
    source = _open_changelog(spark, changelog)
    DashboardFeed(spark, feed, distinct_windows).follow(
        source, times=None if follow else 1
    )


def chain(
    spark: SparkSession,
    *,
    uploads: str,
    folder: str,
    topic: str | None = None,
    changelog: str | None = None,
    every: str | None = None,
    json: bool = False,
) -> None:
    """Run the pipeline from raw uploads to the dashboard feed, with all outputs in one directory."""
    if json:
        stream = stream_json_uploads(spark, uploads)
    else:
        stream = stream_path(spark, uploads, "device_uploads")
    message_log = open_topic(spark, topic) if topic else None
    sink = _open_changelog(spark, changelog) if changelog else None
    run_pipeline(stream, folder, message_log, every, sink)


def serve(
    spark: SparkSession,
    *,
    uploads: str,
    database: str,
    folder: str,
    every: str | None = None,
) -> None:
    """Run the pipeline with a database-backed changelog, saving a snapshot of each refresh."""
    stream = stream_path(spark, uploads, "device_uploads")
    changelog = MetricsDatabase.at(spark, database, "sensor_metrics")
    await_queries(serving.start_serving(stream, changelog, folder, every))


def follow_log(
    spark: SparkSession,
    *,
    job: Literal[*LOG_JOBS],
    topic: str,
    table: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Incrementally update a table from the message log."""
    await_queries(
        LOG_JOBS[job](open_topic(spark, topic).stream(), table, checkpoint, every)
    )


def follow_readings(
    spark: SparkSession,
    *,
    job: Literal[*READING_JOBS],
    readings: str,
    table: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Incrementally update a table from new files of flattened readings."""
    await_queries(
        READING_JOBS[job](_stream_readings(spark, readings), table, checkpoint, every)
    )


def range_alerts(
    spark: SparkSession,
    *,
    readings: str,
    channels: str,
    table: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Append an alert for every value outside its channel's expected range."""
    stream = _stream_readings(spark, readings)
    ranges = read_path(spark, channels, "sensor_channels")
    await_queries(alerts.start_range_alerts(stream, ranges, table, checkpoint, every))


def train_activity(
    spark: SparkSession,
    *,
    readings: str,
    labels: str,
    folder: str,
    whole_sessions: bool = False,
) -> None:
    """Train a window or session activity classifier; save the model, accuracy and predictions."""
    train = (
        learning.classify_sessions
        if whole_sessions
        else learning.train_window_classifier
    )
    labels_df = read_path(spark, labels, "session_labels")
    train(_read_readings(spark, readings), labels_df, folder).write.parquet(
        f"{folder}/results"
    )


def learn_motion(
    spark: SparkSession, *, job: Literal[*MOTION_JOBS], readings: str, folder: str
) -> None:
    """Fit an unsupervised model of fleet motion; save the model and per-window results."""
    MOTION_JOBS[job](_read_readings(spark, readings), folder).write.parquet(
        f"{folder}/results"
    )


def forecast(
    spark: SparkSession, *, changelog: str, test_from: date, folder: str
) -> None:
    """Train a forecaster for the chart series; save the model, errors and test-period forecasts."""
    changelog_df = _open_changelog(spark, changelog).read()
    test_start = datetime.combine(test_from, time(), UTC)
    learning.forecast_series(changelog_df, test_start, folder).write.parquet(
        f"{folder}/results"
    )


def score_activity(
    spark: SparkSession,
    *,
    readings: str,
    model: str,
    table: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Predict each window's activity from streaming readings using a saved model."""
    stream = _stream_readings(spark, readings)
    await_queries(start_activity_scoring(stream, model, table, checkpoint, every))


def backfill(
    spark: SparkSession,
    *,
    readings: str,
    table: str,
    first_date: date | None = None,
    last_date: date | None = None,
) -> None:
    """Compute window means from archived readings and overwrite those dates in a table."""
    metrics_table.backfill(
        _read_readings(spark, readings), table, first_date, last_date
    )


def compact(spark: SparkSession, *, changelog: str, table: str) -> None:
    """Compact a changelog into a table with the latest revision of each window."""
    metrics_table.compact(_open_changelog(spark, changelog).read(), table)


def merge(
    spark: SparkSession, *, readings: str, table: str, changelog: str | None = None
) -> None:
    """Merge recomputed windows into a table, initialising it from --changelog if it is missing."""
    if changelog and not VersionedTable(spark, table).exists():
        metrics_table.create_merge_target(
            _open_changelog(spark, changelog).read(), table
        )
    metrics_table.merge_windows(
        compute_archive_means(_read_readings(spark, readings)), table
    )


def rollup(spark: SparkSession, *, readings: str, table: str) -> None:
    """Aggregate readings from new files into the minute, hour and day rollups."""
    rollup_job.load_new_files(spark, readings, table)


def curate(spark: SparkSession, *, readings: str, channels: str, folder: str) -> None:
    """Write deduplicated valid readings and quarantine the rest with a rejection reason."""
    ranges = read_path(spark, channels, "sensor_channels")
    curation.curate(_read_readings(spark, readings), ranges, folder)


def erase(
    spark: SparkSession,
    *,
    folder: str,
    devices: list[str],
    readings: str | None = None,
    labels: str | None = None,
) -> None:
    """Erase devices from an archive, initialising it from --readings and --labels if missing."""
    archive = erasure.Archive(spark, folder)
    if readings and labels and not archive.readings.exists():
        archive.fill(
            _read_readings(spark, readings), read_path(spark, labels, "session_labels")
        )
    if remaining_paths := archive.erase(devices):
        raise SystemExit(
            "\n".join(["To finish, delete what earlier runs wrote:", *remaining_paths])
        )


def count_devices(
    spark: SparkSession, *, readings: str, table: str, increment: str
) -> None:
    """Add a batch of readings to the hourly sketches of active devices and sessions."""
    fleet_tables.add_activity(_read_readings(spark, readings), table, increment)


def calibrate(spark: SparkSession, *, readings: str, table: str) -> None:
    """Fit a magnetometer calibration for each device and update the calibration table."""
    fleet_tables.update_calibrations(_read_readings(spark, readings), table)


def expire(
    spark: SparkSession,
    *,
    table: str,
    changelog: str | None = None,
    keep_days: int = retention.RETENTION_DAYS,
) -> None:
    """Downsample expired windows to hourly aggregates, after adding new ones from --changelog."""
    if changelog:
        retention.add_windows(_open_changelog(spark, changelog).read(), table)
    retention.expire(VersionedTable(spark, table, METRIC_DATE), keep_days)


def application_metrics(
    spark: SparkSession,
    *,
    requests: str,
    target: str,
    table: str = "application_metrics",
) -> None:
    """Drop and rebuild the service health table in the Spark catalogue or a database."""
    request_log = read_path(spark, requests, "request_log")
    if target.startswith("jdbc:"):
        db_table = DatabaseTable.at(spark, target, table)
        application_metrics_job.rebuild_in_database(request_log, db_table)
    else:
        application_metrics_job.rebuild(request_log, target, table)


def show(
    spark: SparkSession,
    *,
    table: str,
    job: Literal[*RESULTS] | None = None,
    output: str | None = None,
) -> None:
    """Preview or export a stored table; with --job, derive that job's final result first."""
    candidates = VersionedTable(spark, table), CompactedLog(spark, table)
    source = next((candidate for candidate in candidates if candidate.exists()), None)
    df = source.read() if source else spark.read.parquet(table)
    _write_or_show(RESULTS[job](df) if job else df, output)


def superseded(spark: SparkSession, *, table: str) -> None:
    """List a table's directories that contain only superseded rows, for cleanup."""
    for folder in VersionedTable(spark, table).superseded_folders():
        print(folder)


def query(
    spark: SparkSession,
    *,
    name: Literal[*all_queries()],
    data: str,
    output: str | None = None,
) -> None:
    """Run a predefined query on a directory of tables; write or preview the result."""
    _write_or_show(all_queries()[name](spark, data), output)


COMMANDS = (
    ingest,
    validate,
    load_exports,
    metrics,
    bounded_metrics,
    replay,
    dashboard,
    chain,
    serve,
    follow_log,
    follow_readings,
    range_alerts,
    train_activity,
    score_activity,
    learn_motion,
    forecast,
    backfill,
    compact,
    merge,
    rollup,
    curate,
    erase,
    count_devices,
    calibrate,
    expire,
    application_metrics,
    show,
    superseded,
    query,
)


def _write_or_show(df: DataFrame, output: str | None) -> None:
    if output:
        df.write.parquet(output)
    else:
        df.show()


def _read_readings(spark: SparkSession, path: str) -> DataFrame:
    return read_path(spark, path, "sensor_readings")


def _stream_readings(spark: SparkSession, path: str) -> DataFrame:
    return stream_path(spark, path, "sensor_readings")


def _open_changelog(spark: SparkSession, uri: str) -> metric_jobs.Changelog:
    """Open a changelog directory or a ``jdbc:...#table`` table (default ``sensor_metrics``)."""
    if not uri.startswith("jdbc:"):
        return BatchLog(spark, uri)
    return MetricsDatabase.at(spark, uri, "sensor_metrics")
