"""Queries that build or maintain a stored table and return its contents."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from motionlake.common.workspace import new_scratch_path
from motionlake.jobs import curation, erasure, metrics_table, retention, rollup
from motionlake.operators.metrics import METRIC_DATE, compute_archive_means
from motionlake.schemas import MEANS, WINDOW_COLUMNS
from motionlake.sources.database import MetricsDatabase, new_metrics_table
from motionlake.sources.tables import read_table

SECOND_LOAD_FROM = datetime(2025, 3, 6, tzinfo=UTC)


def backfill_sensor_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the window means of the whole archive into a date-partitioned table.

    Rows from retried loads are deduplicated, but re-sent messages are counted again. Readings
    without a timestamp are excluded.
    """
    readings = read_table(spark, data_dir, "sensor_readings")
    table = metrics_table.backfill(readings, new_scratch_path(spark, "backfill"))
    return table.read().select(*WINDOW_COLUMNS, METRIC_DATE, "n_readings", *MEANS)


def compact_metrics_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the changelog to the latest row per window and sensor.

    ``n_revisions`` and ``n_rows`` count the revisions and source rows compacted into each row. The
    source changelog is not modified.
    """
    changelog = read_table(spark, data_dir, "sensor_metrics")
    return (
        metrics_table.compact(changelog, new_scratch_path(spark, "compacted"))
        .read()
        .drop(METRIC_DATE)
    )


def upsert_sensor_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert windows recomputed from the archive into the current metrics.

    A recomputed window fully replaces a stored one. ``action`` is 'updated', 'inserted' or 'kept'.
    """
    path = new_scratch_path(spark, "merged")
    metrics_table.create_merge_target(
        read_table(spark, data_dir, "sensor_metrics"), path
    )
    recomputed = compute_archive_means(read_table(spark, data_dir, "sensor_readings"))
    return metrics_table.merge_windows(recomputed, path).read().drop(METRIC_DATE)


def incremental_metrics_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build minute, hour and day rollups by loading the archive one arrival date at a time.

    One row per period, sensor and channel with the count, mean and range of its finite values. Late
    readings update earlier periods, so the result matches a full recompute.
    """
    readings = read_table(spark, data_dir, "sensor_readings")
    table = rollup.load_by_arrival_date(readings, new_scratch_path(spark, "rollup"))
    return rollup.period_means(table.read())


def expire_old_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample old windows to hourly rows in a stored copy of the metrics.

    The latest date and the two before it stay in the 'recent' tier. An 'hourly' row averages the
    finite means of its ``n_windows`` windows.
    """
    changelog = read_table(spark, data_dir, "sensor_metrics")
    table = retention.add_windows(changelog, new_scratch_path(spark, "retention"))
    retention.expire(table)
    return table.read().select(*retention.TIERED_COLUMNS)


def append_metrics_to_database(
    spark: SparkSession, data_dir: str, database: MetricsDatabase | None = None
) -> DataFrame:
    """Write the changelog to a database in two loads, retry the second, and read the table back.

    If ``database`` is omitted, a new table is created at ``spark.motionlake.database.url``. A local
    session without that setting falls back to an in-memory database.
    """
    database = database or new_metrics_table(spark)
    changelog = read_table(spark, data_dir, "sensor_metrics")
    is_second_load = col("startdate") >= lit(SECOND_LOAD_FROM)
    for load_filter in (~is_second_load, is_second_load, is_second_load):
        database.load(changelog.filter(load_filter))
    return database.read()


def curate_reading_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all clean and quarantined readings with their normalized name and ``verdict``."""
    readings = read_table(spark, data_dir, "sensor_readings")
    channels = read_table(spark, data_dir, "sensor_channels")
    clean_table, quarantine_table = curation.curate(
        readings, channels, new_scratch_path(spark, "curated")
    )
    columns = "reading_id", "session_id", "sensor_name", "sensor_time"
    clean_df = clean_table.read().select(*columns, lit(curation.CLEAN).alias("verdict"))
    return clean_df.unionByName(quarantine_table.read().select(*columns, "verdict"))


def erase_device_data(
    spark: SparkSession, data_dir: str, device_ids: list[str] | None = None
) -> DataFrame:
    """Erase devices from a copy of the archive and return the updated window means.

    Defaults to the device with the most readings. The means exclude all erased readings, and
    ``n_erased`` counts the readings removed from each window.
    """
    readings = read_table(spark, data_dir, "sensor_readings")
    archive = erasure.Archive(spark, new_scratch_path(spark, "erasure"))
    archive.fill(readings, read_table(spark, data_dir, "session_labels"))
    archive.erase(
        erasure.top_devices_by_readings(readings) if device_ids is None else device_ids
    )
    return archive.means.read().select(
        *WINDOW_COLUMNS, "n_readings", "n_erased", *MEANS
    )
