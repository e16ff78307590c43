"""Channel means per time window, and the changelog in which their revisions are stored."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    first,
    max_by,
    timestamp_micros,
    unix_micros,
    when,
    window,
)

from motionlake.common.joins import join_null_safe
from motionlake.functions.clock import MICROS_PER_SECOND, SECONDS_PER, utc_date
from motionlake.functions.columns import floor_div
from motionlake.operators.blocks import consecutive_pairs
from motionlake.operators.envelopes import with_event_time
from motionlake.operators.readings import each_reading_once, all_not_null
from motionlake.schemas import (
    CHANNELS,
    MEANS,
    WINDOW_COLUMNS,
    WINDOW_KEY,
    WINDOW_SECONDS,
)

# Stored metrics are partitioned by the UTC date of ``startdate``.
METRIC_DATE = "metric_date"


def event_window(
    seconds: int = WINDOW_SECONDS, slide_seconds: int | None = None
) -> Column:
    """Return a reading's epoch-aligned, half-open windows. Null timestamps match no window."""
    return window(
        "sensor_timestamp", f"{seconds} seconds", f"{slide_seconds or seconds} seconds"
    )


def window_bounds() -> list[Column]:
    """Return the bounds of ``window`` as ``startdate`` and ``enddate``."""
    return [col("window.start").alias("startdate"), col("window.end").alias("enddate")]


def compute_window_means(
    readings: DataFrame,
    keys: Sequence[str] = ("sensor_name",),
    seconds: int = WINDOW_SECONDS,
    slide_seconds: int | None = None,
    extras: Sequence[Column] = (),
) -> DataFrame:
    """Compute ``n_readings``, arithmetic channel means and any ``extras`` per window and ``keys``.

    Works on batches and streams, with one shuffle of partial sums. Nulls are skipped and NaN
    propagates; angles are not wrapped and quaternions are not normalised.
    """
    means = [avg(column).alias(mean) for column, mean in zip(CHANNELS.values(), MEANS)]
    return (
        readings.groupBy(event_window(seconds, slide_seconds), *keys)
        .agg(count("*").alias("n_readings"), *means, *extras)
        .select(*window_bounds(), "*")
        .drop("window")
    )


def compute_archive_means(readings: DataFrame) -> DataFrame:
    """Compute window means of archived readings, deduplicating retried loads."""
    timestamped = readings.filter(all_not_null("sensor_time"))
    deduplicated = each_reading_once(
        timestamped, "sensor_name", "sensor_time", *CHANNELS.values()
    )
    return compute_window_means(with_event_time(deduplicated))


def with_metric_date(metrics: DataFrame) -> DataFrame:
    """Add the partition column for stored metrics."""
    return metrics.withColumn(METRIC_DATE, utc_date("startdate"))


def newest_revisions(
    changelog: DataFrame, keys: Sequence[str] = WINDOW_KEY
) -> DataFrame:
    """Return the row with the highest ``batch_id`` per key. Older revisions never fill nulls."""
    latest_values = [
        max_by(c, "batch_id").alias(c) for c in changelog.columns if c not in keys
    ]
    return changelog.groupBy(*keys).agg(*latest_values).select(*changelog.columns)


def compact(changelog: DataFrame) -> DataFrame:
    """Return the latest revision per window and sensor, with total revision and row counts."""
    value_columns = ("enddate", "batch_id", *MEANS)
    revisions = changelog.groupBy(*WINDOW_KEY, "batch_id").agg(
        count("*").alias("n_rows"),
        *[first(name).alias(name) for name in ("enddate", *MEANS)],
    )
    return (
        revisions.groupBy(*WINDOW_KEY)
        .agg(
            count("*").alias("n_revisions"),
            F.sum("n_rows").alias("n_rows"),
            *[max_by(name, "batch_id").alias(name) for name in value_columns],
        )
        .select(*WINDOW_COLUMNS, "batch_id", "n_revisions", "n_rows", *MEANS)
    )


def compare_replay(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each metric after a replay as 'new', 'same' or 'revised' based on its reading count."""
    counts = before.select(*WINDOW_KEY, col("n_readings").alias("n_before"))
    outcome = (
        when(col("n_before") == 0, "new")
        .when(col("n_before") == col("n_readings"), "same")
        .otherwise("revised")
    )
    return (
        join_null_safe(after, counts, WINDOW_KEY, "left")
        .fillna({"n_before": 0})
        .select(
            *WINDOW_COLUMNS, "n_readings", "n_before", outcome.alias("outcome"), *MEANS
        )
    )


def find_coverage_gaps(changelog: DataFrame) -> DataFrame:
    """Find gaps in each sensor's stored windows and flag those in which other sensors reported."""
    window_micros = WINDOW_SECONDS * MICROS_PER_SECOND
    day_micros = SECONDS_PER["day"] * MICROS_PER_SECOND
    starts = changelog.select("sensor_name", unix_micros("startdate").alias("start"))
    gaps = (
        consecutive_pairs(starts, ["sensor_name"], "start", day_micros)
        .withColumn("gap_start", col("earlier") + window_micros)
        .filter(col("later") > col("gap_start"))
    )
    # The sensor itself has no window inside its gap, so any window there is another sensor's.
    previous_starts = consecutive_pairs(starts, [], "start", day_micros).select(
        col("earlier").alias("latest_start"), "later"
    )
    return gaps.join(previous_starts, "later").select(
        "sensor_name",
        timestamp_micros("gap_start").alias("gap_start"),
        timestamp_micros("later").alias("gap_end"),
        floor_div(col("later") - col("gap_start"), window_micros).alias("n_missing"),
        (col("latest_start") >= col("gap_start")).alias("others_reported"),
    )
