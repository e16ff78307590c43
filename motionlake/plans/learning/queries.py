"""Queries that train, save and apply models, or run similarity search on fleet motion data.

A *motion window* is a session's accelerometer samples within one 10-second window, provided there
are at least 20. Sessions whose id ends in 0 to 3 are *held out*: no model trains on their labels.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from motionlake.common.workspace import new_scratch_path
from motionlake.jobs import fleet_tables, learning
from motionlake.models import activity, forecast, gyroscope
from motionlake.operators import neighbours
from motionlake.operators.metrics import newest_revisions
from motionlake.operators.motion import MOTION_WINDOW_KEY, compute_magnitude_profiles
from motionlake.operators.readings import acceleration_samples
from motionlake.sources.batch_log import BatchLog
from motionlake.sources.tables import read_readings, read_table, stream_table
from motionlake.streaming.activity import start_activity_scoring
from motionlake.streaming.runner import await_queries

FORECAST_TEST_FROM = datetime(2025, 3, 8, tzinfo=UTC)


def classify_session_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each session's activity, and save the model and its holdout accuracy.

    One row per session with accelerometer samples, labelled or not. ``label`` is the latest label
    assigned by the owner.
    """
    readings = read_readings(spark, data_dir)
    labels = read_table(spark, data_dir, "session_labels")
    return learning.classify_sessions(
        readings, labels, new_scratch_path(spark, "session-activity")
    )


def activity_model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the session classifier's holdout accuracy, per label and overall."""
    return activity.compute_holdout_accuracy(classify_session_activity(spark, data_dir))


def stream_activity_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on archived windows, then predict each window's activity in a stream.

    Each window is scored using only its own rows, and is rescored whenever late rows arrive.
    """
    scratch_dir = new_scratch_path(spark, "window-activity")
    labels = read_table(spark, data_dir, "session_labels")
    learning.train_window_classifier(
        read_readings(spark, data_dir), labels, scratch_dir
    )
    readings_stream = stream_table(spark, data_dir, "sensor_readings")
    model_path = learning.model_path(scratch_dir)
    output_path = f"{scratch_dir}/predictions"
    await_queries(
        start_activity_scoring(
            readings_stream, model_path, output_path, f"{scratch_dir}/checkpoint"
        )
    )
    return newest_revisions(
        BatchLog(spark, output_path).read(), MOTION_WINDOW_KEY
    ).select(
        *MOTION_WINDOW_KEY,
        "n_rows",
        activity.is_held_out().alias("held_out"),
        "predicted",
    )


def cluster_motion_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each motion window an intensity level from 0 (lowest) to 4.

    The levels are found by k-means on a low, a middle and a high decile of the magnitude.
    """
    return learning.cluster_windows(
        read_readings(spark, data_dir), new_scratch_path(spark, "intensity")
    )


def anomalous_motion_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score for each motion window, relative to the fleet.

    ``score`` is the squared Mahalanobis distance of the window's spread along the three axes.
    """
    return learning.score_anomalies(
        read_readings(spark, data_dir), new_scratch_path(spark, "anomalies")
    )


def forecast_sensor_series(
    spark: SparkSession, data_dir: str, test_from: datetime = FORECAST_TEST_FROM
) -> DataFrame:
    """Forecast the points from ``test_from`` onwards, and save the model and its errors.

    Each point is forecast from the three immediately preceding it, with weights fitted on data
    before ``test_from``.
    """
    changelog = read_table(spark, data_dir, "sensor_metrics")
    return learning.forecast_series(
        changelog, test_from, new_scratch_path(spark, "forecast")
    )


def forecast_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each series' forecast error with a naive baseline that repeats the previous value."""
    return forecast.compute_forecast_errors(forecast_sensor_series(spark, data_dir))


def calibrate_magnetometer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit, store and return each device's magnetic offset and field strength for compass correction.

    The fit is null for a device with fewer than 20 readings, or one that was not rotated in all
    directions.
    """
    path = new_scratch_path(spark, "calibrations")
    return fleet_tables.update_calibrations(read_readings(spark, data_dir), path).read()


def gyroscope_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each device's gyroscope bias and noise per axis from near-stationary readings.

    Sigma clipping drops values more than three standard deviations from the mean, for up to ten
    iterations.
    """
    return gyroscope.estimate_bias(read_readings(spark, data_dir))


def similar_motion_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each motion window's three approximate nearest neighbours in other sessions.

    Windows are compared by the nine deciles of their magnitude. Reported distances are exact, and
    over 90% are within 5% of the distance to the window's true third-nearest neighbour.
    """
    samples = acceleration_samples(read_readings(spark, data_dir))
    return neighbours.similar_windows(compute_magnitude_profiles(samples))
