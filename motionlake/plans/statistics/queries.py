"""Queries that describe the distribution of the readings, exactly or from sketches."""

from pyspark.sql import DataFrame, SparkSession

from motionlake.common.workspace import new_scratch_path
from motionlake.jobs import fleet_tables
from motionlake.operators import sketches, statistics
from motionlake.operators.readings import acceleration_samples
from motionlake.sources.tables import read_readings


def window_channel_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, range, median, dispersion and RMS per window and channel.

    Aggregates across devices, with an exact median. NaN and infinite values are counted but
    excluded from the other statistics.
    """
    return statistics.compute_window_channel_statistics(read_readings(spark, data_dir))


def circular_angle_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the circular and arithmetic means of yaw, pitch and roll.

    One row per device, window and angle. The arithmetic mean of 179 and -179 degrees is 0; the
    circular mean is 180.
    """
    return statistics.compute_circular_angle_means(read_readings(spark, data_dir))


def mean_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rotational mean of the orientations per session and window.

    The quaternion is null where the readings are so dispersed that ``agreement`` is below 0.55.
    """
    return statistics.compute_mean_rotation(read_readings(spark, data_dir))


def principal_motion_axis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's principal axis of motion in the device frame.

    The axis is the first principal component of acceleration, or null if no direction dominates.
    """
    return statistics.compute_principal_motion_axis(
        acceleration_samples(read_readings(spark, data_dir))
    )


def approx_channel_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentiles of every channel, for chart ranges and alert thresholds.

    One row per sensor, channel and percentile. Each estimate is a finite value from the input.
    """
    return sketches.estimate_channel_quantiles(read_readings(spark, data_dir))


def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct devices and sessions per hour, day and overall from stored hourly sketches.

    ``n_rows`` is exact, and the estimates have a standard error of under 1%.
    """
    readings = read_readings(spark, data_dir)
    hourly_table = fleet_tables.add_activity(
        readings, new_scratch_path(spark, "hourly-activity"), "archive"
    )
    return sketches.active_devices(hourly_table.read())
