"""Queries that filter, align and analyze each session's signals.

They operate on *samples*: readings with a session, a timestamp and three finite values. Samples
with the same sensor and timestamp are deduplicated, keeping the first one loaded. A sample's
*magnitude* is the Euclidean norm of its vector.
"""

from pyspark.sql import DataFrame, SparkSession

from motionlake.models.magnetometer import remove_magnetic_offsets
from motionlake.operators import fusion, motion, signals, steps
from motionlake.operators.readings import acceleration_samples
from motionlake.sources.tables import read_readings


def align_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join accelerometer samples to the latest gyroscope, gravity and magnetometer values.

    A sensor's columns are null if it has no sample within the two-second lookback.
    """
    return signals.align_sensors(read_readings(spark, data_dir))


def resample_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the three-axis sensors onto a common 5 Hz grid.

    Values are interpolated linearly, but not across gaps of more than 1.5 seconds.
    """
    return signals.resample(read_readings(spark, data_dir))


def smooth_acceleration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Low-pass filter each session's acceleration with a time constant of half a second.

    One row per sample. Weights decay with the actual elapsed time, so the filter handles irregular
    sampling.
    """
    return signals.smooth(_read_acceleration_samples(spark, data_dir))


def world_frame_acceleration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rotate acceleration into the world frame to separate vertical and horizontal motion.

    Each sample is rotated by the latest valid quaternion, and is dropped if that quaternion is
    over a second old.
    """
    return signals.world_frame_acceleration(read_readings(spark, data_dir))


def integrate_gyroscope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integrate angular velocity into each session's cumulative rotation about each axis.

    One row per sample, with unwrapped angles in radians. After a gap of over a second, a new
    ``segment`` starts from zero.
    """
    return signals.integrate_gyroscope(read_readings(spark, data_dir))


def fuse_orientation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each session's orientation by sensor fusion, to replace missing or faulty readings.

    One row per timestamp, with angles and a quaternion. ``heading`` indicates the quality of the
    yaw, two age columns show how long the estimate has relied on the gyroscope alone, and
    ``deviation`` is the angle between the estimate and the device-reported orientation.
    """
    readings = read_readings(spark, data_dir)
    return fusion.fuse_orientation(readings, remove_magnetic_offsets(readings))


def rolling_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect accelerometer outliers against a rolling baseline of the preceding five seconds.

    Requires a baseline of at least 20 samples and a ``score`` beyond five standard deviations.
    """
    return motion.rolling_spikes(_read_acceleration_samples(spark, data_dir))


def dominant_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dominant acceleration frequency in each window, such as a walking cadence.

    Frequencies from 0.1 to 4.9 Hz are evaluated in every 10-second window with at least 20 samples.
    """
    return motion.dominant_frequency(_read_acceleration_samples(spark, data_dir))


def step_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the steps in each session.

    A step is a magnitude peak above 1.5 m/s2 that occurs at least 350 ms after the previous step.
    """
    return steps.step_counts(_read_acceleration_samples(spark, data_dir))


def motion_bouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each session into bouts of movement and rest.

    A second is 'moving' if its mean squared magnitude is above 0.1. A second without samples ends a
    bout.
    """
    return motion.motion_bouts(_read_acceleration_samples(spark, data_dir))


def detect_falls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely falls or drops: hard impacts after which the phone is stationary.

    One row per sample above 20 m/s2 that is followed, from one to three seconds later, by ten or
    more samples that are all below 0.5 m/s2.
    """
    return motion.detect_falls(read_readings(spark, data_dir))


def _read_acceleration_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return acceleration_samples(read_readings(spark, data_dir))
