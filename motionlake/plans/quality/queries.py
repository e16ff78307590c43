"""Queries on the completeness, timing and validity of the archived readings."""

from pyspark.sql import DataFrame, SparkSession

from motionlake.operators import faults, sessions, timing
from motionlake.sources.tables import read_readings, read_table


def device_health_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each device's reading counts by defect and its share of valid readings, for triage."""
    channels = read_table(spark, data_dir, "sensor_channels")
    return faults.compute_device_health(read_readings(spark, data_dir), channels)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each recording session: device, time range, row counts and missing sensors.

    Comparing ``n_rows``, ``n_readings`` and ``n_original`` reveals duplicates from retried loads
    and re-sent messages.
    """
    return sessions.session_summary(read_readings(spark, data_dir))


def lost_message_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lost messages from the gaps in each session's message ID sequence.

    One row per range of missing IDs between 0 and the highest ID received. IDs that are not plain
    digits are ignored.
    """
    return sessions.find_lost_message_ranges(read_readings(spark, data_dir))


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each device's late and out-of-order messages, to help choose a lateness threshold.

    One row per device, with the exact median, 95th percentile and maximum delay in
    microseconds. A delay of over a minute counts as late.
    """
    return timing.profile_arrival_delays(read_readings(spark, data_dir))


def sampling_rate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the observed sampling rate and its stability for each device and sensor.

    The rate is derived from the median interval within sessions. An interval of over 2.5 times the
    median counts as a stall.
    """
    return timing.profile_sampling_rates(read_readings(spark, data_dir))


def correct_session_clocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return corrected reading times for sessions with significant clock skew.

    A clock is skewed if 200 or more readings agree, within two seconds, on an offset of over a
    minute. Other sessions are excluded.
    """
    return timing.correct_clocks(read_readings(spark, data_dir))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a three-axis sensor was stuck on one value.

    One row per run of five or more identical samples in a session. Re-sent readings do not count.
    """
    return faults.find_stuck_sensor_runs(read_readings(spark, data_dir))


def orientation_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each device's quaternions have unit length and match its Euler angles.

    Each reading is classified as incomplete, not of unit length, mismatched by over 0.05 radians,
    or consistent.
    """
    return faults.check_orientation_consistency(read_readings(spark, data_dir))


def magnetometer_accuracy_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return magnetometer accuracy as validity intervals, showing when readings are reliable.

    Each interval ends when the next starts, so ``valid_to`` is null for a session's last interval.
    """
    return faults.build_accuracy_spans(read_readings(spark, data_dir))


def session_angle_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer whether each session uses radians or degrees, as mixed units distort pooled means."""
    return faults.infer_angle_units(read_readings(spark, data_dir))


def device_session_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap between each device's sessions to detect IDs shared by several phones."""
    return sessions.compute_session_overlaps(read_readings(spark, data_dir))
