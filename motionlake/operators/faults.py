"""Detect devices that send invalid readings, and stuck, drifting or inconsistent sensors."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, radians, unix_micros, when

from motionlake.functions.clock import MICROS_PER_SECOND, event_micros, parse_arrival
from motionlake.functions.columns import any_of, is_finite
from motionlake.functions.geometry import (
    Vector,
    dot,
    norm,
    quaternion_from_angles,
    vector,
)
from motionlake.operators.blocks import TIME_BLOCK
from motionlake.operators.ranges import is_out_of_range, with_ranges
from motionlake.operators.readings import (
    count_readings,
    all_not_null,
    is_valid_orientation,
    is_sensor,
    deduplicate_by_sensor_time,
    three_axis_samples,
)
from motionlake.operators.runs import RunSpec, as_spans, is_boundary_run
from motionlake.schemas import ANGLES, AXES, MAGNETOMETER, ORIENTATION, QUATERNION

# Maximum deviation of a quaternion's norm from 1, and of its rotation from the Euler angles (rad).
LENGTH_TOLERANCE = 0.01
ANGLE_TOLERANCE = 0.05


def compute_device_health(
    readings: DataFrame, channels: DataFrame, tolerance_seconds: int = 60
) -> DataFrame:
    """Count each device's readings by defect type, with the defect-free fraction as ``sound_share``.

    A reading can have several defects. It is late or future-dated if its arrival time and event
    time differ by more than ``tolerance_seconds``.
    """
    delay = col("delay")
    tolerance_micros = tolerance_seconds * MICROS_PER_SECOND
    defects = {
        "n_unidentified": ~all_not_null("session_id", "message_id"),
        "n_untimed": ~all_not_null("sensor_time"),
        "n_late": (delay > tolerance_micros).eqNullSafe(True),
        "n_from_future": (delay < -tolerance_micros).eqNullSafe(True),
        "n_unknown_sensor": ~all_not_null("is_listed"),
        "n_out_of_range": is_out_of_range(),
    }
    checked = (
        with_ranges(readings, channels)
        .withColumn("delay", unix_micros(parse_arrival()) - event_micros())
        .withColumns(defects)
    )
    flags = {name: col(name) for name in defects}
    conditions = {"n_readings": lit(True), **flags, "n_sound": ~any_of(flags.values())}
    device_counts = count_readings(checked, ["device_id"], **conditions).drop("n_rows")
    return device_counts.withColumn("sound_share", col("n_sound") / col("n_readings"))


def find_stuck_sensor_runs(readings: DataFrame, min_samples: int = 5) -> DataFrame:
    """Find runs of at least ``min_samples`` identical samples from a three-axis sensor."""
    run_spec = RunSpec(
        ["session_id", "sensor_name"], TIME_BLOCK, equal=AXES, totals=["n_samples"]
    )
    samples = _to_single_sample_spans(three_axis_samples(readings))
    has_min_samples = col("n_samples") >= min_samples
    partial_runs = run_spec.within_blocks(samples, keep_lone=min_samples < 2)
    runs = run_spec.stitch(partial_runs.filter(has_min_samples | is_boundary_run()))
    return runs.filter(has_min_samples).select(
        *run_spec.keys,
        col("first").alias("first_time"),
        col("last").alias("last_time"),
        "n_samples",
        *AXES,
    )


def build_accuracy_spans(readings: DataFrame) -> DataFrame:
    """Build intervals of constant magnetometer accuracy; each session's last one is open-ended."""
    with_accuracy = readings.filter(
        is_sensor(MAGNETOMETER) & is_finite("sensor_accuracy")
    )
    samples = deduplicate_by_sensor_time(
        with_accuracy, ["session_id"], ["sensor_accuracy"]
    )
    run_spec = RunSpec(
        ["session_id"], TIME_BLOCK, equal=["sensor_accuracy"], totals=["n_samples"]
    )
    return run_spec.find(_to_single_sample_spans(samples)).select(
        "session_id",
        col("first").alias("valid_from"),
        col("next_first").alias("valid_to"),
        "sensor_accuracy",
        "n_samples",
    )


def check_orientation_consistency(readings: DataFrame) -> DataFrame:
    """Count incomplete, non-unit, mismatched and consistent orientation readings per device."""
    status = (
        when(~is_finite(*ANGLES, *QUATERNION).eqNullSafe(True), "incomplete")
        .when(F.abs(norm(vector(QUATERNION)) - 1) > LENGTH_TOLERANCE, "not_unit")
        .when(~_matches_quaternion(vector(ANGLES)), "mismatched")
        .otherwise("consistent")
    )
    classified = readings.filter(is_sensor(ORIENTATION)).withColumn("finding", status)
    conditions = {
        f"n_{name}": col("finding") == name
        for name in ("incomplete", "not_unit", "mismatched", "consistent")
    }
    return count_readings(
        classified, ["device_id"], n_readings=lit(True), **conditions
    ).drop("n_rows")


def infer_angle_units(readings: DataFrame) -> DataFrame:
    """Infer the ``unit`` in which most of each session's angles match their quaternion.

    The unit is 'radians' or 'degrees', or null if neither or both match.
    """
    valid_readings = readings.filter(
        is_valid_orientation() & is_finite(*ANGLES) & all_not_null("session_id")
    )
    session_counts = count_readings(
        valid_readings,
        ["session_id"],
        n_readings=lit(True),
        n_radians=_matches_quaternion(vector(ANGLES)),
        n_degrees=_matches_quaternion([radians(angle) for angle in vector(ANGLES)]),
    )
    is_radians, is_degrees = (
        2 * col(n) > col("n_readings") for n in ("n_radians", "n_degrees")
    )
    unit = when(is_radians & ~is_degrees, "radians").when(
        is_degrees & ~is_radians, "degrees"
    )
    return session_counts.withColumn("unit", unit).drop("n_rows")


def _matches_quaternion(angles: Vector) -> Column:
    # The dot product of two unit quaternions is the cosine of half the rotation angle between them.
    quaternion = vector(QUATERNION)
    alignment = F.abs(dot(quaternion, quaternion_from_angles(*angles)))
    return alignment >= math.cos(ANGLE_TOLERANCE / 2) * norm(quaternion)


def _to_single_sample_spans(samples: DataFrame) -> DataFrame:
    return as_spans(samples, "sensor_time").withColumn("n_samples", lit(1))
