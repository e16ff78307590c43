"""Fused orientation matches simulated ground truth and device-recorded orientation."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import count, percentile

from motionlake.functions.clock import SECOND
from motionlake.plans.signals import queries as signals
from motionlake.schemas import AXES, QUATERNION
from tests.builders import (
    T0,
    to_epoch_nanos,
    assign_sequential_ids,
    reading,
    write_tables,
)

DOWN = np.array([0, 0, -9.8])
FIELD = np.array([0, 20, -45])
OWN_IRON = np.array([25, -30, 10])


def true_angles(seconds):
    yaw = math.remainder(0.7 * seconds, math.tau)
    return yaw, math.sin(0.9 * seconds), 2 * math.sin(seconds / 2)


def true_rotation_matrix(seconds):
    (cz, sz), (cx, sx), (cy, sy) = (
        (math.cos(a), math.sin(a)) for a in true_angles(seconds)
    )
    rotation_z = np.array([[cz, -sz, 0], [sz, cz, 0], [0, 0, 1]])
    rotation_x = np.array([[1, 0, 0], [0, cx, -sx], [0, sx, cx]])
    return rotation_z @ rotation_x @ np.array([[cy, 0, sy], [0, 1, 0], [-sy, 0, cy]])


def simulate_rotating_phone(until=30):
    """Yield gyroscope (20 Hz), magnetometer (4 Hz) and gravity (1 Hz) rows across a block boundary."""
    for tick in range(-600, 20 * until):
        seconds = tick / 20
        world_to_phone = true_rotation_matrix(seconds).T
        omega = (
            world_to_phone
            @ (
                true_rotation_matrix(seconds + 1e-5)
                - true_rotation_matrix(seconds - 1e-5)
            )
            / 2e-5
        )
        yield reading(seconds, (omega[2, 1], omega[0, 2], omega[1, 0]), "gyroscope")
        if tick % 5 == 0:
            yield reading(seconds, world_to_phone @ FIELD + OWN_IRON, "magnetometer")
        if tick % 20 == 0:
            yield reading(seconds, world_to_phone @ DOWN, "gravity")


@pytest.fixture
def fuse(spark, tmp_path):
    def run_fusion(rows):
        data_dir = write_tables(tmp_path, sensor_readings=assign_sequential_ids(rows))
        fused = signals.fuse_orientation(spark, data_dir).collect()
        return {(row.sensor_time - T0) / SECOND: row for row in fused}

    return run_fusion


def max_angle_error(fused, angle_names):
    return max(
        abs(math.remainder(row[name] - true_angle, math.tau))
        for seconds, row in fused.items()
        for name, true_angle in zip(("yaw", "pitch", "roll"), true_angles(seconds))
        if name in angle_names
    )


def test_tracks_rotation_despite_hard_iron_bias_and_invalid_rows(fuse):
    edge_case_rows = [
        reading(3.01, (math.nan, 0, 0), "gyroscope"),
        reading(4.01, (-9999, 0, 0), "gravity"),
        reading(5.01, (math.inf, 0, 0), "magnetometer"),
        reading(6, sensor="orientation", **dict.fromkeys(QUATERNION, 0.0)),
        reading(7, sensor="orientation", **dict.fromkeys(QUATERNION, 0.5)),
    ]
    fused = fuse(
        [*simulate_rotating_phone(), *simulate_rotating_phone(), *edge_case_rows]
    )
    assert len(fused) == 1200
    assert max_angle_error(fused, {"yaw", "pitch", "roll"}) < 0.01
    assert {row.heading for row in fused.values()} == {"calibrated"}
    assert [fused[s].recorded for s in (5, 6, 7)] == ["missing", "faulty", "usable"]
    assert fused[6].deviation is None and fused[7].deviation > 1


def test_estimates_tilt_without_magnetometer(fuse):
    fused = fuse(
        row for row in simulate_rotating_phone() if row["sensor_name"] != "magnetometer"
    )
    assert {row.heading for row in fused.values()} == {"unknown"}
    assert {(row.yaw, row.qw, row.heading_age) for row in fused.values()} == {
        (None, None, None)
    }
    assert max_angle_error(fused, {"pitch", "roll"}) < 0.01


@pytest.mark.parametrize(
    "sensor, age", [("magnetometer", "heading_age"), ("gravity", "tilt_age")]
)
def test_integrates_gyroscope_across_blocks_after_sensor_dropout(fuse, sensor, age):
    def is_after_dropout(row):
        return row["sensor_name"] == sensor and row["sensor_time"] > to_epoch_nanos(-10)

    fused = fuse(
        row for row in simulate_rotating_phone(until=70) if not is_after_dropout(row)
    )
    assert len(fused) == 2000
    assert max_angle_error(fused, {"yaw", "pitch", "roll"}) < 0.05
    assert [fused[seconds][age] for seconds in (-10, 0, 65)] == pytest.approx(
        [0, 10, 75]
    )


def test_estimate_initializes_from_gravity_and_persists_across_long_gap(fuse):
    rows = [reading(0, sensor="gyroscope"), reading(1, (0, -9.8, 0), "gravity")]
    fused = fuse([*rows, reading(9_000, sensor="gyroscope")])
    pitches = [fused[seconds].pitch for seconds in (0, 1, 9_000)]
    assert pitches == pytest.approx([None, math.pi / 2, math.pi / 2])
    assert fused[9_000].tilt_age == 8_999


def test_falls_back_to_gyroscope_when_gravity_sensor_is_stuck(fuse):
    rows = list(simulate_rotating_phone())
    last_valid_row, *stuck_rows = [
        row for row in rows if row["sensor_name"] == "gravity"
    ][10:16]
    for row in stuck_rows:
        row.update({axis: last_valid_row[axis] for axis in AXES})
    assert max_angle_error(fuse(rows), {"yaw", "pitch", "roll"}) < 0.01


def test_planar_rotation_gives_correct_heading_despite_hard_iron_bias(fuse):
    rows = []
    for seconds in np.arange(0, 10, 0.1).tolist():
        north = np.array([math.sin(0.7 * seconds), math.cos(0.7 * seconds), 0])
        field = FIELD[1] * north + [0, 0, FIELD[2]] + OWN_IRON
        values_by_sensor = {
            "gyroscope": (0, 0, 0.7),
            "gravity": DOWN,
            "magnetometer": field,
        }
        rows += [
            reading(seconds, values, sensor)
            for sensor, values in values_by_sensor.items()
        ]
    fused = fuse(rows)
    assert len(fused) == 100 and {row.heading for row in fused.values()} == {"partial"}
    assert max_angle_error(fused, {"yaw"}) < 0.01


def test_estimates_match_recorded_orientation(spark, data_dir):
    fused_df = signals.fuse_orientation(spark, data_dir)
    calibrated_df = fused_df.filter("heading = 'calibrated' AND recorded = 'usable'")
    n, (median, p90) = calibrated_df.agg(
        count("*"), percentile("deviation", [0.5, 0.9])
    ).first()
    assert n > 2_000
    assert median < math.radians(5) and p90 < math.radians(15)
