"""Estimate a phone's orientation from its gyroscope, gravity sensor and magnetometer.

This is a complementary filter. Gyroscope readings are used to rotate earlier gravity and magnetic
field measurements into the current device frame, where they are averaged with exponentially
decaying weights. The gyroscope therefore tracks fast rotations without accumulating drift. Gravity
gives pitch and roll, and the horizontal component of the magnetic field gives the heading.

Because the filter is linear, each block of a session is first reduced to its net rotation and its
contribution to the state. A scan over those summaries then gives each block's initial state. If a
sensor stops reporting, the gyroscope propagates its last measurements until the session ends.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    atan2,
    bool_or,
    col,
    hypot,
    least,
    lit,
    min_by,
    pmod,
    when,
)

from motionlake.common.workspace import materialize
from motionlake.functions.clock import SECOND
from motionlake.functions.geometry import (
    cross,
    dot,
    norm,
    quaternion_from_angles,
    vector,
)
from motionlake.operators.blocks import TIME_BLOCK, map_blocks, with_block_overlap
from motionlake.operators.faults import LENGTH_TOLERANCE
from motionlake.operators.readings import all_not_null, is_sensor, magnitude
from motionlake.schemas import (
    ANGLES,
    AXIS_CHANNELS,
    GRAVITY,
    GYROSCOPE,
    MAGNETOMETER,
    ORIENTATION,
    QUATERNION,
)

# Column prefix and valid magnitude range for each sensor's vector.
INPUT_PREFIXES = {GYROSCOPE: "rate", GRAVITY: "down", MAGNETOMETER: "field"}
VALID_MAGNITUDE_RANGES = {
    GYROSCOPE: (0.0, 35.0),
    GRAVITY: (8.0, 12.0),
    MAGNETOMETER: (5.0, 200.0),
}

# In seconds: the decay time constants, and how long an angular rate stays valid.
DECAY_CONSTANTS = {"down": 0.5, "field": 1.0}
MAX_RATE_AGE = 1.0
BLOCK_SECONDS = TIME_BLOCK / SECOND
# Lower bound on decayed weights, so the state keeps its direction until the next measurement.
MIN_WEIGHT = 1e-60
# Exact repeats may indicate a stuck sensor. At this weight the gyroscope dominates for the first
# several seconds of repeats, and a phone that really is stationary is unaffected.
REPEAT_WEIGHT = 1e-9
# Filter state layout: x, y, z and the age of the last measurement, for gravity and for the magnetic
# field, followed by the number of calibrated axes.
_STATE_COLUMNS = [
    f"{prefix}_{part}" for prefix in DECAY_CONSTANTS for part in (*"xyz", "age")
] + ["n_calibrated"]
_INITIAL_STATE = np.array([0, 0, 0, np.inf] * len(DECAY_CONSTANTS) + [np.nan])


def fuse_orientation(
    readings: DataFrame, magnetometer_readings: DataFrame
) -> DataFrame:
    """Estimate the orientation at every timestamp at which one of the input sensors reported.

    ``magnetometer_readings`` must include ``n_calibrated``. ``heading`` indicates how reliable
    the yaw is: 'calibrated', 'partial', 'uncalibrated' (the error may be large) or 'unknown'
    (no magnetometer reading yet, so yaw and quaternion are null). Before the first gravity reading
    all angles are null. ``tilt_age`` and ``heading_age`` are the seconds since the last gravity and
    magnetometer readings. ``recorded`` says whether the phone's own orientation at that time is
    'missing', 'faulty' or 'usable', and ``deviation`` is the angle between a usable one and the
    estimate. The estimate never depends on the recorded orientation.
    """
    other_readings = readings.filter(
        _is_valid_reading(GYROSCOPE)
        | _is_valid_reading(GRAVITY)
        | is_sensor(ORIENTATION)
    )
    magnetometer_readings = magnetometer_readings.filter(
        _is_valid_reading(MAGNETOMETER)
    )
    pivoted = _pivot_sensors(
        other_readings.unionByName(magnetometer_readings, allowMissingColumns=True)
    )
    filtered = _apply_fusion_filter(materialize(pivoted, "instants"))

    up = [-component for component in vector(_axis_column_names("down"))]
    east = cross(vector(_axis_column_names("field")), up)
    north = cross(up, east)
    angles = {
        "yaw": atan2(-east[1], north[1]),
        "pitch": atan2(up[1], hypot(up[0], up[2])),
        "roll": atan2(-up[0], up[2]),
    }
    heading = (
        when(~all_not_null("yaw"), "unknown")
        .when(col("n_calibrated") == 3, "calibrated")
        .when(col("n_calibrated") > 0, "partial")
        .otherwise("uncalibrated")
    )
    recorded_quat = vector(f"recorded_{name}" for name in QUATERNION)
    is_usable = F.abs(norm(recorded_quat) - 1) <= LENGTH_TOLERANCE
    recorded_status = (
        when(is_usable, "usable")
        .when(col("is_recorded"), "faulty")
        .otherwise("missing")
    )
    alignment = least(
        F.abs(dot(recorded_quat, vector(QUATERNION))) / norm(recorded_quat), lit(1.0)
    )
    return (
        filtered.withColumns(angles)
        .withColumns(dict(zip(QUATERNION, quaternion_from_angles(*vector(ANGLES)))))
        .select(
            *("session_id", "sensor_time", *ANGLES, *QUATERNION),
            heading.alias("heading"),
            col("down_age").alias("tilt_age"),
            col("field_age").alias("heading_age"),
            recorded_status.alias("recorded"),
            when(is_usable & all_not_null("yaw"), 2 * acos(alignment)).alias(
                "deviation"
            ),
        )
    )


def _is_valid_reading(sensor: str) -> Column:
    return is_sensor(sensor) & magnitude().between(*VALID_MAGNITUDE_RANGES[sensor])


def _axis_column_names(prefix: str) -> list[str]:
    return [f"{prefix}_{axis}" for axis in AXIS_CHANNELS]


def _pivot_sensors(readings: DataFrame) -> DataFrame:
    """Pivot readings to one row per session and timestamp, with columns for each sensor."""

    def sensor_value(sensor: str, column: str) -> Column:
        first = min_by(column, when(is_sensor(sensor), col("reading_id")))
        return first.cast("double")

    vectors = [
        sensor_value(sensor, column).alias(name)
        for sensor, prefix in INPUT_PREFIXES.items()
        for name, column in zip(_axis_column_names(prefix), AXIS_CHANNELS.values())
    ]
    return (
        readings.filter(all_not_null("session_id", "sensor_time"))
        .groupBy("session_id", "sensor_time")
        .agg(
            *vectors,
            sensor_value(MAGNETOMETER, "n_calibrated").alias("n_calibrated"),
            bool_or(is_sensor(ORIENTATION)).alias("is_recorded"),
            *[
                sensor_value(ORIENTATION, name).alias(f"recorded_{name}")
                for name in QUATERNION
            ],
        )
    )


def _apply_fusion_filter(pivoted: DataFrame) -> DataFrame:
    """Replace the sparse measurements with the filter state at every timestamp."""
    # The overlap provides the angular rate at block start and earlier samples for repeat detection.
    blocks = with_block_overlap(pivoted, before=3 * SECOND)
    since_start = pmod("sensor_time", lit(TIME_BLOCK)) / SECOND
    seconds = when(col("is_own"), since_start).otherwise(since_start - BLOCK_SECONDS)
    blocks = blocks.withColumn("seconds", seconds)

    summary_schema = (
        "session_id string, block long, turn array<double>, state array<double>"
    )
    summaries = map_blocks(blocks, _summarise_block, summary_schema)
    as_one_block = summaries.withColumns({"sensor_time": col("block"), "block": lit(0)})
    start_states = map_blocks(
        as_one_block,
        _compute_block_start_states,
        "session_id string, block long, state array<double>",
    )
    # The start-state row has a null timestamp, so it sorts first in its block.
    seeded_blocks = blocks.unionByName(start_states, allowMissingColumns=True)
    schema = f"{blocks.schema.toNullable().toDDL()}, down_age double, field_age double"
    return map_blocks(seeded_blocks, _estimate_block_states, schema)


def _summarise_block(block: pa.Table) -> pa.Table:
    rotation, states = _run_block_filter(block, _INITIAL_STATE)
    keys = {name: block[name][:1] for name in ("session_id", "block")}
    return pa.table(
        keys | {"turn": [rotation.ravel()], "state": [states[:, -1].tolist()]}
    )


def _compute_block_start_states(summaries: pa.Table) -> pa.Table:
    """Compute the filter state at the start of each block of a session."""
    block_ids = summaries["sensor_time"].to_numpy()
    gaps = (np.diff(block_ids, prepend=block_ids[0] - 1) - 1) * BLOCK_SECONDS
    state, start_states = _INITIAL_STATE, []
    for gap, rotation, update in zip(
        gaps, *(summaries[x].to_numpy() for x in ("turn", "state"))
    ):
        start_states.append(_propagate_state(state, np.eye(3), gap, _INITIAL_STATE))
        state = _propagate_state(
            start_states[-1], rotation.reshape(3, 3), BLOCK_SECONDS, update
        )
    return pa.table(
        {
            "session_id": summaries["session_id"],
            "block": block_ids,
            "state": start_states,
        }
    )


def _propagate_state(
    state: np.ndarray, rotation: np.ndarray, seconds: float, update: np.ndarray
) -> np.ndarray:
    """Advance ``state`` by ``seconds``, given the interval's rotation and measurement update."""
    next_state = update.copy()
    for offset, tau in zip((0, 4), DECAY_CONSTANTS.values()):
        if weight := np.linalg.norm(prior := state[offset : offset + 3]):
            next_state[offset : offset + 3] += (
                rotation.T @ prior * max(np.exp(-seconds / tau), MIN_WEIGHT / weight)
            )
        next_state[offset + 3] = min(update[offset + 3], state[offset + 3] + seconds)
    next_state[-1] = state[-1] if np.isnan(update[-1]) else update[-1]
    return next_state


def _estimate_block_states(block: pa.Table) -> pa.Table:
    start_state = block["state"][0].values.to_numpy()
    rows = block.drop_columns("state")[1:]
    states = _run_block_filter(rows, start_state)[1][:, 1:-1]
    for offset in (0, 4):
        norms = np.linalg.norm(states[offset : offset + 3], axis=0)
        states[offset : offset + 3] /= np.where(norms > 0, norms, np.nan)
    own_rows = rows.filter(rows["is_own"])
    state_columns = {
        name: pa.array(x, mask=~np.isfinite(x))
        for name, x in zip(_STATE_COLUMNS, states)
    }
    return pa.table(dict(zip(own_rows.column_names, own_rows.columns)) | state_columns)


def _run_block_filter(
    block: pa.Table, start_state: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a block's net rotation and the states at its start, non-overlap rows and end."""
    seconds = block["seconds"].to_numpy()
    is_own = seconds >= 0
    time = np.concatenate([[0], seconds[is_own], [BLOCK_SECONDS]])

    def read_columns(*names: str) -> np.ndarray:
        return np.array([block[name].to_numpy() for name in names])

    def forward_fill(
        values: np.ndarray, default: float
    ) -> tuple[np.ndarray, np.ndarray]:
        is_present = ~np.isnan(values[0])
        indices = np.searchsorted(seconds[is_present], time, side="right")
        ages = time - np.append(-np.inf, seconds[is_present])[indices]
        return np.insert(values[:, is_present], 0, default, axis=1)[:, indices], ages

    rates, ages = forward_fill(read_columns(*_axis_column_names("rate")), 0)
    attitude = _integrate_rotations(time, np.where(ages <= MAX_RATE_AGE, rates, 0))
    states = []
    for offset, (prefix, tau) in zip((0, 4), DECAY_CONSTANTS.items()):
        measurements = read_columns(*_axis_column_names(prefix))
        directions = np.nan_to_num(measurements / np.linalg.norm(measurements, axis=0))
        directions[:, _find_repeated_samples(measurements)] *= REPEAT_WEIGHT
        directions = np.column_stack(
            [start_state[offset : offset + 3], directions[:, is_own], np.zeros(3)]
        )
        growth = np.exp(time / tau)
        decayed = (
            np.cumsum(np.einsum("ijn,jn->in", attitude, directions) * growth, axis=1)
            / growth
        )
        ages = np.minimum(
            forward_fill(measurements, 0)[1], start_state[offset + 3] + time
        )
        states += [np.einsum("jin,jn->in", attitude, decayed), ages]
    return attitude[:, :, -1], np.vstack(
        [*states, forward_fill(read_columns("n_calibrated"), start_state[-1])[0]]
    )


def _find_repeated_samples(measurements: np.ndarray) -> np.ndarray:
    """Return the indices at which a sensor repeated its previous vector exactly."""
    indices = np.flatnonzero(~np.isnan(measurements[0]))
    return indices[1:][(np.diff(measurements[:, indices]) == 0).all(axis=0)]


def _integrate_rotations(time: np.ndarray, rates: np.ndarray) -> np.ndarray:
    """Return the rotation matrix from the device frame at each time to the initial device frame."""
    elapsed = np.diff(time, prepend=time[0]).clip(max=MAX_RATE_AGE)
    half_rotations = (rates + np.roll(rates, 1, axis=1)) / 4 * elapsed
    half_angle = np.linalg.norm(half_rotations, axis=0)
    x, y, z = half_rotations * np.sinc(half_angle / np.pi)
    # Store each quaternion as two complex numbers, a + bj; the prefix product takes log(n) passes.
    a, b = np.cos(half_angle) + 1j * x, y + 1j * z
    for level in range((len(time) - 1).bit_length()):
        left = slice(None, -(1 << level))
        right = slice(1 << level, None)
        a[right], b[right] = (
            a[left] * a[right] - b[left] * b[right].conj(),
            a[left] * b[right] + b[left] * a[right].conj(),
        )
    w, x, y, z = a.real, a.imag, b.real, b.imag
    return 2 * np.array(
        [
            [w * w + x * x - 0.5, x * y - w * z, x * z + w * y],
            [x * y + w * z, w * w + y * y - 0.5, y * z - w * x],
            [x * z - w * y, y * z + w * x, w * w + z * z - 0.5],
        ]
    )
