"""Signal processing on per-session time series.

All operators partition by time block (see ``motionlake.operators.blocks``), so long sessions are
distributed across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    explode,
    expm1,
    lag,
    last,
    lead,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
    try_subtract,
    when,
)

from motionlake.functions.clock import MILLISECOND, SECOND
from motionlake.functions.columns import sum_columns, ceil_div, floor_div, is_finite
from motionlake.functions.geometry import rotate, vector
from motionlake.operators.blocks import running_frame, with_block_overlap, block_window
from motionlake.operators.readings import (
    is_valid_orientation,
    is_sensor,
    deduplicate_by_sensor_time,
    sensor_samples,
    three_axis_samples,
)
from motionlake.schemas import (
    ACCELEROMETER,
    AXES,
    AXIS_CHANNELS,
    GRAVITY,
    GYROSCOPE,
    MAGNETOMETER,
    ORIENTATION,
    QUATERNION,
    THREE_AXIS_SENSORS,
)

ALIGNED_PREFIXES = {
    ACCELEROMETER: "acc",
    GYROSCOPE: "gyro",
    GRAVITY: "grav",
    MAGNETOMETER: "mag",
}

# Measured in time constants. After 120, even the largest 32-bit float has decayed below 1e-13.
FILTER_MEMORY = 120
FILTER_BLOCK = 30


def latest_sample(sensor: str, value_columns: Sequence[str], max_age: int) -> Column:
    """Return the latest sample of ``sensor`` at or before each row in its session, as a struct.

    This is an as-of join over interleaved rows from all sensors, in blocks that overlap by
    ``max_age``. The result is null if the latest sample is older than ``max_age``.
    """
    window = block_window(["session_id"], "sensor_time")
    sample = when(is_sensor(sensor), struct("sensor_time", *value_columns))
    latest = last(sample, ignorenulls=True).over(window)
    return when(col("sensor_time") - latest["sensor_time"] <= max_age, latest)


def align_sensors(readings: DataFrame, max_age: int = 2 * SECOND) -> DataFrame:
    """As-of join each accelerometer sample to the latest values of the other three-axis sensors."""
    samples = three_axis_samples(readings.filter(is_sensor(*THREE_AXIS_SENSORS)))
    latest_samples = {
        prefix: (
            struct(*AXES)
            if name == ACCELEROMETER
            else latest_sample(name, AXES, max_age)
        )
        for name, prefix in ALIGNED_PREFIXES.items()
    }
    value_columns = [
        col(prefix)[column].alias(f"{prefix}_{axis}")
        for prefix in latest_samples
        for axis, column in AXIS_CHANNELS.items()
    ]
    return (
        with_block_overlap(samples, before=max_age)
        .withColumns(latest_samples)
        .filter(col("is_own") & is_sensor(ACCELEROMETER))
        .select("session_id", "sensor_time", *value_columns)
    )


def world_frame_acceleration(readings: DataFrame, max_age: int = SECOND) -> DataFrame:
    """Rotate acceleration into the world frame by the latest pose, dropping samples without one."""
    valid_readings = readings.filter(
        (is_sensor(ACCELEROMETER) & is_finite(*AXES)) | is_valid_orientation()
    )
    samples = deduplicate_by_sensor_time(
        valid_readings, ["session_id", "sensor_name"], AXES + QUATERNION
    )
    pose = col("pose")
    rotated = rotate(vector(AXES), vector(pose[name] for name in QUATERNION))
    return (
        with_block_overlap(samples, before=max_age)
        .withColumn("pose", latest_sample(ORIENTATION, QUATERNION, max_age))
        .filter(col("is_own") & is_sensor(ACCELEROMETER) & pose.isNotNull())
        .select(
            "session_id",
            "sensor_time",
            pose["sensor_time"].alias("pose_time"),
            *[
                value.alias(f"world_{axis}")
                for axis, value in zip(AXIS_CHANNELS, rotated)
            ],
        )
    )


def resample(
    readings: DataFrame,
    step: int = 200 * MILLISECOND,
    max_gap: int = 1500 * MILLISECOND,
) -> DataFrame:
    """Linearly interpolate the three-axis sensors at multiples of ``step``, skipping long gaps."""
    keys = ("session_id", "sensor_name")
    samples = three_axis_samples(readings.filter(is_sensor(*THREE_AXIS_SENSORS)))
    time = col("sensor_time")
    next_sample = col("following")
    grid_time = col("tick") * step
    gap = next_sample["sensor_time"] - time
    # Each sample emits the grid times from its timestamp (inclusive) to the next one (exclusive).
    first_tick = ceil_div(time, step)
    last_tick = floor_div(when(gap <= max_gap, time + gap - 1).otherwise(time), step)

    def interpolate(column: str) -> Column:
        start, end = vector([column, next_sample[column]])
        interpolated = start + (end - start) * ((grid_time - time) / gap)
        return when(grid_time == time, start).otherwise(interpolated).alias(column)

    return (
        with_block_overlap(samples, after=max_gap)
        .withColumn(
            "following", lead(struct(time, *AXES)).over(block_window(keys, time))
        )
        .filter(col("is_own") & (first_tick <= last_tick))
        .withColumn("tick", explode(sequence(first_tick, last_tick)))
        .select(*keys, grid_time.alias("grid_time"), *map(interpolate, AXES))
    )


def smooth(samples: DataFrame, time_constant: int = 500 * MILLISECOND) -> DataFrame:
    """Apply a first-order low-pass filter to irregularly spaced samples.

    The filter is ``s = w * previous s + (1 - w) * value`` with ``w = exp(-dt / time_constant)``.
    Multiplying by ``exp(t / time_constant)`` turns this recurrence into a running sum, which is
    computed per block. Each block then adds the decayed sums of the preceding blocks, looking back
    until their contribution falls below the precision of the result.
    """
    block_keys = ["session_id", "block"]
    time = col("sensor_time")
    sample_window = block_window(["session_id"], time)
    session_window = Window.partitionBy("session_id").orderBy("block")

    def decay(earlier: Column, later: Column) -> Column:
        return coalesce(exp(try_subtract(earlier, later) / time_constant), lit(0.0))

    # Exclude each block's first sample from its sums, as its weight depends on the previous block.
    weight = coalesce(
        -expm1((lag(time).over(sample_window) - time) / time_constant), lit(0.0)
    )
    decay_factor = col("fading")
    running_sums = {
        f"sum_{axis}": F.sum(col("share") * col(axis) / decay_factor).over(
            running_frame(sample_window)
        )
        * decay_factor
        for axis in AXES
    }
    partial_sums = (
        samples.withColumn("block", floor_div(time, FILTER_BLOCK * time_constant))
        .withColumns(
            {
                "share": weight,
                "fading": decay(F.min(time).over(running_frame(sample_window)), time),
            }
        )
        .withColumns(running_sums)
    )

    first_time = col("first")
    last_time = col("last")
    first_weight = 1 - decay(lag(last_time).over(session_window), first_time)

    def compute_initial_state(axis: str) -> Column:
        block_sum = col(f"sum_{axis}") + col(axis) * decay(first_time, last_time)
        decayed_sums = [
            lag(block_sum, offset, 0.0).over(session_window)
            * decay(lag(last_time, offset).over(session_window), first_time)
            for offset in range(1, FILTER_MEMORY // FILTER_BLOCK + 1)
        ]
        return sum_columns([col(axis), *decayed_sums]).alias(f"opening_{axis}")

    initial_states = (
        partial_sums.groupBy(*block_keys)
        .agg(
            F.min(time).alias("first"),
            F.max(time).alias("last"),
            *[min_by(axis, time).alias(axis) for axis in AXES],
            *[max_by(name, time).alias(name) for name in running_sums],
        )
        .withColumns({axis: first_weight * col(axis) for axis in AXES})
        .select(*block_keys, *map(compute_initial_state, AXES))
    )
    smoothed = [
        (col(f"sum_{column}") + col(f"opening_{column}") * decay_factor).alias(
            f"smooth_{axis}"
        )
        for axis, column in AXIS_CHANNELS.items()
    ]
    # An outer join avoids one-sided filter pushdown, so both sides can reuse the same shuffle.
    return partial_sums.join(initial_states, block_keys, "left").select(
        "session_id", "sensor_time", *smoothed
    )


def integrate_gyroscope(readings: DataFrame, max_gap: int = SECOND) -> DataFrame:
    """Integrate angular velocity per axis (trapezoidal rule), resetting to zero after long gaps."""
    block_keys = ["session_id", "block"]
    sample_window = block_window(["session_id"], "sensor_time")
    elapsed = col("sensor_time") - lag("sensor_time").over(sample_window)
    angles = [f"angle_{axis}" for axis in AXIS_CHANNELS]

    def integrate_step(rate: Column) -> Column:
        area = (rate + lag(rate).over(sample_window)) / 2 * (elapsed / SECOND)
        return when(elapsed <= max_gap, area).otherwise(0.0)

    increments = (
        with_block_overlap(sensor_samples(readings, GYROSCOPE), before=max_gap)
        .withColumns(
            {"opens": when(elapsed <= max_gap, 0).otherwise(1)}
            | {angle: integrate_step(rate) for angle, rate in zip(angles, vector(AXES))}
        )
        .filter("is_own")
        .withColumn("piece", F.sum("opens").over(running_frame(sample_window)))
    )

    # "piece" indexes the partial segments in a block. Later blocks depend only on the last one:
    # its index is the number of segments started in the block, and its angles may carry over.
    block_summaries = (
        increments.groupBy(*block_keys, "piece")
        .agg(*[F.sum(angle).alias(angle) for angle in angles])
        .groupBy(*block_keys)
        .agg(
            F.max("piece").alias("opened"),
            *[max_by(a, "piece").alias(a) for a in angles],
        )
    )
    session_window = Window.partitionBy("session_id").orderBy("block")
    segment_window = Window.partitionBy("session_id", "segment").orderBy("block")
    block_offsets = (
        block_summaries.withColumn(
            "segment", F.sum("opened").over(running_frame(session_window))
        )
        .withColumns(
            {
                angle: F.sum(angle).over(running_frame(segment_window))
                for angle in angles
            }
        )
        .select(
            *block_keys,
            (col("segment") - col("opened")).alias("earlier_segments"),
            lag(struct(*angles)).over(session_window).alias("carried"),
        )
    )

    def accumulate_angle(angle: str) -> Column:
        piece_window = Window.partitionBy(*block_keys, "piece").orderBy("sensor_time")
        offset = when(col("piece") == 0, col("carried")[angle]).otherwise(0.0)
        return (offset + F.sum(angle).over(running_frame(piece_window))).alias(angle)

    segment = (col("earlier_segments") + col("piece")).cast("int").alias("segment")
    return increments.join(block_offsets, block_keys).select(
        "session_id", "sensor_time", segment, *map(accumulate_angle, angles)
    )
