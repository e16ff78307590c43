"""Exact descriptive statistics: dispersion, medians, circular means and principal axes."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    array_min,
    atan2,
    avg,
    col,
    collect_set,
    cos,
    count,
    count_if,
    covar_pop,
    hypot,
    lit,
    sin,
    size,
    sort_array,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from motionlake.common.frames import to_long_form
from motionlake.common.joins import join_null_safe, split_by_size
from motionlake.common.workspace import materialize
from motionlake.functions.clock import event_period
from motionlake.functions.columns import all_of, finite_or_null, floor_div, is_finite
from motionlake.functions.geometry import (
    leading_eigenpair,
    norm,
    symmetric_matrix,
    vector,
)
from motionlake.operators.ranks import (
    float_bin,
    percentile,
    elements_at_ranks,
    ranks_by_histogram,
)
from motionlake.operators.readings import (
    each_reading_once,
    all_not_null,
    id_range,
    is_valid_orientation,
    is_sensor,
)
from motionlake.schemas import (
    ANGLES,
    AXES,
    AXIS_CHANNELS,
    CHANNEL_WINDOW_KEY,
    CHANNELS,
    ORIENTATION,
    QUATERNION,
    WINDOW_KEY,
    WINDOW_SECONDS,
)

MEDIAN_RANKS = {
    "lower_middle": percentile(50),
    "upper_middle": lambda n: floor_div(n, 2) + 1,
}
# The circular mean is treated as undefined below this mean resultant length.
MIN_RESULTANT = 1e-6
# A device is considered stationary below this total variance.
MIN_VARIANCE = 1e-12
# Minimum gap in explained variance ratio needed to distinguish the first two principal axes.
MIN_EIGENVALUE_GAP = 0.01


def compute_window_channel_statistics(readings: DataFrame) -> DataFrame:
    """Compute count, min, max, mean, exact median, stddev and RMS per window, sensor and channel."""
    windowed = readings.filter(all_not_null("sensor_time")).withColumn(
        "startdate", _window_start()
    )
    small_windows, large_windows = split_by_size(windowed, WINDOW_KEY, id_range())
    stats = _describe_small_windows(small_windows)
    if large_windows is not None:
        stats = stats.unionByName(_describe_large_windows(large_windows))
    return stats.select(
        *CHANNEL_WINDOW_KEY,
        *("n_values", "n_not_finite", "min_value", "max_value", "mean_value"),
        ((col("lower_middle") + col("upper_middle")) / 2).alias("median_value"),
        "stddev_value",
        hypot("mean_value", "stddev_value").alias("rms_value"),
    )


def compute_circular_angle_means(readings: DataFrame) -> DataFrame:
    """Compute the circular and arithmetic means per device, window and angle.

    ``resultant`` is the mean resultant length, from 0 (uniformly spread angles) to 1 (identical).
    """
    keys = ("device_id", "startdate")
    poses = readings.filter(is_sensor(ORIENTATION) & all_not_null("sensor_time"))
    deduplicated = each_reading_once(
        poses, "device_id", _window_start().alias("startdate"), *ANGLES
    )
    angles = to_long_form(deduplicated, keys, "angle", {name: name for name in ANGLES})
    mean_sin = avg(sin("value"))
    mean_cos = avg(cos("value"))
    resultant = hypot(mean_sin, mean_cos)
    return (
        angles.filter(is_finite("value"))
        .groupBy(*keys, "angle")
        .agg(
            count("*").alias("n_values"),
            avg("value").alias("plain_mean"),
            when(resultant >= MIN_RESULTANT, atan2(mean_sin, mean_cos)).alias(
                "circular_mean"
            ),
            resultant.alias("resultant"),
        )
    )


def compute_mean_rotation(
    readings: DataFrame, min_agreement: float = 0.55
) -> DataFrame:
    """Compute the mean orientation per session and window, and how well the readings agree with it.

    The mean is the leading eigenvector of the quaternions' mean outer product (Markley et al.,
    "Averaging Quaternions", 2007), so it is invariant to the sign of each quaternion.
    """
    poses = readings.filter(
        is_valid_orientation() & all_not_null("session_id", "sensor_time")
    )
    deduplicated = each_reading_once(
        poses, "session_id", _window_start().alias("startdate"), *QUATERNION
    )
    normalised = deduplicated.withColumns(
        {name: col(name) / norm(vector(QUATERNION)) for name in QUATERNION}
    )
    window_stats = normalised.groupBy("session_id", "startdate").agg(
        count("*").alias("n_readings"),
        symmetric_matrix(vector(QUATERNION), lambda a, b: avg(a * b)).alias("products"),
    )
    agreement = col("eigen.first")
    mean = col("eigen.direction")
    return window_stats.withColumn("eigen", leading_eigenpair("products", 4)).select(
        "session_id",
        "startdate",
        "n_readings",
        *[
            when(agreement >= min_agreement, mean[i]).alias(f"mean_{name}")
            for i, name in enumerate(QUATERNION)
        ],
        agreement.alias("agreement"),
    )


def compute_principal_motion_axis(
    samples: DataFrame, max_value: float = 50.0, min_samples: int = 20
) -> DataFrame:
    """Compute each session's principal axis, dropping samples beyond ``max_value`` as faulty."""
    session_stats = (
        samples.filter(all_of(F.abs(axis) <= max_value for axis in AXES))
        .groupBy("session_id")
        .agg(
            count("*").alias("n_samples"),
            symmetric_matrix(vector(AXES), covar_pop).alias("covariance"),
        )
        .filter(col("n_samples") >= min_samples)
    )
    covariance = col("covariance")
    eigen = col("eigen")
    trace = covariance[0] + covariance[4] + covariance[8]
    is_moving = trace >= MIN_VARIANCE
    has_dominant_axis = eigen["first"] - eigen["second"] >= MIN_EIGENVALUE_GAP * trace
    return session_stats.withColumn("eigen", leading_eigenpair(covariance, 3)).select(
        "session_id",
        "n_samples",
        trace.alias("total_variance"),
        when(is_moving, eigen["first"] / trace).alias("explained_share"),
        *[
            when(is_moving & has_dominant_axis, eigen["direction"][i]).alias(
                f"axis_{axis}"
            )
            for i, axis in enumerate(AXIS_CHANNELS)
        ],
    )


def _describe_small_windows(readings: DataFrame) -> DataFrame:
    """Compute window statistics in one shuffle with ``collect_set``, which also deduplicates."""
    reading_set = collect_set(struct("reading_id", *CHANNELS.values())).alias(
        "readings"
    )
    channels = {name: col("readings")[column] for name, column in CHANNELS.items()}
    values = (
        to_long_form(
            readings.groupBy(*WINDOW_KEY).agg(reading_set),
            WINDOW_KEY,
            "channel",
            channels,
        )
        .filter(array_max("value").isNotNull())
        .withColumn(
            "sorted", sort_array(F.filter("value", lambda value: is_finite(value)))
        )
        .withColumn("sorted", col("sorted").cast("array<double>"))
    )
    n = size("sorted").cast("long")
    mean = col("mean_value")

    def average(term: Callable[[Column], Column]) -> Column:
        return try_divide(
            aggregate("sorted", lit(0.0), lambda acc, value: acc + term(value)), n
        )

    return values.withColumn("mean_value", average(lambda value: value)).select(
        *CHANNEL_WINDOW_KEY,
        n.alias("n_values"),
        (size(array_compact("value")) - n).alias("n_not_finite"),
        array_min("sorted").alias("min_value"),
        array_max("sorted").alias("max_value"),
        "mean_value",
        sqrt(average(lambda value: (value - mean) * (value - mean))).alias(
            "stddev_value"
        ),
        *elements_at_ranks(MEDIAN_RANKS),
    )


def _describe_large_windows(readings: DataFrame) -> DataFrame:
    deduplicated = each_reading_once(readings, *WINDOW_KEY, *CHANNELS.values())
    values = to_long_form(
        materialize(deduplicated, "large-windows"), WINDOW_KEY, "channel", CHANNELS
    )
    finite_values = values.withColumn("value", finite_or_null("value"))
    median_bounds = ranks_by_histogram(
        finite_values, CHANNEL_WINDOW_KEY, MEDIAN_RANKS, float_bin()
    ).drop("n_values")
    moments = finite_values.groupBy(*CHANNEL_WINDOW_KEY).agg(
        count("value").alias("n_values"),
        count_if(~all_not_null("value")).alias("n_not_finite"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        avg("value").alias("mean_value"),
        stddev_pop("value").alias("stddev_value"),
    )
    return join_null_safe(moments, median_bounds, CHANNEL_WINDOW_KEY, "left")


def _window_start() -> Column:
    return event_period(WINDOW_SECONDS)
