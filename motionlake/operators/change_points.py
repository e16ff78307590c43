"""Detect change points in the mean of each chart series using binary segmentation.

Each point has a prefix count and a prefix sum over the points before it. The gain of a split depends
only on these values at the split and at the segment's boundaries. They are computed once for all
points, after which one aggregation per level finds the best split of every segment.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    inline,
    least,
    lit,
    max_by,
    struct,
    var_pop,
    when,
)

from motionlake.common.workspace import materialize
from motionlake.functions.clock import SECONDS_PER, floor_time
from motionlake.operators.blocks import accumulate
from motionlake.operators.series import SERIES_KEY

# Prefix counts and sums are relative to an origin, initially the start of the series.
SEGMENT_KEY = (*SERIES_KEY, "origin")
SEGMENT_FIELDS = ("start_n", "start_sum", "end_n", "end_sum")
# A larger prefix sum, e.g. after an outlier, loses precision for subsequent points, so the origin
# is then reset to the start of each segment.
MAX_SAFE_SUM = 1e8
# Gain required on top of the relative threshold, so rounding error never splits a constant segment.
MIN_SPLIT_GAIN = 1e-9
# Tie-breaker: the relative penalty on a split at the end of a segment compared with its start.
SPLIT_POSITION_PENALTY = 1e-10


def find_steady_segments(
    points: DataFrame,
    max_depth: int = 6,
    min_points: int = 10,
    min_gain_ratio: float = 0.01,
) -> DataFrame:
    """Split each segment to minimise its sum of squared errors (SSE), up to ``max_depth`` levels.

    A split must leave at least ``min_points`` on each side and reduce the segment's SSE by a
    fraction greater than ``min_gain_ratio``.
    """
    prefix_sums, segments = _initialise_segments(
        points.withColumn("origin", lit(0).cast("long"))
    )
    for _ in range(max_depth):
        # Safe to collect: there are at most 2 ** max_depth segments for each of the 19 series.
        collected = _split_segments(
            _join_to_segments(prefix_sums, segments), min_points, min_gain_ratio
        ).toArrow()
        segments = points.sparkSession.createDataFrame(collected)
        if any(
            abs(total) > MAX_SAFE_SUM for total in collected["start_sum"].to_pylist()
        ):
            origin = col("origin") + col("start_n")
            rebased = _join_to_segments(prefix_sums, segments).withColumn(
                "origin", origin
            )
            prefix_sums, segments = _initialise_segments(rebased)
    return (
        _join_to_segments(prefix_sums, segments)
        .groupBy(*SEGMENT_KEY, "start_n")
        .agg(
            F.min("startdate").alias("first_startdate"),
            F.max("startdate").alias("last_startdate"),
            count("*").alias("n_points"),
            avg("value").alias("mean_value"),
        )
        .drop("origin", "start_n")
    )


def _initialise_segments(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the points with prefix counts and sums per ``origin``, and one segment per origin."""
    hour = floor_time("startdate", SECONDS_PER["hour"])
    terms = {"n": lit(1), "sum": col("value")}
    prefix_sums = (
        points.select(*SEGMENT_KEY, "startdate", "value")
        .transform(accumulate, SEGMENT_KEY, ["startdate"], hour, F.sum, **terms)
        .fillna(0, ["n_before", "sum_before"])
        .transform(materialize, "series-sums")
    )
    root_segment = _segment_struct(
        F.min("n_before"), lit(0.0), count("*"), F.sum("value")
    ).alias("whole")
    return prefix_sums, prefix_sums.groupBy(*SEGMENT_KEY).agg(root_segment).select(
        *SEGMENT_KEY, "whole.*"
    )


def _join_to_segments(prefix_sums: DataFrame, segments: DataFrame) -> DataFrame:
    joined = prefix_sums.join(broadcast(segments), list(SEGMENT_KEY))
    return joined.filter("n_before >= start_n AND n_before < end_n")


def _split_segments(
    points: DataFrame, min_points: int, min_gain_ratio: float
) -> DataFrame:
    """Split each segment in two if its best gain exceeds the threshold, else keep it unchanged."""
    start_n, start_sum, end_n, end_sum = map(col, SEGMENT_FIELDS)
    split_n = col("n_before")
    split_sum = col("sum_before")
    n_left = split_n - start_n
    n_right = end_n - split_n
    mean_diff = (split_sum - start_sum) / n_left - (end_sum - split_sum) / n_right
    gain = when(
        least(n_left, n_right) >= min_points,
        mean_diff * mean_diff * n_left * n_right / (n_left + n_right),
    )
    score = gain * (1 - SPLIT_POSITION_PENALTY * n_left / (n_left + n_right))
    best_splits = points.groupBy(*SEGMENT_KEY, *SEGMENT_FIELDS).agg(
        (
            F.max(gain)
            > var_pop("value") * count("*") * min_gain_ratio + MIN_SPLIT_GAIN
        ).alias("pays"),
        max_by(split_n, score).alias("n_before"),
        max_by(split_sum, score).alias("sum_before"),
    )
    children = array(
        _segment_struct(start_n, start_sum, split_n, split_sum),
        _segment_struct(split_n, split_sum, end_n, end_sum),
    )
    next_segments = when(col("pays"), children).otherwise(
        array(struct(*SEGMENT_FIELDS))
    )
    return best_splits.select(*SEGMENT_KEY, inline(next_segments))


def _segment_struct(*bounds: Column) -> Column:
    return struct(
        *[bound.alias(name) for bound, name in zip(bounds, SEGMENT_FIELDS, strict=True)]
    )
