"""Estimate each device's gyroscope bias by sigma clipping.

The values that remain after clipping always form an interval. Value counts are therefore computed
once, and each pass only aggregates the counts within the current bounds and then tightens them. An
axis with few distinct values, as from a quantised sensor, runs all passes over a single array. A
high-cardinality axis needs a separate aggregation per pass.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    when,
)

from motionlake.common.frames import to_long_form
from motionlake.common.joins import KeyedAggregate, split_by_size
from motionlake.common.workspace import materialize
from motionlake.operators.ranks import float_bin
from motionlake.operators.readings import filter_device_readings
from motionlake.schemas import AXIS_CHANNELS, GYROSCOPE

KEYS = ("device_id", "axis")
# A phone rotating slower than this about every axis, in rad/s, is considered at rest.
NEAR_REST_THRESHOLD = 0.125
CLIP_DEVIATIONS = 3
# Keep values this close to a clipping bound, regardless of rounding error in the sums.
CLIP_TOLERANCE = 1e-9
MAX_CLIP_ITERATIONS = 10
# The first pass computes the standard deviation without clipping.
N_PASSES = 1 + MAX_CLIP_ITERATIONS


def estimate_bias(readings: DataFrame) -> DataFrame:
    """Return the clipped mean (``bias``) and standard deviation (``spread``) per device and axis.

    ``n_rounds`` counts the passes that removed at least one value.
    """
    rest_readings = filter_device_readings(readings, GYROSCOPE, NEAR_REST_THRESHOLD)
    values = to_long_form(rest_readings, ["device_id"], "axis", AXIS_CHANNELS)
    counts = materialize(values.groupBy(*KEYS, "value").count(), "gyroscope-counts")
    small_groups, large_groups = split_by_size(counts, KEYS, float_bin())
    estimates = _sigma_clip_in_arrays(small_groups)
    if large_groups is not None:
        estimates = estimates.unionByName(_sigma_clip_in_passes(large_groups))
    return estimates.select(*KEYS, "estimate.*").drop("low", "high")


def _sigma_clip_in_arrays(counts: DataFrame) -> DataFrame:
    def run_pass(estimate: Column, _: Column) -> Column:
        def add_moments(sums: Column, entry: Column) -> Column:
            terms = _moment_terms(estimate, entry["value"], entry["count"])
            return array(*[sums[i] + term for i, term in enumerate(terms)])

        return aggregate(
            "entries",
            lit([0.0] * 3),
            add_moments,
            lambda sums: _update_estimate(estimate, sums),
        )

    per_axis = counts.groupBy(*KEYS).agg(
        _initial_estimate(), collect_list(struct("value", "count")).alias("entries")
    )
    final_estimate = aggregate(lit(list(range(N_PASSES))), "estimate", run_pass)
    return per_axis.select(*KEYS, final_estimate.alias("estimate"))


def _sigma_clip_in_passes(counts: DataFrame) -> DataFrame:
    estimate = col("estimate")
    sums = array(*map(F.sum, _moment_terms(estimate, col("value"), col("count"))))
    estimates = counts.groupBy(*KEYS).agg(_initial_estimate())
    for _ in range(N_PASSES):
        estimates = (
            KeyedAggregate(estimates, KEYS)
            .join_to(counts, float_bin())
            .groupBy(*KEYS, "estimate")
            .agg(sums.alias("sums"))
            .select(*KEYS, _update_estimate(estimate, col("sums")).alias("estimate"))
        )
    return estimates


def _initial_estimate() -> Column:
    n = F.sum("count")
    return struct(
        n.alias("n_values"),
        n.alias("n_kept"),
        lit(0).alias("n_rounds"),
        (F.sum(col("value").cast("double") * col("count")) / n).alias("bias"),
        lit(math.inf).alias("spread"),
        lit(-math.inf).alias("low"),
        lit(math.inf).alias("high"),
    ).alias("estimate")


def _moment_terms(estimate: Column, value: Column, count: Column) -> list[Column]:
    """Return a value's contribution to the inlier count and moments about the previous mean."""
    weight = when(value.between(estimate["low"], estimate["high"]), count).otherwise(
        0.0
    )
    deviation = value - estimate["bias"]
    return [weight, weight * deviation, weight * deviation * deviation]


def _update_estimate(estimate: Column, sums: Column) -> Column:
    """Return the estimate after one pass, including the clipping bounds for the next."""
    mean_shift = sums[1] / sums[0]
    bias = estimate["bias"] + mean_shift
    stddev = sqrt(greatest(sums[2] / sums[0] - mean_shift * mean_shift, lit(0.0)))
    max_deviation = CLIP_DEVIATIONS * stddev + CLIP_TOLERANCE
    return struct(
        estimate["n_values"].alias("n_values"),
        sums[0].cast("long").alias("n_kept"),
        (estimate["n_rounds"] + (sums[0] < estimate["n_kept"]).cast("int")).alias(
            "n_rounds"
        ),
        bias.alias("bias"),
        stddev.alias("spread"),
        greatest(estimate["low"], bias - max_deviation).alias("low"),
        least(estimate["high"], bias + max_deviation).alias("high"),
    )
