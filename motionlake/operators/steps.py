"""Count steps from acceleration peaks.

Whether a peak is a step depends on the previous step, and therefore on the whole session, so
sessions are split by size. Small sessions collect their peaks and scan them in order. In large
sessions, every peak starts a *walk*: a row summarising the chain of steps counted from that peak.
Each self-join doubles the walk length (pointer jumping), so no task has to hold all of a session's
peaks in memory, however dense they are.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    count,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    sort_array,
    struct,
    try_add,
    try_subtract,
    when,
)

from motionlake.common.joins import split_by_size
from motionlake.common.workspace import freeing_scratch, materialize
from motionlake.functions.clock import MILLISECOND
from motionlake.operators.blocks import accumulate, time_block, block_window

_COLUMNS = [
    "session_id",
    "n_samples",
    "n_peaks",
    "n_steps",
    "first_step_time",
    "last_step_time",
]
_ENTRY_KEY = ["session_id", "first_step_time"]


def step_counts(
    samples: DataFrame,
    min_magnitude: float = 1.5,
    min_interval: int = 350 * MILLISECOND,
) -> DataFrame:
    """Count peaks and steps per session. Steps are peaks at least ``min_interval`` apart."""
    peaks = materialize(_mark_peaks(samples, min_magnitude), "peaks")
    small_df, large_df = split_by_size(
        peaks, ["session_id"], col("block"), count("peak")
    )
    totals = [
        F.sum("n_samples").alias("n_samples"),
        count("peak").alias("n_peaks"),
        F.min("peak").alias("first_step_time"),
    ]
    walk = _count_steps_in_peaks(sort_array(collect_list("peak")), min_interval).alias(
        "walk"
    )
    counts = (
        small_df.groupBy("session_id")
        .agg(*totals, walk)
        .select("*", "walk.*")
        .select(_COLUMNS)
    )
    if large_df is None:
        return counts
    sessions = materialize(
        large_df.groupBy("session_id").agg(*totals), "large-sessions"
    )
    walks = _resolve_step_chains(
        _build_step_links(large_df, min_interval), sessions.select(_ENTRY_KEY)
    )
    return counts.unionByName(sessions.join(walks, _ENTRY_KEY))


def _mark_peaks(samples: DataFrame, min_magnitude: float) -> DataFrame:
    """Return ``peak`` times and block boundary rows, with ``n_samples`` on each block's last row."""
    value = col("magnitude")
    prev_value = col("before")
    next_value = col("after")
    is_peak = (
        (value > min_magnitude) & (value > prev_value) & (value >= next_value)
    ).eqNullSafe(True)
    is_boundary = prev_value.isNull() | next_value.isNull()
    in_block_window = block_window(["session_id"], "sensor_time")
    # Boundary samples get their missing neighbour from the session's other boundary samples.
    boundary_window = Window.partitionBy("session_id", when(~is_boundary, col("block")))
    boundary_window = boundary_window.orderBy("sensor_time")
    return (
        samples.withColumn("block", time_block())
        .withColumns(
            {
                "before": lag(value).over(in_block_window),
                "after": lead(value).over(in_block_window),
                "place": row_number().over(in_block_window),
            }
        )
        .filter(is_peak | is_boundary)
        .withColumns(
            {
                "n_samples": when(next_value.isNull(), col("place")).otherwise(0),
                "before": coalesce(prev_value, lag(value).over(boundary_window)),
                "after": coalesce(next_value, lead(value).over(boundary_window)),
            }
        )
        .withColumn("peak", when(is_peak, col("sensor_time")))
        .select("session_id", "block", "n_samples", "peak")
    )


def _count_steps_in_peaks(peaks: Column, min_interval: int) -> Column:
    """Reduce a sorted array of peaks to a struct of ``n_steps`` and ``last_step_time``."""

    def make_state(n_steps: Column, last_step_time: Column) -> Column:
        return struct(n_steps.alias("n_steps"), last_step_time.alias("last_step_time"))

    def update_state(acc: Column, peak: Column) -> Column:
        is_too_soon = try_subtract(peak, acc["last_step_time"]) < min_interval
        return when(is_too_soon, acc).otherwise(make_state(acc["n_steps"] + 1, peak))

    return aggregate(
        peaks, make_state(lit(0).cast("long"), lit(None).cast("long")), update_state
    )


def _build_step_links(peaks: DataFrame, min_interval: int) -> DataFrame:
    """Build a one-step walk for each peak, linked to the ``next`` peak that would count as a step."""
    peak = col("peak")
    is_interval_end = col("kind") == 1
    # In reverse time order, a running minimum gives the first peak at or after the interval's end.
    event_times = array(peak, try_add(peak, lit(max(min_interval, 1))))
    df = peaks.filter(peak.isNotNull())
    df = df.select("session_id", peak, posexplode(event_times).alias("kind", "time"))
    df = df.withColumn("back", bitwise_not("time"))
    candidate = when(~is_interval_end, peak)
    df = accumulate(
        df, ["session_id"], ["back", "kind"], time_block("back"), F.min, at=candidate
    )
    return df.filter(is_interval_end).select(
        "session_id",
        peak.alias("first_step_time"),
        lit(1).cast("long").alias("n_steps"),
        peak.alias("last_step_time"),
        col("at_before").alias("next"),
    )


@freeing_scratch()
def _resolve_step_chains(walks: DataFrame, entries: DataFrame) -> DataFrame:
    """Extend the walks starting at ``entries`` to the end of their sessions by pointer jumping.

    Each iteration prunes unreferenced walks. With dense peaks, this quickly removes nearly all rows.
    """
    has_next = col("next").isNotNull()
    while not (walks := materialize(walks, "walks")).filter(has_next).isEmpty():
        referenced_keys = entries.union(
            walks.filter(has_next).select("session_id", "next")
        ).distinct()
        referenced_walks = walks.join(referenced_keys, _ENTRY_KEY, "semi")
        successors = walks.toDF(
            "session_id", "next", "n_more", "later_step_time", "beyond"
        )
        extended_walks = referenced_walks.join(
            successors, ["session_id", "next"]
        ).select(
            *_ENTRY_KEY, col("n_steps") + col("n_more"), "later_step_time", "beyond"
        )
        walks = referenced_walks.filter(~has_next).union(extended_walks)
    return materialize(
        walks.join(entries, _ENTRY_KEY, "semi").drop("next"), "walks", lasting=True
    )
