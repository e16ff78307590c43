"""Timing analysis of archived readings: arrival delays, sampling rates and clock skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    lit,
    size,
    sort_array,
    timestamp_micros,
    try_subtract,
    unix_micros,
    when,
    zip_with,
)

from motionlake.common.frames import compute_once
from motionlake.common.joins import KeyedAggregate, split_by_size
from motionlake.common.workspace import materialize
from motionlake.functions.clock import (
    MICROS_PER_SECOND,
    SECOND,
    event_micros,
    event_period,
    parse_arrival,
)
from motionlake.functions.columns import ceil_div, floor_div
from motionlake.operators.blocks import (
    TIME_BLOCK,
    accumulate,
    consecutive_arrays,
    time_block,
)
from motionlake.operators.ranks import (
    integer_bin,
    percentile,
    elements_at_ranks,
    ranks_by_histogram,
    values_at_ranks,
)
from motionlake.operators.readings import (
    count_readings,
    each_reading_once,
    all_not_null,
)
from motionlake.schemas import WINDOW_KEY, WINDOW_SECONDS

DEVICE_SENSOR_KEY = ("device_id", "sensor_name")
INTERVAL_RANKS = {
    "median_interval_ns": percentile(50),
    "p95_interval_ns": percentile(95),
}
LATENESS_LIMITS = (10, 60, 600, 3_600, 86_400)
ARRIVAL_BLOCK_MICROS = 10 * MICROS_PER_SECOND
# Cap for intervals longer than 292 years, which overflow a 64-bit integer.
MAX_INTERVAL = 2**63 - 1


def profile_arrival_delays(
    readings: DataFrame, late_after_seconds: int = 60
) -> DataFrame:
    """Compute arrival delay statistics and count late and out-of-order deliveries per device.

    A delivery is one arrival of one message. Its delay is measured from its latest reading, and it
    is out of order if a delivery with a newer reading arrived before it.
    """
    # Group by the raw arrival string first so that it is parsed per message, not per reading.
    message_key = ("device_id", "session_id", "message_id")
    deliveries = (
        readings.filter(all_not_null("device_id", "sensor_time"))
        .groupBy(*message_key, "recording_timestamp")
        .agg(F.max("sensor_time").alias("sensor_time"))
        .transform(compute_once, arrival=unix_micros(parse_arrival()))
        .filter(all_not_null("arrival"))
        .groupBy(*message_key, "arrival")
        .agg(F.max(event_micros()).alias("time"))
        .select(
            "device_id",
            "arrival",
            "time",
            (col("arrival") - col("time")).alias("value"),
        )
    )
    deliveries = materialize(deliveries, "deliveries")
    ranks = {"p50_delay_us": percentile(50), "p95_delay_us": percentile(95)}
    delays = values_at_ranks(deliveries, ["device_id"], ranks, integer_bin())
    # Break ties by event time so that simultaneous arrivals are never out of order with each other.
    block = floor_div("arrival", ARRIVAL_BLOCK_MICROS)
    arrival_stats = (
        accumulate(
            deliveries,
            ["device_id"],
            ["arrival", "time"],
            block,
            F.max,
            time=col("time"),
        )
        .groupBy("device_id")
        .agg(
            F.max("value").alias("max_delay_us"),
            count_if(col("value") > late_after_seconds * MICROS_PER_SECOND).alias(
                "n_late"
            ),
            count_if(col("time_before") > col("time")).alias("n_out_of_order"),
        )
    )
    return delays.withColumnRenamed("n_values", "n_deliveries").join(
        arrival_stats, "device_id"
    )


def compute_lateness_losses(
    readings: DataFrame, limits: Sequence[int] = LATENESS_LIMITS
) -> DataFrame:
    """Count the logged readings and windows that each lateness limit, in seconds, would drop.

    A limit admits readings appended at most that long before or after their window.
    ``n_windows_lost`` counts the sensor windows that lose all their readings, and
    ``n_windows_changed`` counts those that lose only some.
    """
    window_start = event_period(WINDOW_SECONDS)
    elapsed_us = unix_micros("appended_at") - unix_micros(window_start)
    # Rounding away from the window keeps the comparison with whole seconds exact.
    seconds_outside = when(
        elapsed_us < 0, floor_div(elapsed_us, MICROS_PER_SECOND)
    ).otherwise(
        greatest(ceil_div(elapsed_us, MICROS_PER_SECOND) - WINDOW_SECONDS, lit(0))
    )
    lateness = col("outside")
    limit = col("limit_seconds")
    conditions = {
        "n_admitted": F.abs(lateness) <= limit,
        "n_late": lateness > limit,
        "n_future": lateness < -limit,
    }
    counts = [
        F.sum(when(cond, col("count")).otherwise(0)).alias(name)
        for name, cond in conditions.items()
    ]
    has_admitted = col("n_admitted") > 0
    has_dropped = col("n_late") + col("n_future") > 0
    return (
        readings.filter(all_not_null("sensor_time"))
        .groupBy(
            window_start.alias("startdate"),
            "sensor_name",
            seconds_outside.alias("outside"),
        )
        .count()
        .withColumn("limit_seconds", explode(lit(list(limits))))
        .groupBy("limit_seconds", *WINDOW_KEY)
        .agg(*counts)
        .groupBy("limit_seconds")
        .agg(
            *[F.sum(name).alias(name) for name in conditions],
            count("*").alias("n_windows"),
            count_if(has_admitted & has_dropped).alias("n_windows_changed"),
            count_if(~has_admitted).alias("n_windows_lost"),
        )
    )


def profile_sampling_rates(readings: DataFrame, stall_factor: float = 2.5) -> DataFrame:
    """Profile sampling intervals per device and sensor, counting stalls far above the median."""

    def compute_interval(earlier: Column, later: Column) -> Column:
        return coalesce(try_subtract(later, earlier), lit(MAX_INTERVAL))

    valid_df = readings.filter(
        all_not_null(*DEVICE_SENSOR_KEY, "session_id", "sensor_time")
    )
    pairs = consecutive_arrays(
        valid_df, [*DEVICE_SENSOR_KEY, "session_id"], "sensor_time", TIME_BLOCK
    )
    blocks = pairs.withColumn(
        "intervals", zip_with("earlier", "later", compute_interval)
    )
    small_df, large_df = split_by_size(
        blocks, DEVICE_SENSOR_KEY, col("block"), F.sum(size("earlier"))
    )
    profiles = _profile_small_groups(small_df, stall_factor)
    if large_df is not None:
        profiles = profiles.unionByName(_profile_large_groups(large_df, stall_factor))
    rate = (SECOND / col("median_interval_ns")).alias("rate_hz")
    return profiles.select(
        *DEVICE_SENSOR_KEY, "n_intervals", *INTERVAL_RANKS, rate, "n_stalls"
    )


def correct_clocks(
    readings: DataFrame,
    min_delays: int = 200,
    max_skew_seconds: int = 60,
    max_spread_seconds: int = 2,
) -> DataFrame:
    """Return the timestamped readings of sessions with large clock skew, with corrected timestamps.

    The fastest 10% of a session's readings arrive almost immediately, so the 10th percentile delay,
    ``offset_us``, estimates the skew. A phone that only buffered its uploads has a much higher
    median delay and is excluded.
    """
    delay = col("value")
    max_skew_us = max_skew_seconds * MICROS_PER_SECOND
    valid_df = readings.filter(all_not_null("session_id", "sensor_time"))
    valid_df = valid_df.withColumn(
        "value", unix_micros(parse_arrival()) - event_micros()
    )
    ranks = {"offset_us": percentile(10), "median_us": percentile(50)}
    # Counts are enough to find sessions whose offset exceeds the limit, so only those are shuffled.
    conditions = {
        "n": all_not_null("value"),
        "below": delay < -max_skew_us,
        "above": delay > max_skew_us,
    }
    offset_rank = ranks["offset_us"](col("n"))
    large_offset_df = (
        count_readings(valid_df, ["session_id"], **conditions)
        .filter(col("n") >= min_delays)
        .filter((col("below") >= offset_rank) | (col("n") - col("above") < offset_rank))
    )
    candidate_sessions = KeyedAggregate(
        large_offset_df.select("session_id"), ["session_id"]
    )
    delays = (
        candidate_sessions.join_to(valid_df, time_block(), "semi")
        .transform(each_reading_once, "session_id", "sensor_time", "value")
        .transform(materialize, "delays")
    )
    offsets = values_at_ranks(delays, ["session_id"], ranks, integer_bin()).filter(
        col("median_us") - col("offset_us") <= max_spread_seconds * MICROS_PER_SECOND
    )
    return (
        KeyedAggregate(offsets.select("session_id", "offset_us"), ["session_id"])
        .join_to(delays.drop("value"), time_block())
        .withColumn(
            "corrected_timestamp", timestamp_micros(event_micros() + col("offset_us"))
        )
    )


def _profile_small_groups(blocks: DataFrame, stall_factor: float) -> DataFrame:
    sorted_intervals = sort_array(flatten(collect_list("intervals"))).alias("sorted")
    stalls = F.filter(
        "sorted", lambda value: value > col("median_interval_ns") * stall_factor
    )
    counts = {
        "n_intervals": size("sorted").cast("long"),
        "n_stalls": size(stalls).cast("long"),
    }
    sensors = blocks.groupBy(*DEVICE_SENSOR_KEY).agg(sorted_intervals)
    return (
        sensors.select("*", *elements_at_ranks(INTERVAL_RANKS))
        .withColumns(counts)
        .drop("sorted")
    )


def _profile_large_groups(blocks: DataFrame, stall_factor: float) -> DataFrame:
    blocks = materialize(
        blocks.select(*DEVICE_SENSOR_KEY, "block", "intervals"), "intervals"
    )
    intervals = blocks.select(*DEVICE_SENSOR_KEY, explode("intervals").alias("value"))
    percentiles = ranks_by_histogram(
        intervals, DEVICE_SENSOR_KEY, INTERVAL_RANKS, integer_bin()
    )
    stalls = F.filter(
        "intervals", lambda value: value > col("median_interval_ns") * stall_factor
    )
    return (
        KeyedAggregate(percentiles, DEVICE_SENSOR_KEY)
        .join_to(blocks, col("block"))
        .groupBy(*percentiles.columns)
        .agg(F.sum(size(stalls)).alias("n_stalls"))
        .withColumnRenamed("n_values", "n_intervals")
    )
