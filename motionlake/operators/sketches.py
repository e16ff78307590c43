"""Approximate aggregations over the whole archive using fixed-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    count,
    create_map,
    desc,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from motionlake.common.frames import to_long_form
from motionlake.functions.clock import SECONDS_PER, event_period, floor_time
from motionlake.functions.columns import finite_or_null
from motionlake.operators.readings import all_not_null
from motionlake.schemas import CHANNELS

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
# The relative rank error of an estimated quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
# 2 ** 14 registers take 16 kB and give a standard error of 0.8%.
HLL_PRECISION = 14
# A device's row count is underestimated by at most total_rows / HEAVY_HITTER_COUNTERS.
HEAVY_HITTER_COUNTERS = 1_000


def estimate_channel_quantiles(
    readings: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of the finite values per sensor and channel, in one pass."""

    def summarise_channel(column: str) -> Column:
        value = finite_or_null(column)
        estimates = percentile_approx(
            value, [p / 100 for p in percentiles], QUANTILE_ACCURACY
        )
        return struct(count(value).alias("n_values"), estimates.alias("estimates"))

    sensor_stats = readings.groupBy("sensor_name").agg(
        *[summarise_channel(c).alias(c) for c in CHANNELS.values()]
    )
    return (
        to_long_form(sensor_stats, ["sensor_name"], "channel", CHANNELS)
        .select("*", posexplode("value.estimates").alias("index", "estimate"))
        .withColumn("percentile", get(lit(list(percentiles)), "index"))
        .select("sensor_name", "channel", "percentile", "value.n_values", "estimate")
    )


def hourly_activity(readings: DataFrame) -> DataFrame:
    """Compute hourly row counts and HyperLogLog sketches of device and session ids."""

    def build_sketch(id_column: str) -> Column:
        # Hash the id first, because the sketch ignores empty strings.
        return hll_sketch_agg(
            when(all_not_null(id_column), xxhash64(id_column)), HLL_PRECISION
        )

    return (
        readings.filter(all_not_null("sensor_time"))
        .groupBy(event_period(SECONDS_PER["hour"]).alias("hour_start"))
        .agg(
            count("*").alias("n_rows"),
            build_sketch("device_id").alias("devices"),
            build_sketch("session_id").alias("sessions"),
        )
    )


def merge_hourly_activity(hours: DataFrame) -> DataFrame:
    """Merge multiple ``hourly_activity`` results into one row per hour."""
    merged_sketches = [
        hll_union_agg(name).alias(name) for name in ("devices", "sessions")
    ]
    return hours.groupBy("hour_start").agg(
        F.sum("n_rows").alias("n_rows"), *merged_sketches
    )


def active_devices(hours: DataFrame) -> DataFrame:
    """Estimate hourly, daily and overall distinct devices and sessions from ``hourly_activity``."""
    periods = create_map(
        *(lit("hour"), col("hour_start")),
        *(lit("day"), floor_time("hour_start", SECONDS_PER["day"])),
        *(lit("all"), lit(None)),
    )
    return (
        hours.select("*", explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            hll_sketch_estimate(hll_union_agg("devices")).alias("n_devices"),
            hll_sketch_estimate(hll_union_agg("sessions")).alias("n_sessions"),
        )
    )


def build_device_counters(
    readings: DataFrame, size: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Build a one-row Misra-Gries summary (``total_rows``, ``counters``) of rows per device."""
    counts = readings.filter(all_not_null("device_id")).groupBy("device_id").count()
    return _prune_counters(
        counts.rollup("device_id").agg(F.sum("count").alias("n")), size
    )


def merge_device_counters(
    summaries: DataFrame, size: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Merge Misra-Gries summaries, preserving the error bound (Agarwal et al., PODS 2012)."""
    totals = summaries.select(col("total_rows").alias("n"))
    counts = summaries.select(inline("counters")).unionByName(
        totals, allowMissingColumns=True
    )
    return _prune_counters(counts.groupBy("device_id").agg(F.sum("n").alias("n")), size)


def heavy_devices(
    summary: DataFrame, share: float = 0.01, size: int = HEAVY_HITTER_COUNTERS
) -> DataFrame:
    """Return all heavy hitters with at least ``share`` of the rows; may include some just below."""
    return (
        summary.select(inline("counters"), "total_rows")
        .filter(col("n") >= col("total_rows") * (share - 1 / size))
        .select("device_id", col("n").alias("estimated_rows"), "total_rows")
    )


def _prune_counters(counts: DataFrame, size: int) -> DataFrame:
    """Keep up to ``size`` top counters and subtract the largest evicted count from each.

    The row with a null ``device_id`` holds the grand total, so it always sorts first.
    """
    top_counts = counts.orderBy(desc("n"), asc_nulls_first("device_id")).limit(size + 2)
    counter = when(all_not_null("device_id"), struct("n", "device_id"))
    summary = top_counts.agg(
        coalesce(F.max("n"), lit(0)).alias("total_rows"),
        sort_array(collect_list(counter), asc=False).alias("leaders"),
    )
    threshold = coalesce(get("leaders", size)["n"], lit(0))
    top_counters = F.filter("leaders", lambda entry: entry["n"] > threshold)
    counters = transform(
        top_counters, lambda entry: entry.withField("n", entry["n"] - threshold)
    )
    return summary.select("total_rows", counters.alias("counters"))
