"""Health metrics for the platform's services, computed from the request log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count_if,
    lit,
    nullif,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
)

from motionlake.common.workspace import materialize
from motionlake.functions.clock import SECONDS_PER, add_seconds, floor_time
from motionlake.operators.ranks import integer_bin, percentile, values_at_ranks
from motionlake.operators.runs import RunSpec, as_spans
from motionlake.schemas import WINDOW_SECONDS

COUNTED_METHODS = ("GET", "POST", "PUT", "DELETE")
FIRST_ERROR_STATUS = 400


def application_metrics(requests: DataFrame) -> DataFrame:
    """Compute error percentage, mean latency and counts by method, per application and window.

    Duplicate log records are counted once. Negative latencies are treated as unknown.
    """
    latency = when(col("latency_ms") >= 0, col("latency_ms"))
    method_counts = [
        count_if(col("http_method") == method)
        .cast("int")
        .alias(f"{method.lower()}_requests")
        for method in COUNTED_METHODS
    ]
    return (
        _assign_periods(requests, WINDOW_SECONDS)
        .groupBy("application_id", "startdate")
        .agg(
            add_seconds("startdate", WINDOW_SECONDS).alias("enddate"),
            _rounded_quotient(
                _n_errors() * 100, F.count("status_code"), digits=5
            ).alias("error_rate"),
            _rounded_quotient(F.sum(latency), F.count(latency), digits=10).alias(
                "average_latency"
            ),
            *method_counts,
        )
    )


def compute_latency_percentiles(
    requests: DataFrame, percents: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact percentiles of known latencies per application and hour, to expose the tail."""
    valid_requests = _assign_periods(
        requests.filter(col("latency_ms") >= 0), SECONDS_PER["hour"]
    )
    latencies = valid_requests.select(
        "application_id",
        col("startdate").alias("hour_start"),
        col("latency_ms").alias("value"),
    )
    ranks = {f"p{percent}_ms": percentile(percent) for percent in percents}
    return (
        materialize(latencies, "latencies")
        .transform(
            values_at_ranks, ["application_id", "hour_start"], ranks, integer_bin()
        )
        .withColumnRenamed("n_values", "n_requests")
    )


def detect_error_bursts(
    requests: DataFrame,
    min_error_ratio: float = 0.5,
    max_gap_seconds: int = 60,
    min_errors: int = 3,
) -> DataFrame:
    """Find runs of windows in which a service's error ratio is at least ``min_error_ratio``."""
    failing_windows = (
        _assign_periods(requests, WINDOW_SECONDS)
        .groupBy("application_id", "startdate")
        .agg(F.count("status_code").alias("n_answers"), _n_errors().alias("n_errors"))
        .filter(try_divide("n_errors", "n_answers") >= min_error_ratio)
    )
    burst_spec = RunSpec(
        keys=["application_id"],
        block_width=SECONDS_PER["day"],
        max_gap=WINDOW_SECONDS + max_gap_seconds,
        totals=["n_answers", "n_errors"],
    )
    return (
        burst_spec.find(as_spans(failing_windows, unix_seconds("startdate")))
        .filter(col("n_errors") >= min_errors)
        .select(
            "application_id",
            timestamp_seconds("first").alias("burst_start"),
            timestamp_seconds(col("last") + WINDOW_SECONDS).alias("burst_end"),
            *burst_spec.totals,
        )
    )


def _assign_periods(requests: DataFrame, period_seconds: int) -> DataFrame:
    """Deduplicate requests, drop null timestamps and add the period start as ``startdate``."""
    deduplicated = requests.filter(col("requested_at").isNotNull()).distinct()
    return deduplicated.withColumn(
        "startdate", floor_time("requested_at", period_seconds)
    )


def _n_errors() -> Column:
    return count_if(col("status_code") >= FIRST_ERROR_STATUS)


def _rounded_quotient(total: Column, count: Column, digits: int) -> Column:
    """Round ``total / count`` half up to two decimals in one step; null if undefined or too large."""
    numerator = total.cast("decimal(20, 0)") * 200 + count
    hundredths = call_function("div", numerator, nullif(count * 2, lit(0)))
    return (hundredths.cast("decimal(20, 0)") / 100).try_cast(f"decimal({digits}, 2)")
