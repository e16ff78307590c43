"""Queries on the request log of the services that receive and serve the telemetry."""

from pyspark.sql import DataFrame, SparkSession

from motionlake.common.workspace import new_scratch_path
from motionlake.jobs import application_metrics
from motionlake.operators import requests
from motionlake.sources.tables import read_table


def rebuild_application_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop and recreate the ``application_metrics`` table, then populate it from the request log.

    One row per application and 10-second window: the percentage of responses with status 400 or
    above, the mean of the non-null latencies, and request counts by HTTP method.
    """
    request_log = read_table(spark, data_dir, "request_log")
    return application_metrics.rebuild(
        request_log, new_scratch_path(spark, "application-metrics")
    )


def service_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly median and tail latency of each service."""
    return requests.compute_latency_percentiles(
        read_table(spark, data_dir, "request_log")
    )


def service_error_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which most of a service's requests failed, to explain telemetry gaps."""
    return requests.detect_error_bursts(read_table(spark, data_dir, "request_log"))
