"""Queries that stream the flattened readings through a monitoring job and return its output.

These jobs never drop late readings, and their output is unaffected by arrival order or
restarts.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from motionlake.common.workspace import new_scratch_path
from motionlake.operators.sketches import heavy_devices
from motionlake.sources.batch_log import BatchLog
from motionlake.sources.compacted_log import CompactedLog
from motionlake.sources.tables import read_table, stream_table
from motionlake.sources.versioned_table import VersionedTable
from motionlake.streaming import alerts, fleet, impacts
from motionlake.streaming.runner import await_queries


def stream_device_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's readings into bursts, using a 30-second inactivity gap.

    A late reading can extend a burst or merge two bursts. ``n_rows`` includes duplicate rows.
    """
    path = _run_streaming_job(spark, data_dir, "bursts", fleet.start_bursts)
    return fleet.device_bursts(CompactedLog(spark, path).read())


def stream_latest_device_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each device and sensor.

    Readings are ordered by device time, with ``reading_id`` as the tiebreaker. All values come
    from the latest reading, including nulls.
    """
    path = _run_streaming_job(spark, data_dir, "device-state", fleet.start_latest_state)
    return fleet.latest_state(CompactedLog(spark, path).read())


def stream_silent_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over three seconds in a sensor's readings while its session was active.

    A gap ends at the sensor's next reading, in which case it is flagged as ``resumed``, or
    otherwise at the session's last reading.
    """
    path = _run_streaming_job(spark, data_dir, "silences", fleet.start_silences)
    return fleet.silences(CompactedLog(spark, path).read())


def stream_range_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for every value outside its channel's expected range.

    One row per reading and channel, with ``violation`` set to 'low', 'high' or 'not_a_number'.
    Sensors not listed in ``sensor_channels`` produce no alerts.
    """
    channels = read_table(spark, data_dir, "sensor_channels")
    path = _run_streaming_job(
        spark, data_dir, "alerts", partial(alerts.start_range_alerts, channels=channels)
    )
    return BatchLog(spark, path).read().drop("batch_id")


def stream_impact_rotation_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each impact to the gyroscope readings within half a second of it.

    An impact is an acceleration above 20 m/s2. One row per pair within a session, regardless of
    which side came first.
    """
    path = _run_streaming_job(
        spark, data_dir, "impacts", impacts.start_impact_rotations
    )
    return BatchLog(spark, path).read().drop("batch_id")


def approx_heavy_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters (devices sending at least 1% of all readings) using bounded state.

    ``estimated_rows`` undercounts by at most 0.1% of ``total_rows``, so devices with a share as
    low as 0.9% may also be returned.
    """
    path = _run_streaming_job(
        spark, data_dir, "heavy-devices", fleet.start_heavy_devices
    )
    return heavy_devices(VersionedTable(spark, path).read())


def _run_streaming_job(
    spark: SparkSession,
    data_dir: str,
    job_name: str,
    start_query: Callable[..., StreamingQuery],
) -> str:
    """Run a streaming job over all available readings and return its output path."""
    scratch_dir = new_scratch_path(spark, job_name)
    readings = stream_table(spark, data_dir, "sensor_readings")
    await_queries(
        start_query(
            readings,
            path=f"{scratch_dir}/table",
            checkpoint=f"{scratch_dir}/checkpoint",
        )
    )
    return f"{scratch_dir}/table"
