"""Summarise archived sessions and detect lost messages and concurrent sessions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    grouping,
    lit,
    when,
)

from motionlake.functions.clock import SECOND
from motionlake.functions.columns import floor_div
from motionlake.operators.readings import count_readings, all_not_null, is_sensor
from motionlake.operators.runs import RunSpec, as_spans
from motionlake.schemas import PLOTTED_SENSORS

MESSAGE_NUMBER_PATTERN = r"\A[0-9]{1,18}\z"
MESSAGES_PER_BLOCK = 2**16


def session_summary(readings: DataFrame) -> DataFrame:
    """Return one row per session with its device, time range, counts and missing plotted sensors.

    ``n_rows`` counts all rows, ``n_readings`` excludes duplicates from retried loads, and
    ``n_original`` also excludes re-sent messages. Counts are aggregated in stages, so a long
    session is never processed by a single task.
    """
    session_readings = readings.filter(all_not_null("session_id"))
    reading_counts = (
        count_readings(
            session_readings, ["session_id", "device_id"], n_readings=lit(True)
        )
        .groupBy("session_id")
        .agg(
            F.min("device_id").alias("device_id"),
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_readings").alias("n_readings"),
        )
    )
    missing_sensors = [
        when(count_if(is_sensor(name)) == 0, name) for name in sorted(PLOTTED_SENSORS)
    ]
    grouping_sets = [["session_id", "sensor_name"], ["session_id", "message_id"]]
    session_stats = (
        session_readings.select(
            "session_id", "message_id", "sensor_name", "sensor_time"
        )
        .distinct()
        .groupingSets(grouping_sets, "session_id", "sensor_name", "message_id")
        .agg(
            when(grouping("message_id") == 1, count("*")).alias("n"),
            F.min("sensor_time").alias("first_time"),
            F.max("sensor_time").alias("last_time"),
        )
        .groupBy("session_id")
        .agg(
            F.sum("n").alias("n_original"),
            count("message_id").alias("n_messages"),
            count("sensor_name").alias("n_sensors"),
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            concat_ws(",", *missing_sensors).alias("missing_sensors"),
        )
    )
    return reading_counts.join(session_stats, "session_id")


def find_lost_message_ranges(readings: DataFrame) -> DataFrame:
    """Find the gaps in each session's message sequence numbers, which start at 0."""
    messages = (
        readings.filter(all_not_null("session_id"))
        .select("session_id", "message_id")
        .distinct()
    )
    messages = messages.filter(col("message_id").rlike(MESSAGE_NUMBER_PATTERN))
    received_ranges = RunSpec(["session_id"], MESSAGES_PER_BLOCK, max_gap=1).find(
        as_spans(messages, col("message_id").try_cast("long"))
    )
    first_missing = coalesce(col("previous_last") + 1, lit(0))
    return received_ranges.filter(col("first") > 0).select(
        "session_id",
        first_missing.alias("first_missing"),
        (col("first") - 1).alias("last_missing"),
        (col("first") - first_missing).alias("n_missing"),
    )


def compute_session_overlaps(
    readings: DataFrame, min_overlap_seconds: int = 3
) -> DataFrame:
    """Count the active seconds and the seconds with concurrent sessions for each device id.

    A phone records one session at a time, so an id with at least ``min_overlap_seconds`` of overlap
    is flagged as ``cloned``. A session is active in a second only if it has two distinct timestamps
    in it, so the constant placeholder timestamps from faulty clocks do not count as overlap.
    """
    n_overlapping = count_if(col("count") > 1)
    return (
        readings.filter(all_not_null("device_id", "session_id", "sensor_time"))
        .groupBy(
            "device_id", floor_div("sensor_time", SECOND).alias("second"), "session_id"
        )
        .agg((F.min("sensor_time") < F.max("sensor_time")).alias("is_recording"))
        .filter("is_recording")
        .groupBy("device_id", "second")
        .count()
        .groupBy("device_id")
        .agg(
            count("*").alias("n_seconds"),
            n_overlapping.alias("n_overlapping"),
            F.max("count").alias("peak_sessions"),
            (n_overlapping >= min_overlap_seconds).alias("cloned"),
        )
    )
