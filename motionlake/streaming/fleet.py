"""Streaming jobs that monitor the device fleet using flattened readings.

Each job's only state is its output table: micro-batches are aggregated independently and appended.
The partial results are merged on read, and the result does not depend on arrival order.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, timestamp_micros
from pyspark.sql.streaming import StreamingQuery

from motionlake.functions.clock import (
    MICROS_PER_SECOND,
    SECOND,
    SECONDS_PER,
    event_micros,
)
from motionlake.functions.columns import floor_div
from motionlake.operators import sketches
from motionlake.operators.readings import all_not_null
from motionlake.operators.runs import RunSpec
from motionlake.operators.timing import DEVICE_SENSOR_KEY
from motionlake.schemas import CHANNELS
from motionlake.sources.compacted_log import CompactedLog
from motionlake.sources.versioned_table import IdempotencyKey, VersionedTable
from motionlake.streaming.runner import start_foreach_batch

# Approximate number of readings a task buffers while selecting the latest per key.
HELD_READINGS = 100_000
# Recording bursts per device, in epoch microseconds.
BURST_RUNS = RunSpec(
    keys=["device_id"],
    block_width=SECONDS_PER["day"] * MICROS_PER_SECOND,
    max_gap=30 * MICROS_PER_SECOND,
    totals=["n_rows"],
)
# Continuous reporting intervals per session and sensor, in epoch nanoseconds.
REPORTING_RUNS = RunSpec(
    keys=["session_id", "sensor_name"],
    block_width=SECONDS_PER["day"] * SECOND,
    max_gap=3 * SECOND,
    totals=["n_rows"],
)


def start_latest_state(
    readings: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest reading per device and sensor. Read the table with ``latest_state``."""
    table = CompactedLog(readings.sparkSession, path)
    value_columns = (
        "reading_id",
        "session_id",
        "sensor_time",
        *CHANNELS.values(),
        "sensor_accuracy",
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        candidates = batch_df.mapInArrow(_keep_latest_per_partition, batch_df.schema)
        table.append(latest_state(candidates), batch_id, combine=latest_state)

    valid_readings = readings.filter(
        all_not_null(*DEVICE_SENSOR_KEY, "sensor_time")
    ).select(*DEVICE_SENSOR_KEY, *value_columns)
    return start_foreach_batch(valid_readings, write_batch, [table], checkpoint, every)


def latest_state(stored: DataFrame) -> DataFrame:
    """Return the full row of the latest reading for each device and sensor."""
    latest_first = [desc("sensor_time"), desc("reading_id")]
    row_number = F.row_number().over(
        Window.partitionBy(*DEVICE_SENSOR_KEY).orderBy(*latest_first)
    )
    return (
        stored.withColumn("place", row_number)
        .filter(col("place") == 1)
        .drop("place", "batch_id")
    )


def start_bursts(
    readings: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of recording bursts per device. Read it with ``device_bursts``."""
    return _start_run_aggregation(
        readings, BURST_RUNS, event_micros(), path, checkpoint, every
    )


def device_bursts(stored: DataFrame) -> DataFrame:
    """Return the stored bursts, merging those split by late readings or day boundaries."""
    return BURST_RUNS.find(stored).select(
        "device_id",
        timestamp_micros("first").alias("burst_start"),
        timestamp_micros("last").alias("burst_end"),
        "n_rows",
    )


def start_silences(
    readings: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a table of reporting intervals per sensor. Read the gaps with ``silences``."""
    return _start_run_aggregation(
        readings, REPORTING_RUNS, col("sensor_time"), path, checkpoint, every
    )


def silences(stored: DataFrame) -> DataFrame:
    """Return reporting gaps, each lasting until the sensor ``resumed`` or the session ended."""
    resumed = all_not_null("next_first")
    # A session ends when its last sensor stops, so only the final runs need to share a partition.
    final_runs_window = Window.partitionBy("session_id", "next_first")
    gap_end = coalesce("next_first", F.max("last").over(final_runs_window))
    gaps = REPORTING_RUNS.find(stored).select(
        *REPORTING_RUNS.keys,
        col("last").alias("silent_from"),
        gap_end.alias("silent_until"),
        resumed.alias("resumed"),
    )
    duration = col("silent_until").cast("decimal(20, 0)") - col("silent_from")
    return gaps.filter(duration > REPORTING_RUNS.max_gap)


def start_heavy_devices(
    readings: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Maintain a fixed-size heavy-hitters sketch. Query it with ``sketches.heavy_devices``."""
    table = VersionedTable(readings.sparkSession, path)

    def merge_sketches(stored: DataFrame, incoming: DataFrame) -> DataFrame:
        return sketches.merge_device_counters(stored.unionByName(incoming))

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            sketches.build_device_counters(batch_df),
            merge_sketches,
            IdempotencyKey("stream", batch_id),
        )

    return start_foreach_batch(
        readings.select("device_id"), write_batch, [table], checkpoint, every
    )


def _keep_latest_per_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop superseded readings incrementally so Spark does not have to sort the whole partition."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= HELD_READINGS:
            buffer = _newest_of(buffer)
            if sum(map(len, buffer)) >= HELD_READINGS // 2:
                yield from buffer
                buffer = []
    if buffer:
        yield from _newest_of(buffer)


def _newest_of(batches: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
    table = pa.Table.from_batches(batches)
    keys = list(DEVICE_SENSOR_KEY)
    sort_indices = pc.sort_indices(
        table, [("sensor_time", "descending"), ("reading_id", "descending")]
    )
    sorted_keys = (
        table.select(keys).take(sort_indices).append_column("row", sort_indices)
    )
    latest_per_key = sorted_keys.group_by(keys, use_threads=False).aggregate(
        [("row", "first")]
    )
    return table.take(latest_per_key["row_first"]).to_batches()


def _start_run_aggregation(
    readings: DataFrame,
    spec: RunSpec,
    time: Column,
    path: str,
    checkpoint: str,
    every: str | None,
) -> StreamingQuery:
    """Append each micro-batch's runs as intervals that can later be merged into longer runs."""
    table = CompactedLog(readings.sparkSession, path)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Rows in a bucket of width max_gap always share a run, so pre-aggregate before the shuffle.
        intervals = batch_df.groupBy(
            *spec.keys, floor_div("time", spec.max_gap).alias("cell")
        ).agg(
            F.min("time").alias("first"),
            F.max("time").alias("last"),
            count("*").alias("n_rows"),
        )
        table.append(
            spec.within_blocks(intervals), batch_id, combine=spec.within_blocks
        )

    event_times = readings.filter(all_not_null(*spec.keys, "sensor_time")).select(
        *spec.keys, time.alias("time")
    )
    return start_foreach_batch(event_times, write_batch, [table], checkpoint, every)
