"""Split the raw archive into a clean analytics table and a quarantine with rejection reasons."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    lit,
    map_from_entries,
    struct,
    translate,
    unix_micros,
    when,
)

from motionlake.common.joins import KeyedAggregate, broadcast_if_small, split_by_size
from motionlake.common.workspace import freeing_scratch, materialize
from motionlake.functions.clock import (
    MICROS_PER_SECOND,
    SECONDS_PER,
    event_micros,
    event_time,
    parse_arrival,
    utc_date,
)
from motionlake.functions.columns import any_of
from motionlake.operators.blocks import time_block
from motionlake.operators.readings import all_not_null, id_range
from motionlake.schemas import CHANNELS, EVENT_DATE
from motionlake.sources.versioned_table import VersionedTable

CLEAN = "clean"
MAX_CLOCK_ERROR_MICROS = 48 * SECONDS_PER["hour"] * MICROS_PER_SECOND
# Target number of readings per task, small enough to sort in memory without spilling.
READINGS_PER_TASK = 250_000
_READING_KEY = ("session_id", "sensor_name", "sensor_time")
_BLOCK_KEY = ("session_id", "block")


@freeing_scratch()
def curate(
    readings: DataFrame, channels: DataFrame, folder: str
) -> tuple[VersionedTable, VersionedTable]:
    """Overwrite ``clean`` (partitioned by event date) and ``quarantine`` (with a ``verdict``).

    Each ``reading_id`` appears exactly once across the two tables, with all its columns and a
    normalized sensor name.
    """
    spark = readings.sparkSession
    validated = materialize(validate_readings(readings, channels), "judged-readings")
    is_clean = col("verdict") == CLEAN
    clean_table = VersionedTable(spark, f"{folder}/clean", EVENT_DATE)
    quarantine_table = VersionedTable(spark, f"{folder}/quarantine")
    quarantine_table.replace(validated.filter(~is_clean))
    with_event_date = validated.withColumn(EVENT_DATE, utc_date(event_time()))
    clean_table.replace(with_event_date.filter(is_clean).drop("verdict"))
    return clean_table, quarantine_table


def validate_readings(readings: DataFrame, channels: DataFrame) -> DataFrame:
    """Drop identical rows, trim and lowercase sensor names, and add the first matching ``verdict``.

    'unidentified' has no session or timestamp, 'unknown_sensor' is not in ``channels``, 'bad_time' is
    more than two days from its arrival time, and 'bad_value' has a listed channel that is missing or
    out of range. Of the remaining rows, the lowest ID per session, sensor and timestamp is 'clean'
    and the others are 'duplicate'.

    Identical rows and key duplicates share a session and time block, so one shuffle co-locates both.
    """
    entries = collect_set(struct("channel", struct("min_value", "max_value")))
    ranges = channels.groupBy("sensor_name").agg(
        map_from_entries(entries).alias("ranges")
    )
    ranges_by_channel = struct(
        *[col("ranges")[channel].alias(channel) for channel in CHANNELS]
    )
    ranges = broadcast_if_small(ranges.withColumn("ranges", ranges_by_channel))
    block = when(all_not_null("session_id", "sensor_time"), time_block()).otherwise(
        id_range()
    )
    non_skewed, skewed = split_by_size(
        readings.withColumn("block", block), _BLOCK_KEY, id_range()
    )

    parallelism = readings.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(parallelism, readings.count() // READINGS_PER_TASK)
    valid_id = when(~all_not_null("verdict"), col("reading_id"))
    first_id = F.min(valid_id).over(Window.partitionBy("block", *_READING_KEY))
    validated = _normalize_and_check(
        non_skewed.repartition(n_partitions, *_BLOCK_KEY), ranges
    ).withColumn("first_id", first_id)
    if skewed is not None:
        validated = validated.unionByName(
            _join_first_ids(_normalize_and_check(skewed, ranges))
        )
    dedup_verdict = when(col("reading_id") > col("first_id"), "duplicate").otherwise(
        CLEAN
    )
    return validated.select(
        *readings.columns, coalesce("verdict", dedup_verdict).alias("verdict")
    )


def _normalize_and_check(readings: DataFrame, ranges: DataFrame) -> DataFrame:
    """Drop identical rows, normalize sensor names and add any rejection reason as ``verdict``."""
    normalized_name = translate(
        btrim("sensor_name", lit(" ")), ascii_uppercase, ascii_lowercase
    )
    return (
        readings.distinct()
        .withColumn("sensor_name", normalized_name)
        .join(ranges, "sensor_name", "left")
        .select(*readings.columns, _rejection_reason().alias("verdict"))
    )


def _join_first_ids(validated: DataFrame) -> DataFrame:
    """Add ``first_id`` for each duplicate reading key, for skewed blocks too large for one task."""
    validated = materialize(validated, "checked-readings")
    valid_by_key = validated.filter(~all_not_null("verdict")).groupBy(*_READING_KEY)
    key_stats = valid_by_key.agg(
        F.min("reading_id").alias("first_id"), count("*").alias("n")
    )
    first_ids = KeyedAggregate(key_stats.filter("n > 1").drop("n"), _READING_KEY)
    return first_ids.join_to(validated, id_range(), "left")


def _rejection_reason() -> Column:
    def is_invalid_value(channel: str, column: str) -> Column:
        bounds = col("ranges")[channel]
        in_range = (
            col(column).cast("double").between(bounds["min_value"], bounds["max_value"])
        )
        return bounds.isNotNull() & ~in_range.eqNullSafe(True)

    clock_error = F.abs(event_micros() - unix_micros(parse_arrival()))
    return (
        when(~all_not_null("session_id", "sensor_time"), "unidentified")
        .when(~all_not_null("ranges"), "unknown_sensor")
        .when(clock_error > MAX_CLOCK_ERROR_MICROS, "bad_time")
        .when(
            any_of(is_invalid_value(*names) for names in CHANNELS.items()), "bad_value"
        )
    )
