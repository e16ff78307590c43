"""Convert message log records into flat, typed readings.

The steps are decode, parse, explode, project and flatten. None of them shuffles or fails on
malformed input, so the same functions work in both batch and streaming jobs.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode,
    transform,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import StructType

from motionlake.common.frames import compute_once
from motionlake.functions import json_tokens as J
from motionlake.functions.clock import SECONDS_PER, event_time, floor_time
from motionlake.functions.json_schema import from_json_strict
from motionlake.schemas import CHANNELS, IDENTIFIERS

# Envelope fields other than the readings, all parsed as strings: JSON field -> column name.
HEADER_FIELDS = IDENTIFIERS | {"timestamp": "recording_timestamp"}
HEADER = tuple(HEADER_FIELDS.values())

READING_SCHEMA = "name STRING, time BIGINT, values MAP<STRING, FLOAT>, accuracy FLOAT"
# Avoids parsing numeric fields when readings only need to be counted.
MINIMAL_READING_SCHEMA = "name STRING"


def decode(records: DataFrame) -> DataFrame:
    """Replace ``record_value`` with ``record_text``, which is null for invalid UTF-8."""
    text = try_validate_utf8(col("record_value").cast("string"))
    return records.withColumn("record_text", text).drop("record_value")


def parse(records: DataFrame, reading: str = READING_SCHEMA) -> DataFrame:
    """Parse each record into one row with the envelope's header, ``sensors`` and ``n_readings``.

    ``readable`` indicates whether ``record_text`` is one complete JSON object. ``sensors`` is null
    unless the corresponding JSON field is an array of objects.
    """
    envelope = col("envelope")
    sensors = J.objects_or_null(envelope["sensors"])
    return compute_once(decode(records), envelope=_parsed_envelope(reading)).select(
        "record_offset",
        "appended_at",
        envelope.isNotNull().alias("readable"),
        *[envelope[field].alias(column) for field, column in HEADER_FIELDS.items()],
        array_size(sensors).alias("n_readings"),
        sensors.alias("sensors"),
        "record_text",
    )


def parse_headers(records: DataFrame) -> DataFrame:
    """Parse records like ``parse``, but faster and without the ``sensors`` column."""
    return parse(records, MINIMAL_READING_SCHEMA).drop("sensors")


def explode_readings(envelopes: DataFrame) -> DataFrame:
    """Return one row per ``reading`` with its ``position``, dropping envelopes with no readings."""
    readings = posexplode("sensors").alias("position", "reading")
    return envelopes.select("record_offset", "appended_at", readings, *HEADER)


def project_readings(exploded: DataFrame) -> DataFrame:
    """Extract the fields of the ``reading`` struct into top-level columns."""
    reading = col("reading")
    fields = {
        "sensor_name": reading["name"],
        "sensor_time": reading["time"],
        "sensor_values": reading["values"],
        "sensor_accuracy": reading["accuracy"],
    }
    return exploded.withColumns(fields).drop("reading")


def flatten_channels(readings: DataFrame) -> DataFrame:
    """Replace ``sensor_values`` with the ten channel columns.

    Other channels are dropped. If any entry is neither numeric nor null, all ten columns are null.
    """
    values = col("sensor_values")
    channels = [values[channel].alias(column) for channel, column in CHANNELS.items()]
    index = readings.columns.index("sensor_values")
    return readings.select(
        *readings.columns[:index], *channels, *readings.columns[index + 1 :]
    )


def with_event_time(readings: DataFrame) -> DataFrame:
    """Add ``sensor_timestamp``, which is null for a reading without a time."""
    return readings.withColumn("sensor_timestamp", event_time())


def flatten_readings(records: DataFrame) -> DataFrame:
    """Flatten records into one typed row per reading, including its event time."""
    return (
        parse(records)
        .transform(explode_readings)
        .transform(project_readings)
        .transform(flatten_channels)
        .transform(with_event_time)
    )


def audit_data_loss(records: DataFrame) -> DataFrame:
    """Count records and readings excluded from the averages, by ``appended_at`` hour and cause."""
    payload = J.parse_object(col("record_text"), J.object_type(payload=J.TOKEN))[
        J.key("payload")
    ]
    record_status = (
        when(~col("readable"), "unreadable")
        .when(col("n_readings") > 0, "with_readings")
        .when(J.is_array(payload), "forwarded")
        .otherwise("empty")
    )

    def classify_reading(reading: Column) -> Column:
        first_non_null = coalesce(*[reading["values"][name] for name in CHANNELS])
        return (
            when(reading["time"].isNull(), "untimed")
            .when(first_non_null.isNull(), "valueless")
            .otherwise("averaged")
        )

    def count_records(status: str) -> Column:
        return count_if(col("record_fate") == status).alias(f"n_{status}")

    def count_readings(name: str, statuses: Column) -> Column:
        return coalesce(F.sum(array_size(statuses)), lit(0)).alias(f"n_{name}")

    def filter_by_status(status: str) -> Column:
        return F.filter("reading_fates", lambda x: x == status)

    classified = compute_once(
        parse(records),
        record_fate=record_status,
        reading_fates=transform("sensors", classify_reading),
    )
    return classified.groupBy(
        floor_time("appended_at", SECONDS_PER["hour"]).alias("hour_start")
    ).agg(
        count("*").alias("n_records"),
        *map(count_records, ("unreadable", "with_readings", "forwarded", "empty")),
        count_readings("readings", col("reading_fates")),
        *[
            count_readings(status, filter_by_status(status))
            for status in ("untimed", "valueless", "averaged")
        ],
    )


@cache
def _parsed_envelope(reading: str) -> Column:
    """Build the expression that parses ``record_text``. Cached because the expression is large."""
    header_ddl = "".join(f"{field} STRING, " for field in HEADER_FIELDS)
    schema = StructType.fromDDL(f"{header_ddl}sensors ARRAY<STRUCT<{reading}>>")
    return from_json_strict(col("record_text"), schema)
