"""Validate raw phone uploads, convert them to envelopes and inspect their contents.

An upload's ``body`` should be a JSON object with ``messageId``, ``sessionId``, ``deviceId`` and a
``payload`` of readings. Only channel profiling shuffles, so the other functions work on both batch
and streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    inline,
    lit,
    map_contains_key,
    map_from_arrays,
    map_from_entries,
    posexplode,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from motionlake.common.frames import compute_once
from motionlake.functions import json_tokens as J
from motionlake.functions.clock import format_arrival
from motionlake.functions.columns import ColumnOrName, as_column, let
from motionlake.schemas import IDENTIFIERS

ACCEPTED = "accepted"
# The HTTP status code that the gateway returns for each validation result.
STATUS_CODES = {
    ACCEPTED: 200,
    "malformed": 400,
    "empty": 400,
    "not_object": 500,
    "bad_payload": 500,
    "bad_reading": 500,
}
# The reading fields that are passed downstream.
READING_FIELDS = ("name", "time", "values", "accuracy")


def raw_message_type(values: DataType = J.MEMBERS) -> StructType:
    """Return the raw message schema. Leaves are JSON tokens, so mistyped fields are preserved."""
    reading_type = J.object_type(
        **dict.fromkeys(READING_FIELDS, J.TOKEN) | {"values": values}
    )
    return J.object_type(
        **dict.fromkeys(IDENTIFIERS, J.TOKEN), payload=ArrayType(reading_type)
    )


def validate(uploads: DataFrame) -> DataFrame:
    """Add each upload's ``verdict`` and ``status_code``, and ``n_readings`` if it is accepted."""
    schema = J.object_type(payload=ArrayType(J.object_type(name=J.TOKEN)))
    return _with_validation_result(uploads, schema).drop("message")


def make_envelopes(
    uploads: DataFrame, arrival: ColumnOrName = "received_at"
) -> DataFrame:
    """Validate uploads and add the JSON ``envelope`` of each accepted one.

    An envelope holds the identifiers, the ``arrival`` as ``timestamp`` and the payload as
    ``sensors``. Unknown fields are dropped; the others keep their JSON type and value.
    """
    message = col("message")
    sensors = transform(
        message[J.key("payload")],
        lambda reading: J.make_object(
            **{name: reading[J.key(name)] for name in READING_FIELDS}
        ),
    )
    envelope = J.make_object(
        **{name: message[J.key(name)] for name in IDENTIFIERS},
        timestamp=J.from_string(format_arrival(arrival)),
        sensors=J.make_array(sensors),
    )
    return (
        _with_validation_result(uploads, raw_message_type(values=J.TOKEN))
        .withColumn("envelope", when(col("verdict") == ACCEPTED, J.render(envelope)))
        .drop("message")
    )


def validate_syntax(uploads: DataFrame) -> DataFrame:
    """Add ``verdict`` and ``status_code``, accepting any well-formed JSON value."""
    verdict = when(J.document(col("body")).isNull(), "malformed").otherwise(ACCEPTED)
    return compute_once(uploads, verdict=verdict).withColumn(
        "status_code", _status_code()
    )


def build_accepted_records(
    validated_df: DataFrame, value_col: ColumnOrName
) -> DataFrame:
    """Convert accepted uploads to message log records, encoding ``value_col`` as UTF-8."""
    return validated_df.filter(col("verdict") == ACCEPTED).select(
        col("upload_id").alias("record_offset"),
        col("received_at").alias("appended_at"),
        as_column(value_col).cast("binary").alias("record_value"),
    )


def rejected_uploads(validated_df: DataFrame) -> DataFrame:
    """Return the uploads to quarantine, with their full body and rejection reason."""
    rejected_df = validated_df.filter(col("verdict") != ACCEPTED)
    return rejected_df.select(
        "upload_id", "received_at", "body", "verdict", "status_code"
    )


def recover_messages(rejected_df: DataFrame) -> DataFrame:
    """Recover messages from rejected uploads, each as a ``body`` that passes validation.

    An array of messages, as found in export files, is exploded with its index as ``position``.
    Non-object payload elements are discarded. Malformed JSON is not repaired.
    """
    document = col("document")
    message = col("message")
    elements = J.parse(when(J.is_array(document), document), ArrayType(J.TOKEN))
    schema = J.object_type(
        **dict.fromkeys(IDENTIFIERS, J.TOKEN), payload=ArrayType(J.TOKEN)
    )
    payload = message[J.key("payload")]
    readings = F.filter(payload, J.is_object)
    identifiers = {name: message[J.key(name)] for name in IDENTIFIERS}
    candidates = posexplode(coalesce(elements, array(document))).alias(
        "position", "token"
    )
    return (
        compute_once(rejected_df, document=J.document(col("body")))
        .select("upload_id", "received_at", "verdict", candidates)
        .filter(J.is_object(col("token")))
        .transform(compute_once, message=J.parse_nested(col("token"), schema))
        .filter(array_size(readings) > 0)
        .select(
            *("upload_id", "position", "received_at", "verdict"),
            size(readings).alias("n_readings"),
            (size(payload) - size(readings)).alias("n_discarded"),
            J.render(
                J.make_object(**identifiers, payload=J.make_array(readings))
            ).alias("body"),
        )
    )


def describe_forwarded(records: DataFrame) -> DataFrame:
    """Return forwarded records as text, with their JSON type and ``payload`` array length."""
    text = col("record_value").cast("string")
    document = col("document")
    payload = J.parse_nested(document, J.object_type(payload=ArrayType(J.TOKEN)))[
        J.key("payload")
    ]
    return compute_once(records, document=J.document(text)).select(
        col("record_offset").alias("upload_id"),
        J.kind(document).alias("json_kind"),
        array_size(payload).alias("n_payload"),
        text.alias("message"),
    )


def typed_message_columns(message: Column) -> list[Column]:
    """Return the identifiers and typed ``payload`` of a parsed raw message, at full precision.

    Mistyped fields become null, and non-numeric entries of ``values`` are dropped.
    """

    def cast_entry(entry: Column) -> Column:
        return struct(
            J.as_string(entry["key"]), J.as_double(entry["value"]).alias("value")
        )

    def cast_reading(reading: Column) -> Column:
        entries = transform(J.deduplicate_members(reading[J.key("values")]), cast_entry)
        numeric_entries = F.filter(entries, lambda entry: entry["value"].isNotNull())
        return struct(
            J.as_string(reading[J.key("name")]).alias("name"),
            J.as_long(reading[J.key("time")]).alias("time"),
            map_from_entries(numeric_entries).alias("values"),
            J.as_double(reading[J.key("accuracy")]).alias("accuracy"),
        )

    payload = transform(J.objects_or_null(message[J.key("payload")]), cast_reading)
    return [*_identifier_columns(message), payload.alias("payload")]


def parse_typed_messages(uploads: DataFrame) -> DataFrame:
    """Parse accepted uploads into their identifiers and typed ``payload``."""
    columns = typed_message_columns(col("message"))
    return _accepted_messages(uploads).select(
        "upload_id", "received_at", "n_readings", *columns
    )


def explode_payload(messages: DataFrame) -> DataFrame:
    """Explode typed messages into one row per reading, with its ``position`` in the payload."""
    reading = col("reading")
    # posexplode_outer stops Spark from recomputing the payload just to check its size.
    elements = posexplode_outer("payload").alias("position", "reading")
    return (
        messages.select("upload_id", elements)
        .filter(col("position").isNotNull())
        .select(
            "upload_id",
            "position",
            reading["name"].alias("sensor_name"),
            reading["time"].alias("sensor_time"),
            reading["accuracy"].alias("sensor_accuracy"),
            reading["values"].alias("sensor_values"),
        )
    )


def unpack_channels(uploads: DataFrame) -> DataFrame:
    """Return one row per reading and numeric channel, including channels that the metrics ignore."""
    values = explode_payload(parse_typed_messages(uploads)).select(
        "*", explode("sensor_values").alias("channel", "value")
    )
    return values.select(
        "upload_id",
        "position",
        "channel",
        "sensor_name",
        "sensor_time",
        "sensor_accuracy",
        "value",
    )


def profile_channels(uploads: DataFrame, known_channels: DataFrame) -> DataFrame:
    """Count uploaded values by sensor, channel and JSON type, and flag the known channels."""
    message = col("message")
    reading = col("reading")
    messages = _accepted_messages(uploads).select(
        "received_at",
        *_identifier_columns(message),
        message[J.key("payload")].alias("payload"),
    )
    entries = messages.select(
        "received_at", "device_id", explode("payload").alias("reading")
    )
    members = J.deduplicate_members(reading[J.key("values")])
    entries = entries.select("*", inline(members).alias("key", "token"))
    channel_stats = entries.groupBy(
        J.as_string(reading[J.key("name")]).alias("sensor_name"),
        J.as_string(col("key")).alias("channel"),
        J.kind(col("token")).alias("json_kind"),
    ).agg(
        count("*").alias("n_values"),
        count_distinct("device_id").alias("n_devices"),
        F.min("received_at").alias("first_seen"),
        F.max("received_at").alias("last_seen"),
    )
    known_df = known_channels.select("sensor_name", "channel", lit(True).alias("known"))
    return channel_stats.join(known_df, ["sensor_name", "channel"], "left").fillna(
        {"known": False}
    )


def _identifier_columns(message: Column) -> list[Column]:
    """Return a parsed message's identifiers as strings, so that 8 and "8" compare equal."""
    return [
        J.as_text(message[J.key(field)]).alias(name)
        for field, name in IDENTIFIERS.items()
    ]


def _accepted_messages(uploads: DataFrame) -> DataFrame:
    return _with_validation_result(uploads, raw_message_type()).filter(
        col("verdict") == ACCEPTED
    )


def _with_validation_result(uploads: DataFrame, schema: StructType) -> DataFrame:
    """Parse each body into ``message`` and validate it. Possibly invalid bodies are parsed twice."""
    body = col("body")
    readings = J.objects_or_null(col("message")[J.key("payload")])
    verdict = when(readings.isNotNull(), ACCEPTED).otherwise(
        let(J.document(body), _validate_without_readings)
    )
    n_readings = when(
        col("verdict") == ACCEPTED, coalesce(array_size(readings), lit(0))
    )
    return (
        uploads.transform(compute_once, message=J.parse_object(body, schema))
        .transform(compute_once, verdict=verdict)
        .withColumns({"status_code": _status_code(), "n_readings": n_readings})
    )


def _validate_without_readings(document: Column) -> Column:
    """Validate a body whose payload is not an array of objects. Empty payloads are accepted."""

    def validate_object(members: Column) -> Column:
        payload = map_from_entries(J.deduplicate_members(members))[J.key("payload")]
        is_missing = ~map_contains_key(members, J.key("payload"))
        return (
            when(is_missing | payload.isin("{}", J.EMPTY_STRING), ACCEPTED)
            .when(J.is_array(payload), "bad_reading")
            .otherwise("bad_payload")
        )

    return (
        when(document.isNull(), "malformed")
        .when(J.is_falsy(document), "empty")
        .when(~J.is_object(document), "not_object")
        .otherwise(let(J.parse(document, J.MEMBERS), validate_object))
    )


def _status_code() -> Column:
    codes = map_from_arrays(lit(list(STATUS_CODES)), lit(list(STATUS_CODES.values())))
    return codes[col("verdict")]
