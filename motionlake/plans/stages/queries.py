"""Queries that expose each pipeline stage's output, for debugging lost messages or readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, to_json

from motionlake.common.workspace import new_scratch_path
from motionlake.functions.clock import format_arrival
from motionlake.jobs import exports
from motionlake.operators import envelopes, metrics, uploads
from motionlake.schemas import ANGLES, AXES, CHANNELS, QUATERNION, WINDOW_COLUMNS
from motionlake.sources.batch_log import BatchLog
from motionlake.sources.json_files import read_items
from motionlake.sources.tables import read_table, stream_table, table_path
from motionlake.streaming.ingest import start_ingest
from motionlake.streaming.runner import start_foreach_batch, await_queries

READING_KEY = ("record_offset", "position")


def exported_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the raw messages from a directory of JSON Lines and JSON array files."""
    landing_dir = new_scratch_path(spark, "landed")
    exports.land_files(read_table(spark, data_dir, "upload_files"), landing_dir)
    messages = exports.extract_messages(
        exports.parse_items(read_items(spark, landing_dir))
    )
    return messages.withColumn("n_readings", array_size("payload")).drop("payload")


def rejected_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uploads that fail gateway validation, with their request bodies."""
    return uploads.rejected_uploads(uploads.validate(_read_uploads(spark, data_dir)))


def message_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the identifiers and reading count of each accepted message."""
    messages = uploads.parse_typed_messages(_read_uploads(spark, data_dir))
    return messages.select("upload_id", *envelopes.IDENTIFIERS.values(), "n_readings")


def message_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained fields of each accepted message's readings, in payload order."""
    readings = uploads.explode_payload(
        uploads.parse_typed_messages(_read_uploads(spark, data_dir))
    )
    return readings.withColumn("sensor_values", to_json("sensor_values"))


def arrival_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload's arrival timestamp as a formatted string."""
    recording_timestamp = format_arrival("received_at").alias("recording_timestamp")
    return _read_uploads(spark, data_dir).select("upload_id", recording_timestamp)


def envelope_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON envelope of each accepted upload."""
    envelopes_df = uploads.make_envelopes(_read_uploads(spark, data_dir))
    return envelopes_df.filter(col("verdict") == uploads.ACCEPTED).select(
        "upload_id", "envelope"
    )


def decoded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each record to text, or to null if it is not valid UTF-8."""
    return envelopes.decode(_read_records(spark, data_dir)).select(
        "record_offset", "record_text"
    )


def exploded_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the topic records into one row per parsed reading, with its envelope header."""
    exploded = envelopes.explode_readings(
        envelopes.parse(_read_records(spark, data_dir))
    )
    return exploded.select(*READING_KEY, *envelopes.HEADER, _as_json("reading"))


def projected_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each reading's fields into columns, keeping its channels in one JSON column."""
    exploded = envelopes.explode_readings(
        envelopes.parse(_read_records(spark, data_dir))
    )
    return envelopes.project_readings(exploded).select(
        *READING_KEY,
        "sensor_name",
        "sensor_time",
        _as_json("sensor_values"),
        "sensor_accuracy",
    )


def flattened_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each reading's ten channels into columns."""
    return _read_flat_readings(spark, data_dir).select(
        *READING_KEY, "sensor_name", *CHANNELS.values()
    )


def event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's event time in nanoseconds and the timestamp derived from it."""
    return _read_flat_readings(spark, data_dir).select(
        *READING_KEY, "sensor_time", "sensor_timestamp"
    )


def reading_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each timestamped reading to its event-time window."""
    windowed = _read_flat_readings(spark, data_dir).withColumn(
        "window", metrics.event_window()
    )
    return windowed.select(*READING_KEY, "sensor_time", *metrics.window_bounds())


def sensor_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the window bounds and reading count per window and sensor."""
    return log_means(spark, data_dir).select(*WINDOW_COLUMNS, "n_readings")


def log_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ten channel means per window and sensor from all topic records in one batch."""
    return metrics.compute_window_means(_read_flat_readings(spark, data_dir))


def axis_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the means of x, y and z per window and sensor."""
    return _select_means(spark, data_dir, AXES)


def angle_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the arithmetic means of yaw, pitch and roll per window and sensor."""
    return _select_means(spark, data_dir, ANGLES)


def quaternion_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the means of the quaternion components per window and sensor."""
    return _select_means(spark, data_dir, QUATERNION)


def _read_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "device_uploads")


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "topic_records")


def _read_flat_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return envelopes.flatten_readings(_read_records(spark, data_dir))


def _select_means(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    return log_means(spark, data_dir).select(
        *WINDOW_COLUMNS, *[f"avg_{name}" for name in columns]
    )


def _as_json(column: str) -> Column:
    return to_json(column).alias(column)
