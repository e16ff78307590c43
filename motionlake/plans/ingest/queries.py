"""Queries on ingested data: uploads, exported files and message log records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from motionlake.common.workspace import new_scratch_path
from motionlake.jobs import exports, validation
from motionlake.operators import envelopes, uploads
from motionlake.sources.tables import read_table, stream_table
from motionlake.streaming import ingest
from motionlake.streaming.runner import await_queries


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each upload a validation result and status code, and store rejected ones in full.

    Invalid JSON is 'malformed' and an empty value is 'empty'; both get status 400.
    'not_object', 'bad_payload' and 'bad_reading' get 500. A message is 'accepted' if it has no
    payload or if all its readings are objects, regardless of their content.
    """
    uploads_df = read_table(spark, data_dir, "device_uploads")
    return validation.judge_uploads(uploads_df, new_scratch_path(spark, "validation"))


def recover_rejected_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover valid messages from rejected uploads so that they can be resubmitted."""
    validated_df = uploads.validate(read_table(spark, data_dir, "device_uploads"))
    return uploads.recover_messages(uploads.rejected_uploads(validated_df))


def unpack_upload_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every numeric value in the uploads, by reading and channel, at full precision.

    Unlike the metrics, this keeps unknown channels and drops a non-numeric entry without affecting
    the other entries.
    """
    return uploads.unpack_channels(read_table(spark, data_dir, "device_uploads"))


def discover_sensor_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the sensors, channels and value types that phones send, to detect schema drift.

    One row per sensor, channel and JSON type, with value and device counts and the times first and
    last seen. ``known`` indicates whether ``sensor_channels`` lists the channel.
    """
    known_channels = read_table(spark, data_dir, "sensor_channels")
    return uploads.profile_channels(
        read_table(spark, data_dir, "device_uploads"), known_channels
    )


def load_upload_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the exported files, load them into a message table and summarise each file.

    One row per file, including empty files, with its time range and counts of messages, corrupt
    items and readings. A malformed line in a JSON Lines file does not affect the other lines; any
    other malformed file is treated as entirely corrupt.
    """
    scratch_dir = new_scratch_path(spark, "exports")
    files = read_table(spark, data_dir, "upload_files")
    exports.land_files(files, f"{scratch_dir}/landed")
    exports.load_folder(spark, f"{scratch_dir}/landed", f"{scratch_dir}/loaded")
    file_stats = exports.read_loaded(spark, f"{scratch_dir}/loaded", "files")
    file_names = files.select(
        "file_id", exports.landing_file_name().alias("source_file")
    )
    return file_names.join(file_stats, "source_file").drop("source_file")


def parse_topic_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the envelope header of every log record, keeping unreadable records in the output.

    A record is ``readable`` if it is one complete JSON object in UTF-8. ``n_readings`` is null
    unless ``sensors`` is an array of objects, so forwarded raw messages have a null count.
    """
    parsed_df = envelopes.parse_headers(read_table(spark, data_dir, "topic_records"))
    return parsed_df.select(
        "record_offset", "readable", *envelopes.HEADER, "n_readings"
    )


def archive_flat_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into a date-partitioned table of flattened readings and return that table.

    One row per record and ``position``. Duplicates and readings without a timestamp are kept.
    """
    scratch_dir = new_scratch_path(spark, "archive")
    records = stream_table(spark, data_dir, "topic_records")
    await_queries(
        ingest.start_archive(
            records, f"{scratch_dir}/readings", f"{scratch_dir}/checkpoint"
        )
    )
    archive = spark.read.schema(ingest.to_archive_rows(records).schema).parquet(
        f"{scratch_dir}/readings"
    )
    return archive.drop("reading_id", ingest.EVENT_DATE)


def topic_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records and readings excluded from the means, by hour and reason.

    A record is unreadable, has readings, was forwarded without being normalised, or is empty. A
    reading has no timestamp, has no usable value in any of the ten channels, or is averaged.
    """
    return envelopes.audit_data_loss(read_table(spark, data_dir, "topic_records"))
