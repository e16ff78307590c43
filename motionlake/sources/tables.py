"""Batch and streaming readers for the platform's Parquet tables, using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from motionlake.common.files import Location
from motionlake.schemas import TABLE_SCHEMAS

BATCH_BYTES_PER_CORE = 512 * 2**20
# By default, Spark silently skips new files modified more than a week before the latest file.
MAX_FILE_AGE = "36500d"


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in ``data_dir``, which may be a single file or a directory."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from ``data_dir``."""
    return read_path(spark, table_path(data_dir, table), table)


def read_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archive of flattened sensor readings from ``data_dir``."""
    return read_table(spark, data_dir, "sensor_readings")


def stream_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from ``data_dir`` as a file stream."""
    return stream_path(spark, table_path(data_dir, table), table)


def read_path(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the Parquet data at ``path`` using the schema of ``table``."""
    return spark.read.schema(TABLE_SCHEMAS[table]).parquet(path)


def stream_path(
    spark: SparkSession, path: str, table: str, split_backlog: bool = True
) -> DataFrame:
    """Stream the Parquet files at ``path`` as they arrive, oldest first."""
    reader = file_stream(spark, split_backlog).schema(TABLE_SCHEMAS[table])
    location = Location(spark, path)
    parent, _, name = location.uri.rpartition("/")
    # The streaming file source only accepts a single file if its path is a glob pattern.
    pattern = f"{parent}/{{{name}}}" if location.is_file() else location.uri
    return reader.parquet(pattern, recursiveFileLookup=True)


def file_stream(spark: SparkSession, split_backlog: bool = True) -> DataStreamReader:
    """Create a stream reader that picks up all new files, regardless of modification time.

    A large backlog is processed in size-limited micro-batches. Disable ``split_backlog`` for jobs
    that need all pending files in one batch because their rows are unordered.
    """
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    if split_backlog:
        n_cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", n_cores * BATCH_BYTES_PER_CORE)
    return reader
