"""Load raw message export files into a typed table and track each file in a manifest."""

import uuid
from collections.abc import Iterator
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    substring_index,
    when,
)

from motionlake.common.files import Location, escape_glob_path, publishing
from motionlake.common.frames import cached, compute_once
from motionlake.functions import json_tokens as J
from motionlake.operators.readings import all_not_null
from motionlake.operators.uploads import raw_message_type, typed_message_columns
from motionlake.sources.json_files import JSONL_SUFFIX, read_items, split_items

COUNTS = ("n_messages", "n_corrupt", "n_readings", "n_timed")


def landing_file_name() -> Column:
    """Build a safe, unique file name for an ``upload_files`` row, with its format's extension."""
    suffix = when(col("file_name").endswith(JSONL_SUFFIX), JSONL_SUFFIX).otherwise(
        ".json"
    )
    return concat(lit("export-"), "file_id", suffix)


def land_files(files: DataFrame, landing_dir: str) -> None:
    """Write each ``file_text`` to a file in ``landing_dir`` on the executors, unless it exists."""
    target = Location(files.sparkSession, landing_dir)
    target.make_folder()
    uri = target.uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = _resolve_filesystem(uri)
        for batch in batches:
            for name, text in zip(batch["name"].to_pylist(), batch["file_text"]):
                if fs.get_file_info(f"{root}/{name}").is_file:
                    continue
                # Write to a hidden file, then rename, so executor loss never exposes a partial file.
                temp_path = f"{root}/_attempt-{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(text.as_buffer())
                fs.move(temp_path, f"{root}/{name}")
            yield batch.select(["name"])

    named_files = files.select(landing_file_name().alias("name"), "file_text")
    named_files.mapInArrow(write_partition, "name string").write.format("noop").mode(
        "append"
    ).save()


def load_folder(spark: SparkSession, landing_dir: str, path: str) -> None:
    """Load the files in ``landing_dir`` whose names are not yet in the manifest at ``path``.

    Each load appends atomically to three tables: ``messages``, ``corrupt`` for lines and files that
    contain no message, and the ``files`` manifest with per-file statistics. Previously loaded files
    are not read.
    """
    n_loads = len(Location(spark, path).names("load-"))
    new_files = _list_files(spark, landing_dir)
    if n_loads:
        new_files = new_files.join(
            read_loaded(spark, path, "files"), "source_file", "anti"
        )
    new_paths = [escape_glob_path(row.path) for row in new_files.toLocalIterator()]
    if n_loads and not new_paths:
        return
    raw_items = read_items(spark, new_paths)
    with cached(parse_items(raw_items)) as items, publishing(
        spark, path, f"load-{n_loads}"
    ) as load_dir:
        extract_messages(items).write.parquet(f"{load_dir}/messages")
        corrupt = items.filter(all_not_null("corrupt_text")).select(
            "source_file", "corrupt_text"
        )
        corrupt.write.parquet(f"{load_dir}/corrupt")
        manifest = new_files.drop("path").join(
            _file_stats(items), "source_file", "left"
        )
        manifest.fillna(0, list(COUNTS)).write.parquet(f"{load_dir}/files")


def read_loaded(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read the 'messages', 'corrupt' or 'files' table across all loads."""
    return spark.read.parquet(f"{path}/load-*/{table_name}")


def parse_items(items: DataFrame) -> DataFrame:
    """Parse lines and files into one row per typed message or ``corrupt_text`` record."""
    # Rebalance to combine messages from small files and spread large files across partitions.
    rebalanced = split_items(items).hint("rebalance")
    token, schema = col("token"), raw_message_type()
    message = coalesce(
        J.parse_object_strict(token, schema), J.parse_nested(token, schema)
    )
    parsed = compute_once(rebalanced, message=message)
    return parsed.select(
        "source_file", *typed_message_columns(col("message")), "corrupt_text"
    )


def extract_messages(items: DataFrame) -> DataFrame:
    """Return the parsed messages with their source file, excluding corrupt records."""
    return items.filter(~all_not_null("corrupt_text")).drop("corrupt_text")


def _file_stats(items: DataFrame) -> DataFrame:
    """Compute record counts and the timestamp range for each source file."""
    timestamps = array_compact("payload.time")
    return items.groupBy("source_file").agg(
        count_if(~all_not_null("corrupt_text")).alias("n_messages"),
        count("corrupt_text").alias("n_corrupt"),
        F.sum(array_size("payload")).alias("n_readings"),
        F.sum(array_size(timestamps)).alias("n_timed"),
        F.min(array_min(timestamps)).alias("first_time"),
        F.max(array_max(timestamps)).alias("last_time"),
    )


def _list_files(spark: SparkSession, directory: str) -> DataFrame:
    """List the ``path`` and name of each Spark input file, including empty files that scans skip."""
    paths = [unquote(uri) for uri in spark.read.text(directory).inputFiles()]
    listing = spark.createDataFrame(pa.table({"path": pa.array(paths, pa.string())}))
    return listing.withColumn("source_file", substring_index("path", "/", -1))


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop URI to an Arrow filesystem and path for use inside a task."""
    if uri.startswith("file:"):
        return LocalFileSystem(), uri.removeprefix("file:")
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
