"""Shared helpers for corpus operators: input normalization, chunking and intermediate tables."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    sequence,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from motionlake.common.files import publishing
from motionlake.common.joins import broadcast_if_small
from motionlake.common.workspace import materialize

# Words are separated by ASCII whitespace, matching ``bytes.split``.
WORD = r"[^\x20\x09-\x0D]+"
CHUNK_BYTES = 2**20
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def drop_null_ids(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id``."""
    return docs.where(col("doc_id").isNotNull())


def select_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select non-null ``doc_id``, ``text`` (empty if null) and ``extra_columns``."""
    return drop_null_ids(docs).select(
        col("doc_id").cast("long"), _text_or_empty(), *extra_columns
    )


def select_canonical_texts(docs: DataFrame) -> DataFrame:
    """Like ``select_texts``, but rows sharing a ``doc_id`` all get the text that sorts last."""
    return _resolve_duplicate_ids(select_texts(docs), [], count("*"))


def deduplicate_by_id(docs: DataFrame, *tie_breakers: str) -> DataFrame:
    """Keep the last row per ``doc_id``, with all columns, ordered by text then ``tie_breakers``."""
    return _resolve_duplicate_ids(drop_null_ids(docs), tie_breakers, lit(1))


def _resolve_duplicate_ids(
    rows: DataFrame, tie_breakers: Sequence[str], n_copies: Column
) -> DataFrame:
    """Replace the rows of each duplicate id with ``n_copies`` of the row that sorts last.

    Finding duplicate ids does not read the text column, and texts with unique ids are never sorted.
    """
    duplicate_ids = rows.groupBy("doc_id").count().where("count > 1").select("doc_id")
    if duplicate_ids.isEmpty():
        return rows
    duplicate_ids = broadcast_if_small(
        stage(duplicate_ids, "repeated-ids", lasting=True)
    )
    sort_key = struct(_text_or_empty(), *tie_breakers, xxhash64(to_json(struct("*"))))
    resolved = (
        rows.join(duplicate_ids, "doc_id", "semi")
        .select("doc_id", struct("*").alias("row"), sort_key.alias("order"))
        .groupBy("doc_id")
        .agg(max_by("row", "order").alias("row"), n_copies.alias("n_rows"))
        .select("row", explode(sequence(lit(1), "n_rows")))
    )
    return rows.join(duplicate_ids, "doc_id", "anti").unionByName(
        resolved.select("row.*")
    )


def _text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit("")).alias("text")


def utf8_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """Return the raw UTF-8 bytes of each text, without decoding."""
    return column.cast(pa.large_binary()).to_pylist()


def balanced_slices(sizes: Sequence[int], limit: int) -> Iterator[slice]:
    """Split a sequence into slices of similar total size, at most about ``limit`` plus one item."""
    ends = np.cumsum(np.asarray(sizes, np.int64) + 1)
    if len(ends):
        target_offsets = np.linspace(0, ends[-1], -(-ends[-1] // limit) + 1)
        boundaries = np.unique(
            np.searchsorted(ends, target_offsets, side="right")
        ).tolist()
        yield from (slice(start, stop) for start, stop in pairwise(boundaries))


def text_slices(column: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a text column into slices of about ``chunk_bytes`` each."""
    return balanced_slices(pc.binary_length(column).to_numpy(), chunk_bytes)


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def as_batch(columns: Iterable[Sequence], schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from columns in schema order, or an empty batch if there are none."""
    columns = list(columns) or [[]] * len(schema)
    arrays = [
        pa.array(values, field.type)
        for values, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def map_chunks(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Iterable[Sequence]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each chunk of about ``chunk_bytes`` of ``text`` to output columns with ``function``.

    Task memory thus depends on the chunk size and the longest text, not on the partition size.
    """
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk_slice in text_slices(batch["text"], chunk_bytes):
                yield as_batch(function(batch[chunk_slice]), output_schema)

    return rows.mapInArrow(process_batches, schema)


def stage(rows: DataFrame, label: str, lasting: bool = False) -> DataFrame:
    """Materialize rows to shared storage and let Spark clean up the upstream shuffle files.

    Downstream steps survive executor loss, and an operator needs only as much local disk
    as its largest step.
    """
    with switched_on(rows.sparkSession, _SHUFFLE_CLEANUP_SETTING):
        return materialize(rows, label, lasting)


def publish(rows: DataFrame, output_dir: str, name: str) -> None:
    """Like ``stage``, but write atomically to ``output_dir/name``."""
    spark = rows.sparkSession
    with switched_on(spark, _SHUFFLE_CLEANUP_SETTING), publishing(
        spark, output_dir, name
    ) as staging_dir:
        rows.write.parquet(staging_dir.uri)


@contextmanager
def switched_on(spark: SparkSession, setting: str) -> Iterator[None]:
    """Temporarily enable a Spark setting, restoring its previous value on exit."""
    previous_value = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, previous_value)


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions configured for this DataFrame's session."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
