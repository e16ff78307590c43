"""Deduplicate lines across documents, either for a whole corpus or incrementally by batch.

Texts are split on line feeds; a null or empty text is one empty line. A line's key is the line with
surrounding ASCII whitespace stripped and ASCII letters lowercased. For each key of at least
``min_chars`` code points, the first document containing it keeps all matching lines, and they are
dropped from every other document. Keys are compared by 128-bit hash.
"""

import struct
from collections.abc import Iterator, Sequence

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, percentile_approx

from motionlake.common.workspace import freeing_scratch, new_scratch_path
from motionlake.llm.corpus import (
    map_chunks,
    shuffle_partitions,
    stage,
    select_texts,
    utf8_bytes,
)
from motionlake.llm.sorted_runs import KEY, SortedRuns

MIN_CHARS = 10


@freeing_scratch()
def dedup_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    n_batches: int = 4,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return ``doc_id``, ``n_lines``, ``n_dropped``, deduplicated ``text`` and the ``carry`` columns.

    The corpus is added to a new index in ``n_batches`` ascending ``doc_id`` ranges, so each key is
    assigned to the smallest ``doc_id`` containing it. The batch count doesn't affect the result.
    """
    spark = docs.sparkSession
    index = SortedRuns(
        spark, new_scratch_path(spark, "line-index"), shuffle_partitions(docs)
    )
    pending_hashes = stage(_line_hashes(docs, min_chars), "line-hashes")
    quantiles = [(i + 1) / n_batches for i in range(n_batches)]
    upper_bounds = (
        pending_hashes.agg(percentile_approx("doc_id", quantiles)).first()[0] or []
    )
    *split_points, _ = sorted(set(upper_bounds)) or [None]
    for batch_id, upper_bound in enumerate(split_points):
        index.add(pending_hashes.filter(col("doc_id") <= upper_bound), batch_id)
        pending_hashes = pending_hashes.filter(col("doc_id") > upper_bound)
    index.add(pending_hashes, len(split_points))
    return _keep_first_occurrences(docs, index.entries(), min_chars, carry)


def dedup_batch(
    docs: DataFrame,
    index: SortedRuns,
    batch_id: int,
    min_chars: int = MIN_CHARS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate a new batch like ``dedup_lines``, also dropping lines seen in earlier batches.

    Replaying a batch is idempotent, so this is safe to use in ``foreachBatch``. Write the result
    before adding the next batch.
    """
    index.add(_line_hashes(docs, min_chars), batch_id)
    return _keep_first_occurrences(docs, index.entries(batch_id), min_chars, carry)


def _line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    def hash_lines(chunk: pa.RecordBatch) -> Iterator[tuple]:
        for doc_id, text in zip(chunk["doc_id"].to_pylist(), utf8_bytes(chunk["text"])):
            keys = {_key_hash(line, min_chars) for line in text.split(b"\n")} - {None}
            yield from ((*key, doc_id) for key in keys)

    schema = "hash_high long, hash_low long, doc_id long"
    return map_chunks(select_texts(docs), lambda chunk: zip(*hash_lines(chunk)), schema)


def _keep_first_occurrences(
    docs: DataFrame, index_entries: DataFrame, min_chars: int, carry: Sequence[str]
) -> DataFrame:
    """Keep the lines whose keys the index assigns to each document, plus lines too short to index.

    Joining on ``doc_id`` rather than the line hash avoids skew from very common lines.
    """

    def filter_lines(chunk: pa.RecordBatch) -> Iterator[tuple]:
        columns = (
            chunk["doc_id"].to_pylist(),
            utf8_bytes(chunk["text"]),
            chunk["owned"].to_pylist(),
        )
        for doc_id, text, keys in zip(*columns):
            keys_to_keep = {None, *(tuple(key.values()) for key in keys or ())}
            lines = text.split(b"\n")
            kept_lines = [
                line for line in lines if _key_hash(line, min_chars) in keys_to_keep
            ]
            yield doc_id, len(lines), len(lines) - len(kept_lines), b"\n".join(
                kept_lines
            )

    keys_by_doc = index_entries.groupBy("doc_id").agg(
        collect_list(F.struct(*KEY)).alias("owned")
    )
    joined = select_texts(docs, F.struct("doc_id", *carry).alias("carried")).join(
        keys_by_doc, "doc_id", "left"
    )
    carry_ddl = joined.select("carried").schema.toDDL()
    schema = f"doc_id long, n_lines long, n_dropped long, text string, {carry_ddl}"
    result = map_chunks(
        joined, lambda chunk: [*zip(*filter_lines(chunk)), chunk["carried"]], schema
    )
    return result.withColumns({name: col("carried")[name] for name in carry}).drop(
        "carried"
    )


def _key_hash(line: bytes, min_chars: int) -> tuple[int, int] | None:
    """Hash a line's key into two 64-bit halves, or return None if it is shorter than ``min_chars``."""
    key = line.strip().lower()
    if len(key) < 4 * min_chars and len(key.decode(errors="replace")) < min_chars:
        return None
    return struct.unpack(">qq", xxhash.xxh3_128_digest(key))
