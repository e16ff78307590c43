"""Shuffle one small record per word of a corpus, in packed blocks rather than as rows.

As Spark rows, a hash and its position take several times the bytes of the word itself. Each task
therefore hash-partitions its records into buckets and emits one row of compressed columns per
bucket. The bucket count scales with the corpus size, so that a bucket always fits in memory.

With millions of buckets, blocks would shrink to single records again. Each task thus writes to at
most ``MAX_FAN_OUT`` buckets, and records are routed in hops, one digit of the bucket id per hop.
"""

import math
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from motionlake.llm.arrays import run_starts
from motionlake.llm.corpus import arrow_schema, as_batch, map_chunks
from motionlake.llm.hashing import mix64

BLOCK_SCHEMA = "bucket int, columns array<binary>"
MAX_FAN_OUT = 2_048
MAX_TASKS = 2**16


class Exchange:
    """Shuffles the records derived from about ``n_bytes`` of text, in chunks of ``chunk_bytes``."""

    def __init__(self, rows: DataFrame, chunk_bytes: int, n_bytes: int | None = None):
        if n_bytes is None:
            n_bytes = rows.agg(F.sum(octet_length("text"))).first()[0] or 0
        self.chunk_bytes = chunk_bytes
        min_buckets = max(
            n_bytes // chunk_bytes, rows.sparkSession.sparkContext.defaultParallelism, 2
        )
        self._n_hops = math.ceil(math.log(min_buckets, MAX_FAN_OUT))
        self._fan_out = math.ceil(min_buckets ** (1 / self._n_hops))
        self.n_buckets = self._fan_out**self._n_hops

    def scatter(
        self, docs: DataFrame, func: Callable[[pa.RecordBatch], list]
    ) -> DataFrame:
        """Apply ``func`` to each chunk of documents and return the packed blocks it produces.

        Partitions are sorted by ``doc_id`` so that a retried task produces the same blocks,
        even when they depend on which documents share a chunk.
        """
        return map_chunks(
            docs.sortWithinPartitions("doc_id"), func, BLOCK_SCHEMA, self.chunk_bytes
        )

    def pack(self, keys: np.ndarray, *columns: np.ndarray) -> list[Sequence]:
        """Pack integer columns into blocks. Records with equal ``keys`` go to the same bucket."""
        targets = mix64(keys) % self.n_buckets
        return self._hop(self._n_hops - 1, targets, *columns)

    def gather(
        self,
        blocks: DataFrame,
        func: Callable[..., Iterable],
        schema: str = BLOCK_SCHEMA,
    ) -> DataFrame:
        """Apply ``func`` to each bucket's columns. It must return columns matching ``schema``."""
        for hops_left in reversed(range(self._n_hops - 1)):
            blocks = self._per_bucket(
                blocks, partial(self._hop, hops_left), BLOCK_SCHEMA
            )
        return self._per_bucket(blocks, func, schema)

    def _hop(
        self, hops_left: int, targets: np.ndarray, *columns: np.ndarray
    ) -> list[Sequence]:
        """Route by the bucket id's next leading digit, salting the rest per sender to avoid skew."""
        if not hops_left:
            return _pack_blocks(targets, columns)
        stride = self._fan_out**hops_left
        salt = (
            sum(int(mix64(column.astype(np.int64)).sum()) for column in columns)
            % stride
        )
        return _pack_blocks(targets - targets % stride + salt, [targets, *columns])

    def _per_bucket(self, blocks: DataFrame, func: Callable, schema: str) -> DataFrame:
        output_schema = arrow_schema(schema)

        def process_bucket(bucket: pa.Table) -> pa.Table:
            columns = map(_unpack, zip(*bucket["columns"].to_pylist()))
            return pa.table(as_batch(func(*columns), output_schema))

        # Buckets are already balanced; hash partitioning their ids would put several in one task.
        partitioned = blocks.repartitionById(min(self.n_buckets, MAX_TASKS), "bucket")
        return partitioned.groupBy("bucket").applyInArrow(process_bucket, schema)


def chunk_salt(doc_ids: np.ndarray) -> np.uint64:
    """Return a salt unique to this chunk, to separate its hot keys from those of other chunks."""
    return mix64(doc_ids[:1])[0]


def _pack_blocks(buckets: np.ndarray, columns: Sequence[np.ndarray]) -> list[Sequence]:
    sorted_keys = np.sort(buckets.view(np.int64) << 32 | np.arange(len(buckets)))
    buckets = sorted_keys >> 32
    order = sorted_keys & (2**32 - 1)
    starts = np.flatnonzero(run_starts(buckets))
    compress = zstandard.ZstdCompressor(1).compress
    blocks = [[] for _ in starts]
    for column in columns:
        # Split into byte planes so the unused high bytes of small integers compress well.
        planes = column[order].astype("<i8").view(np.uint8).reshape(-1, 8).T
        for block, (start, stop) in zip(blocks, pairwise([*starts, len(order)])):
            block.append(compress(np.ascontiguousarray(planes[:, start:stop])))
    return [buckets[starts], blocks]


def _unpack(parts: Iterable[bytes]) -> np.ndarray:
    decompress = zstandard.ZstdDecompressor().decompress
    planes = [
        np.frombuffer(decompress(part), np.uint8).reshape(8, -1) for part in parts
    ]
    return np.stack(np.concatenate(planes, axis=1), axis=1).view("<i8").ravel()
