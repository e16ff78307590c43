"""Order-dependent operations on keys too large for one task.

A window partitioned by session or device would sort a hot key in a single task. To avoid this skew,
rows are partitioned by key and *block*, a fixed range of the ordering column. Dependencies between
blocks are handled in one of two ways:

* if a block only needs rows within a known distance, it gets copies (``with_block_overlap``);
* otherwise each block is reduced to a summary row, and only the summaries are combined per key
  (``accumulate``, ``consecutive_pairs``, and ``motionlake.operators.runs``).
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    arrays_zip,
    asc_nulls_first,
    col,
    collect_set,
    explode,
    inline,
    lag,
    lit,
    pmod,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
)
from pyspark.sql.types import StructType

from motionlake.common.joins import split_by_size
from motionlake.common.workspace import materialize
from motionlake.functions.clock import SECOND
from motionlake.functions.columns import floor_div

# Even a session id accidentally shared by a whole fleet is split into 120 blocks per active hour.
TIME_BLOCK = 30 * SECOND
# An oversized block of values is split into 2 ** SPLIT_BITS sub-blocks at each step.
SPLIT_BITS = 8


def time_block(time_col: str = "sensor_time") -> Column:
    """Return the block index of a nanosecond timestamp, using the default block width."""
    return floor_div(time_col, TIME_BLOCK)


def block_window(keys: Sequence[str], *order: Column | str) -> WindowSpec:
    """Return an ordered window partitioned by key and block."""
    return Window.partitionBy(*keys, "block").orderBy(*order)


def running_frame(window: WindowSpec) -> WindowSpec:
    """Return the window frame from the first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return the window frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def with_block_overlap(
    rows: DataFrame,
    before: int = 0,
    after: int = 0,
    position: str = "sensor_time",
    width: int = TIME_BLOCK,
) -> DataFrame:
    """Assign rows to blocks that overlap their neighbours by the ``before`` and ``after`` margins.

    ``is_own`` is false for rows copied from a neighbouring block, which the caller drops after use.
    """
    if max(before, after) > width:
        raise ValueError("a margin cannot be wider than a block")
    offset = pmod(position, lit(width))
    shifts = sequence(
        -(offset < after).cast("int"), (offset >= width - before).cast("int")
    )
    shift = col("shift")
    return (
        rows.withColumn("shift", explode(shifts))
        .withColumns(
            {"block": floor_div(position, width) + shift, "is_own": shift == 0}
        )
        .drop("shift")
    )


def map_blocks(
    rows: DataFrame, transform: Callable[[pa.Table], pa.Table], schema: StructType | str
) -> DataFrame:
    """Call ``transform`` on the rows of each session and block, in time order.

    Most sessions are short, so ``applyInArrow`` would spend more time opening a stream per group
    than processing rows. Instead, many blocks share one Arrow batch and are split within the task.
    """
    keys = ("session_id", "block")

    def transform_blocks(
        table: pa.Table, bounds: Sequence[int]
    ) -> list[pa.RecordBatch]:
        results = [
            transform(table.slice(start, end - start))
            for start, end in pairwise(bounds)
        ]
        return (
            pa.concat_tables(results).combine_chunks().to_batches() if results else []
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_batches = []
        for batch in batches:
            table = pa.Table.from_batches([*pending_batches, batch])
            key_changed = pc.or_(
                *[pc.not_equal(table[key][1:], table[key][:-1]) for key in keys]
            )
            block_starts = [0, *(np.flatnonzero(key_changed.to_numpy()) + 1)]
            yield from transform_blocks(table, block_starts)
            pending_batches = table.slice(block_starts[-1]).to_batches()
        if pending_batches:
            table = pa.Table.from_batches(pending_batches)
            yield from transform_blocks(table, [0, len(table)])

    sorted_rows = rows.repartition(*keys).sortWithinPartitions(*keys, "sensor_time")
    return sorted_rows.mapInArrow(process_partition, schema)


def accumulate(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    combine: Callable[[str], Column],
    **terms: Column,
) -> DataFrame:
    """Compute running aggregates per key, block by block.

    For each term, add ``<name>_before``: its aggregate over the key's preceding rows, or null for
    the first row. ``combine`` must be an aggregate that can merge its own partial results, such as
    ``F.sum`` or ``F.max``, and ``block`` must be non-decreasing in ``order``.
    """
    output_cols = [f"{name}_before" for name in terms]
    with_blocks = rows.withColumns(
        {"block": block} | dict(zip(output_cols, terms.values()))
    )
    preceding_blocks = preceding_frame(Window.partitionBy(*keys).orderBy("block"))
    # A seed row sorts first in each block and carries the aggregate of all preceding blocks.
    seed_rows = (
        with_blocks.groupBy(*keys, "block")
        .agg(*[combine(name).alias(name) for name in output_cols])
        .withColumns(
            {name: combine(name).over(preceding_blocks) for name in output_cols}
        )
    )
    preceding_rows = preceding_frame(
        block_window(keys, asc_nulls_first("is_own"), *order)
    )
    return (
        with_blocks.withColumn("is_own", lit(True))
        .unionByName(seed_rows, allowMissingColumns=True)
        .withColumns({name: combine(name).over(preceding_rows) for name in output_cols})
        .filter("is_own")
        .select(*rows.columns, *output_cols)
    )


def assign_bounded_blocks(
    rows: DataFrame, keys: Sequence[str], value: str, bits: int
) -> DataFrame:
    """Add a ``block`` column, with few enough distinct values per key and block to collect them.

    A block is a range of ``2 ** bits`` integers, identified by its lower bound. Block sizes are
    estimated, and only oversized blocks are split, recursively, until none remain.
    """
    rows = rows.withColumn("block", shiftleft(shiftright(value, bits), bits))
    n_distinct = approx_count_distinct(value, rsd=0.2)
    small, oversized = split_by_size(rows, [*keys, "block"], col(value), n_distinct)
    if oversized is None:
        return small
    oversized = materialize(oversized, "overfull-blocks")
    return small.unionByName(
        assign_bounded_blocks(oversized, keys, value, max(bits - SPLIT_BITS, 0))
    )


def consecutive_pairs(
    rows: DataFrame, keys: Sequence[str], value: str, width: int
) -> DataFrame:
    """Return adjacent pairs (``earlier``, ``later``) of each key's sorted distinct integers."""
    pairs = inline(arrays_zip("earlier", "later"))
    return consecutive_arrays(rows, keys, value, width).select(*keys, "block", pairs)


def consecutive_arrays(
    rows: DataFrame, keys: Sequence[str], value: str, width: int
) -> DataFrame:
    """Return ``consecutive_pairs`` as two parallel arrays, one row per block or block boundary.

    A block's values are shuffled and stored as one sorted array, so the result is cheap to re-read.
    Blocks span approximately ``width``, and are narrower where the values are dense.
    """
    rows = assign_bounded_blocks(
        rows.select(*keys, value), keys, value, (width - 1).bit_length()
    )
    blocks = rows.groupBy(*keys, "block").agg(
        sort_array(collect_set(value)).alias("values"),
        F.min(value).alias("least"),
        F.max(value).alias("greatest"),
    )
    blocks = materialize(blocks, "sorted-blocks")
    n_pairs = size("values") - 1
    within_block_pairs = blocks.select(
        *keys,
        "block",
        F.slice("values", 1, n_pairs).alias("earlier"),
        F.slice("values", 2, n_pairs).alias("later"),
    )
    previous_max = lag("greatest").over(Window.partitionBy(*keys).orderBy("block"))
    cross_block_pairs = (
        blocks.withColumn("before", previous_max)
        .filter(col("before").isNotNull())
        .select(
            *keys,
            "block",
            array("before").alias("earlier"),
            array("least").alias("later"),
        )
    )
    return within_block_pairs.filter(size("earlier") > 0).unionByName(cross_block_pairs)
