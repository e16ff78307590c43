"""Merge consecutive spans into runs (gaps and islands), e.g. bursts, activity bouts or flatlines.

Runs are first computed within blocks. Only the first and last run of a block can continue into
another block, so only those are shuffled to a single task per key for the final merge.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    try_subtract,
    when,
)

from motionlake.functions.columns import ColumnOrName, all_of, as_column, floor_div
from motionlake.operators.blocks import preceding_frame, running_frame


def as_spans(df: DataFrame, position: ColumnOrName) -> DataFrame:
    """Convert each row to a span that starts and ends at ``position``."""
    return df.withColumns({"first": as_column(position), "last": as_column(position)})


def is_boundary_run() -> Column:
    """True for the first and last run of each block, before runs are merged across blocks."""
    return col("previous_last").isNull() | col("next_first").isNull()


@dataclass(frozen=True)
class RunSpec:
    """Rules for merging spans (rows with integer ``first`` and ``last`` bounds) into runs.

    Adjacent spans with the same key are merged if they match on the ``equal`` columns and are at
    most ``max_gap`` apart. Each run has the keys, ``first``, ``last``, the ``equal`` columns, the
    sums of ``totals``, and the bounds of the adjacent runs: ``previous_last`` and ``next_first``.
    Input spans must not cross a multiple of ``block_width``.
    """

    keys: Sequence[str]
    block_width: int
    max_gap: int | None = None
    equal: Sequence[str] = ()
    totals: Sequence[str] = ()

    def find(self, spans: DataFrame) -> DataFrame:
        """Return the maximal runs for each key."""
        return self.stitch(self.within_blocks(spans))

    def within_blocks(self, spans: DataFrame, keep_lone: bool = True) -> DataFrame:
        """Return runs split at block boundaries. These are valid spans and can be merged again.

        If ``keep_lone`` is false, spans known not to merge with any other are dropped, which saves
        most of the work when runs are rare.
        """
        null_bound = lit(None).cast("long")
        block = floor_div("first", self.block_width)
        initial_columns = {
            "block": block,
            "previous_last": null_bound,
            "next_first": null_bound,
        }
        return self._merge(spans.withColumns(initial_columns), keep_lone)

    def stitch(self, partial_runs: DataFrame) -> DataFrame:
        """Merge the partial runs from ``within_blocks`` across block boundaries."""
        block = when(~is_boundary_run(), floor_div("first", self.block_width))
        return self._merge(partial_runs.withColumn("block", block))

    def _merge(self, spans: DataFrame, keep_lone: bool = True) -> DataFrame:
        """Merge adjacent spans per key and ``block``, unless already known to be separate runs."""
        window = Window.partitionBy(*self.keys, "block").orderBy("first", "last")
        max_previous_end = F.max("last").over(preceding_frame(window))
        merge_conditions = [col("previous_last").isNull(), max_previous_end.isNotNull()]
        merge_conditions += [col(name) == lag(name).over(window) for name in self.equal]
        if self.max_gap is not None:
            merge_conditions.append(
                try_subtract("first", max_previous_end) <= self.max_gap
            )
        adjacency_columns = {
            "opens": when(all_of(merge_conditions), 0).otherwise(1),
            "previous_last": coalesce("previous_last", max_previous_end),
            "next_first": coalesce("next_first", lead("first").over(window)),
            "place": row_number().over(window),
        }
        run_columns = {
            "run": F.sum("opens").over(running_frame(window)),
            "is_lone": (col("opens") + lead("opens").over(window) == 2)
            & ~is_boundary_run(),
        }
        return (
            spans.withColumns(adjacency_columns)
            .withColumns(run_columns)
            .filter(lit(keep_lone) | ~col("is_lone"))
            .groupBy(*self.keys, "block", "run", *self.equal)
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                min_by("previous_last", "place").alias("previous_last"),
                max_by("next_first", "place").alias("next_first"),
                *[F.sum(name).alias(name) for name in self.totals],
            )
            .drop("block", "run")
        )
