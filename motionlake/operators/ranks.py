"""Exact medians and percentiles of groups of any size.

Spark's exact ``percentile`` keeps a whole group in memory. This module does so only for groups
whose row count is known to be small. For a large group, a histogram locates the narrow *bin* of
values containing each requested rank, and only those bins are sorted.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    get,
    log2,
    size,
    sort_array,
    when,
)

from motionlake.common.joins import KeyedAggregate, split_by_size
from motionlake.functions.columns import any_of, ceil_div, floor_div
from motionlake.operators.blocks import running_frame

# Maps the number of values in a group to a 1-based rank in ascending order.
Rank = Callable[[Column], Column]

INTEGERS_PER_BIN = 2**16
BINS_PER_OCTAVE = 128


def percentile(percent: int) -> Rank:
    """Return the rank function for a nearest-rank percentile, which never interpolates."""
    return lambda n: ceil_div(n * percent, 100)


def integer_bin() -> Column:
    """Return the histogram bin of an integer ``value``."""
    return floor_div("value", INTEGERS_PER_BIN)


def float_bin() -> Column:
    """Return the bin of a finite float32 ``value``. Each holds at most 100,000 distinct values."""
    value = col("value")
    # The smallest positive float is 2 ** -149, so the offset keeps positive values in positive bins.
    bin_index = floor((log2(F.abs(value)) + 150) * BINS_PER_OCTAVE)
    return when(value > 0, bin_index).when(value < 0, -bin_index).when(value == 0, 0)


def values_at_ranks(
    rows: DataFrame, keys: Sequence[str], ranks: Mapping[str, Rank], value_bin: Column
) -> DataFrame:
    """Return ``n_values`` and the value at each rank for every key with a non-null ``value``.

    ``rows`` is scanned several times, so it should be cheap to recompute.
    """
    values = rows.filter(col("value").isNotNull())
    small, large = split_by_size(values, keys, value_bin)
    sorted_groups = small.groupBy(*keys).agg(
        sort_array(collect_list("value")).alias("sorted")
    )
    small_results = sorted_groups.select(
        *keys, size("sorted").cast("long").alias("n_values"), *elements_at_ranks(ranks)
    )
    if large is None:
        return small_results
    return small_results.unionByName(ranks_by_histogram(large, keys, ranks, value_bin))


def elements_at_ranks(
    ranks: Mapping[str, Rank], array_column: str = "sorted"
) -> list[Column]:
    """Return the elements of a sorted array at the given ranks."""
    n = size(array_column).cast("long")
    return [
        get(array_column, rank(n).cast("int") - 1).alias(name)
        for name, rank in ranks.items()
    ]


def ranks_by_histogram(
    rows: DataFrame, keys: Sequence[str], ranks: Mapping[str, Rank], value_bin: Column
) -> DataFrame:
    """Like ``values_at_ranks``, but in two passes where no task sees more than a bin of a group."""
    n = col("count")
    n_before = col("n_before")
    n_total = col("n_total")
    by_group = Window.partitionBy(*keys)
    by_bin = Window.partitionBy(*keys, "bin")
    values = rows.filter(col("value").isNotNull()).select(
        *keys, "value", value_bin.alias("bin")
    )
    target_bins = (
        values.groupBy(*keys, "bin")
        .count()
        .withColumn(
            "n_before", F.sum(n).over(running_frame(by_group.orderBy("bin"))) - n
        )
        .withColumn("n_total", F.sum(n).over(by_group))
        .filter(
            any_of(
                rank(n_total).between(n_before + 1, n_before + n)
                for rank in ranks.values()
            )
        )
        .drop("count")
    )
    rank_values = [
        F.max(when(n_before < rank(n_total), col("value"))).alias(name)
        for name, rank in ranks.items()
    ]
    bin_lookup = KeyedAggregate(target_bins, [*keys, "bin"])
    # A broadcast semi-join drops other bins before any shuffle. Otherwise, aggregate duplicates first.
    if bin_lookup.is_small:
        values = bin_lookup.join_to(values, col("bin"), "semi")
    return (
        bin_lookup.join_to(values.groupBy(*keys, "bin", "value").count(), col("bin"))
        .withColumn(
            "n_before",
            n_before + F.sum(n).over(running_frame(by_bin.orderBy("value"))) - n,
        )
        .groupBy(*keys)
        .agg(F.max(n_total).alias("n_values"), *rank_values)
    )
