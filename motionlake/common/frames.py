"""General DataFrame helpers."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, stack, struct
from pyspark.sql.types import StructType

from motionlake.functions.columns import ColumnOrName, as_column


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimiser knows is empty, so it launches no tasks."""
    return spark.createDataFrame([], schema).limit(0)


def compute_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns while preventing predicate pushdown from re-evaluating them.

    Spark pushes a filter below a projection by inlining the projected expressions, but never below
    a generator whose output the filter references.
    """
    fields = struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select("*", inline(array(fields)))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame across actions and unpersist it on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def rebalance_by(rows: DataFrame, column: str) -> DataFrame:
    """Rebalance by ``column`` so that a partitioned write produces fewer, larger files.

    Splitting skewed partitions requires adaptive query execution (AQE). When AQE is disabled, as in
    stateful streaming queries, the DataFrame is returned unchanged.
    """
    aqe_enabled = rows.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
    return rows.hint("rebalance", column) if aqe_enabled else rows


def to_long_form(
    rows: DataFrame,
    keep: Sequence[ColumnOrName],
    label: str,
    columns: Mapping[str, ColumnOrName],
) -> DataFrame:
    """Unpivot ``columns`` into ``label`` and ``value``, retaining ``keep``. Drop null values."""
    stack_args = [
        arg
        for name, column in columns.items()
        for arg in (lit(name), as_column(column))
    ]
    stacked = stack(lit(len(columns)), *stack_args).alias(label, "value")
    return rows.select(*keep, stacked).filter(col("value").isNotNull())
