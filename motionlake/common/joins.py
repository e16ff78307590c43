"""Join helpers that handle null keys and data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
)

from motionlake.common.workspace import materialize
from motionlake.functions.columns import sum_columns, all_of

# Broadcast only within both limits. Only string and binary columns can make these rows large.
MAX_BROADCAST_ROWS = 250_000
MAX_BROADCAST_TEXT_BYTES = 32 * 2**20
# Maximum number of tasks that one key's rows are spread across in a salted join.
MAX_SALTS = 4_096
# Maximum row count for a group to be collected into a single array.
MAX_SMALL_GROUP = 100_000


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality."""
    aliases = {key: f"right_{key}" for key in keys}
    condition = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a lookup table if its measured size is within the limits."""
    _, is_small = _measure_size(df)
    return broadcast(df) if is_small else df


class KeyedAggregate:
    """A materialized aggregate of known size, with one row per key, for joining to detail rows."""

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        self.rows = materialize(df, "summary")
        self.size, self.is_small = _measure_size(self.rows)

    def join_to(self, df: DataFrame, salt_by: Column, how: str = "inner") -> DataFrame:
        """Join ``df`` to the aggregate without shuffling a hot key into a single task.

        A small aggregate is broadcast. A large one is joined on the keys plus a salt derived from
        ``salt_by``, which splits each key's rows, for example by time. Aggregate rows are
        replicated only for salts present in ``df``, so a rare key needs just one copy while a hot
        key is spread across many tasks.
        """
        if self.is_small:
            return join_null_safe(df, broadcast(self.rows), self.keys, how)
        salted = df.withColumn("salt", pmod(xxhash64(salt_by), lit(MAX_SALTS)))
        replicated = join_null_safe(
            salted.select(*self.keys, "salt").distinct(), self.rows, self.keys
        )
        return join_null_safe(salted, replicated, [*self.keys, "salt"], how).drop(
            "salt"
        )


def split_by_size(
    df: DataFrame, keys: Sequence[str], salt_by: Column, size: Column | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into small-group rows and large-group rows (``None`` if no group is large).

    ``size`` is the aggregate expression for a group's size and defaults to its row count.
    """
    sizes = df.groupBy(*keys).agg((count("*") if size is None else size).alias("size"))
    hot_keys = KeyedAggregate(
        sizes.filter(col("size") > MAX_SMALL_GROUP).drop("size"), keys
    )
    if not hot_keys.size:
        return df, None
    return hot_keys.join_to(df, salt_by, "anti"), hot_keys.join_to(df, salt_by, "semi")


def _measure_size(df: DataFrame) -> tuple[int, bool]:
    """Return the row count and whether the DataFrame is small enough to broadcast."""
    text_columns = [name for name, dtype in df.dtypes if dtype in ("string", "binary")]
    byte_counts = [coalesce(F.sum(octet_length(name)), lit(0)) for name in text_columns]
    n_rows, n_bytes = df.agg(count("*"), sum_columns([lit(0), *byte_counts])).first()
    return n_rows, n_rows <= MAX_BROADCAST_ROWS and n_bytes <= MAX_BROADCAST_TEXT_BYTES
