"""A streaming changelog that is appended per micro-batch and compacted periodically."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from motionlake.common.files import Location, RetiredFolders, publishing
from motionlake.sources.batch_log import write_once

FAN_IN = 16


class CompactedLog:
    """A plain Parquet table with ``batches=<first>-<last>`` partitions and a ``batch_id`` column.

    Each micro-batch writes only its own rows. Every ``FAN_IN`` partitions spanning the same number
    of batches are compacted into one, so both the rewrites per row and the partitions per read
    grow logarithmically.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._own: set[range] = set()
        self._retired = RetiredFolders(spark)

    def __str__(self) -> str:
        return self.path

    def exists(self) -> bool:
        return bool(self._current())

    def append(
        self, df: DataFrame, batch_id: int, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Append the next micro-batch of a stream. Retries are idempotent.

        ``combine`` reduces the rows of consecutive batches to a smaller, equivalent set of rows.
        """
        batch_range = range(batch_id, batch_id + 1)
        batch_df = df.withColumn("batch_id", lit(batch_id).cast("long"))
        if write_once(batch_df, self.path, _partition_name(batch_range)):
            self._own.add(batch_range)
        compaction_span = FAN_IN
        while batch_range.stop % compaction_span == 0:
            self._merge(
                range(batch_range.stop - compaction_span, batch_range.stop), combine
            )
            compaction_span *= FAN_IN
        self._retired.remove_old()

    def read(self) -> DataFrame:
        """Read a snapshot of the changes for the caller to combine, unaffected by later batches."""
        if not (active_ranges := self._current()):
            raise FileNotFoundError(f"no table has been published at {self.path}")
        return self.spark.read.parquet(*map(self._folder, active_ranges))

    def _merge(
        self, batch_range: range, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        partitions = [
            partition for partition in self._current() if partition.start in batch_range
        ]
        if len(partitions) < 2:
            return
        df = self.spark.read.parquet(*map(self._folder, partitions))
        compacted_df = combine(df).withColumn(
            "batch_id", lit(batch_range[-1]).cast("long")
        )
        with publishing(
            self.spark, self.path, _partition_name(batch_range)
        ) as staging_dir:
            compacted_df.select(*df.columns).write.parquet(staging_dir.uri)
        for partition in self._own.intersection(partitions):
            self._retired.add(self._folder(partition))
        self._own = self._own.difference(partitions) | {batch_range}

    def _current(self) -> list[range]:
        """Return the batch ranges of the partitions not superseded by a wider, compacted one."""
        partition_values = Location(self.spark, self.path).partition_values("batches")
        end_by_start = dict(
            sorted(tuple(map(int, value.split("-"))) for value in partition_values)
        )
        active_ranges = []
        for start, end in end_by_start.items():
            if not active_ranges or start >= active_ranges[-1].stop:
                active_ranges.append(range(start, end + 1))
        return active_ranges

    def _folder(self, batch_range: range) -> str:
        return f"{self.path}/{_partition_name(batch_range)}"


def _partition_name(batch_range: range) -> str:
    return f"batches={batch_range[0]}-{batch_range[-1]}"
