"""An append-only Parquet table with exactly-once micro-batch writes."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from motionlake.common.files import Location, publishing
from motionlake.common.frames import empty_dataframe

log = logging.getLogger(__name__)


class BatchLog:
    """A plain Parquet table at ``path``, partitioned by ``batch_id``. Partitions are immutable."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def __str__(self) -> str:
        return self.path

    def exists(self) -> bool:
        """Return whether any data is committed, ignoring hidden staging paths as Spark does."""
        return any(
            name[0] not in "._" for name in Location(self.spark, self.path).names()
        )

    def batch_ids(self) -> list[int]:
        """Return the sorted IDs of the stored micro-batches, without listing their files."""
        return sorted(
            map(int, Location(self.spark, self.path).partition_values("batch_id"))
        )

    def append(
        self, df: DataFrame, batch_id: int, partition_by: str | None = None
    ) -> None:
        """Append a micro-batch, creating the table if needed. Retries are idempotent."""
        write_once(df, self.path, f"batch_id={batch_id}", partition_by)

    def read(self, schema: str | None = None) -> DataFrame:
        """Read all rows with their ``batch_id``. Given a ``schema``, a missing table is empty."""
        if schema and not self.exists():
            return empty_dataframe(self.spark, schema).withColumn(
                "batch_id", lit(0).cast("long")
            )
        df = self.spark.read.load(self.path, "parquet", schema)
        return df.withColumn("batch_id", col("batch_id").cast("long"))

    def read_batches(self, batch_ids: Sequence[int], schema: str) -> DataFrame:
        """Read the given micro-batches without listing files in other partitions."""
        partition_paths = [f"{self.path}/batch_id={batch_id}" for batch_id in batch_ids]
        return (
            self.spark.read.schema(schema)
            .option("basePath", self.path)
            .parquet(*partition_paths)
        )


def write_once(
    df: DataFrame, path: str, dir_name: str, partition_by: str | None = None
) -> bool:
    """Commit a micro-batch to ``dir_name`` unless it exists, and return whether it was written."""
    if Location(df.sparkSession, f"{path}/{dir_name}").exists():
        log.info("%s already holds %s", path, dir_name)
        # Force evaluation: a stateful stream only commits its state when the batch is computed.
        df.write.format("noop").mode("append").save()
        return False
    with publishing(df.sparkSession, path, dir_name) as staging_dir:
        df.write.parquet(staging_dir.uri, partitionBy=partition_by)
    return True
