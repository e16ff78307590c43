"""An append-only set of hashes, stored as LSM-style runs of bucketed, sorted Parquet."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from motionlake.common.files import Location, OwnedFolder, publishing
from motionlake.common.frames import empty_dataframe
from motionlake.llm.corpus import switched_on

KEY = ["hash_high", "hash_low"]
_SCHEMA = "hash_high long, hash_low long, doc_id long, batch_id long"
# Without this, Spark ignores the sort order of bucket files and re-sorts all history on every batch.
_BUCKET_ORDERING_SETTING = "spark.sql.legacy.bucketedTableScan.outputOrdering"


class Run(NamedTuple):
    """Metadata for the hashes added by a range of batches, encoded in the run's folder name."""

    first_batch: int
    last_batch: int
    level: int
    n_buckets: int

    @property
    def name(self) -> str:
        return "-".join(["run", *map(str, self)])

    def replaces(self, other: "Run") -> bool:
        return (
            self.level > other.level
            and self.first_batch <= other.first_batch <= self.last_batch
        )


class SortedRuns:
    """Tracks the document and batch in which each 128-bit hash was first seen.

    All runs share the same bucketing and sort order, so the merge join only shuffles and sorts the
    new batch. Every ``fan_in`` runs at one level are compacted into one run at the next, which keeps
    read and write amplification logarithmic. Each run is committed with a single rename, so a failed
    job can resume from the folder. Only one writer at a time is supported.
    """

    def __init__(self, spark: SparkSession, path: str, n_buckets: int, fan_in: int = 3):
        if fan_in < 2:
            raise ValueError("fan_in must be at least 2")
        self._spark = spark
        self._folder = Location(spark, path)
        self._fan_in = fan_in
        self._n_buckets = next((run.n_buckets for run in self.runs()), n_buckets)
        self._written: dict[Run, OwnedFolder] = {}

    def runs(self) -> list[Run]:
        """Return the runs not superseded by compaction, oldest first."""
        all_runs = [
            Run(*map(int, name.split("-")[1:])) for name in self._folder.names("run-")
        ]
        return sorted(
            run
            for run in all_runs
            if not any(other.replaces(run) for other in all_runs)
        )

    def add(self, hashes: DataFrame, batch_id: int) -> None:
        """Store a batch's new hashes, each with its smallest ``doc_id``.

        Batch IDs must be non-negative and consecutive. Retrying an already stored batch is a no-op.
        """
        if runs := self.runs():
            if runs[0].first_batch <= batch_id <= runs[-1].last_batch:
                return
            if batch_id != runs[-1].last_batch + 1:
                raise ValueError(
                    f"batch {batch_id} does not follow batch {runs[-1].last_batch}"
                )
        self._compact()
        new_hashes = hashes.groupBy(*KEY).agg(F.min("doc_id").alias("doc_id"))
        new_hashes = new_hashes.repartition(self._n_buckets, *KEY)
        for run in self.runs():
            new_hashes = new_hashes.join(self._read(run).hint("merge"), KEY, "anti")
        new_hashes = new_hashes.withColumn("batch_id", lit(batch_id).cast("long"))
        with switched_on(self._spark, _BUCKET_ORDERING_SETTING):
            self._write(new_hashes, Run(batch_id, batch_id, 0, self._n_buckets))

    def entries(self, batch_id: int | None = None) -> DataFrame:
        """Return all stored rows, or those of one batch. Consume them before the next ``add``."""
        if batch_id is None:
            return self._union(self.runs())
        matching_runs = [
            run for run in self.runs() if run.first_batch <= batch_id <= run.last_batch
        ]
        return self._union(matching_runs).filter(col("batch_id") == batch_id)

    def _compact(self) -> None:
        while len(latest_runs := self.runs()[-self._fan_in :]) == self._fan_in:
            oldest, newest = latest_runs[0], latest_runs[-1]
            if oldest.level != newest.level:
                return
            merged = oldest._replace(
                last_batch=newest.last_batch, level=oldest.level + 1
            )
            self._write(
                self._union(latest_runs).repartition(self._n_buckets, *KEY), merged
            )
            for run in self._written.keys() & latest_runs:
                self._written.pop(run).remove()

    def _union(self, runs: list[Run]) -> DataFrame:
        return reduce(
            DataFrame.union,
            map(self._read, runs),
            empty_dataframe(self._spark, _SCHEMA),
        )

    def _write(self, df: DataFrame, run: Run) -> None:
        with publishing(
            self._spark, self._folder.uri, run.name
        ) as folder, self._table() as table:
            writer = df.write.bucketBy(run.n_buckets, *KEY).sortBy(*KEY)
            writer.saveAsTable(table, format="parquet", path=folder.uri)
        self._written[run] = OwnedFolder(self._spark, (self._folder / run.name).uri)

    def _read(self, run: Run) -> DataFrame:
        key_cols = ", ".join(KEY)
        with self._table() as table:
            self._spark.sql(
                f"CREATE TABLE {table} ({_SCHEMA}) USING parquet CLUSTERED BY ({key_cols}) "
                f"SORTED BY ({key_cols}) INTO {run.n_buckets} BUCKETS LOCATION {{path}}",
                path=(self._folder / run.name).uri,
            )
            return self._spark.table(table)

    @contextmanager
    def _table(self) -> Iterator[str]:
        """Yield a temporary external table name, since bucketing requires a catalog table."""
        name = f"sorted_run_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._spark.sql(f"DROP TABLE IF EXISTS {name}")
