"""A versioned Parquet table with atomic commits.

Overwriting Parquet in place loses data if a job fails between the delete and the write. Instead,
each commit writes only the affected partitions to a new ``version=N`` directory, along with
metadata mapping every partition to its current version, and publishes both with a single rename.
"""

import json
import logging
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from motionlake.common.files import Location, RetiredFolders, publishing
from motionlake.common.frames import cached, rebalance_by, empty_dataframe

log = logging.getLogger(__name__)

_VERSION_FILE = "_version.json"


@dataclass(frozen=True)
class IdempotencyKey:
    """Identifies a change so it is applied only once. ``number`` must increase for each source."""

    source: str
    number: int = 0


@dataclass(frozen=True)
class _VersionMetadata:
    number: int = 0
    schema: dict | None = None
    holders: dict[str, int] = field(default_factory=dict)
    applied: dict[str, int] = field(default_factory=dict)


class VersionedTable:
    """A single-writer table, optionally partitioned by a non-null date column."""

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._own_versions: set[int] = set()
        self._retired = RetiredFolders(spark)

    def __str__(self) -> str:
        return self.path

    def exists(self) -> bool:
        return self.version() > 0

    def version(self) -> int:
        """Return the current version number, which equals the number of commits."""
        return self._newest().number

    def applied(self) -> dict[str, int]:
        """Return the last committed sequence number for each source."""
        return self._newest().applied

    def holds(self, increment: IdempotencyKey) -> bool:
        """Return whether the change with this idempotency key has already been applied."""
        return self.applied().get(increment.source, -1) >= increment.number

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the current snapshot, optionally restricted to ``partitions``.

        The snapshot stays readable for a day after it is superseded, however many commits follow.
        """
        metadata = self._newest()
        if metadata.schema is None:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        schema = StructType.fromJson(metadata.schema)
        selected_dirs = (
            metadata.holders if partitions is None else self._folders(partitions)
        )
        paths = [
            f"{self.path}/version={version}/{partition_dir}"
            for partition_dir, version in metadata.holders.items()
            if partition_dir in selected_dirs
        ]
        if not paths:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*schema.names)

    def replace(
        self,
        df: DataFrame,
        partitions: Collection | None = None,
        increment: IdempotencyKey | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Atomically overwrite the whole table, or selected partitions, with ``df``.

        If ``partitions`` is given, only those partitions and any present in ``df`` are overwritten.
        ``check`` validates the staged data before the commit and can abort it by raising.
        """
        previous = self._newest()
        new_version = previous.number + 1
        partition_versions = {}
        applied = dict(previous.applied)
        if partitions is not None:
            replaced_dirs = self._folders(partitions)
            partition_versions = {
                name: v
                for name, v in previous.holders.items()
                if name not in replaced_dirs
            }
        if increment:
            applied[increment.source] = increment.number

        with publishing(self.spark, self.path, f"version={new_version}") as staging_dir:
            output_df = rebalance_by(df, self.partition_by) if self.partition_by else df
            output_df.write.parquet(staging_dir.uri, partitionBy=self.partition_by)
            if check:
                check(self.spark.read.schema(df.schema).parquet(staging_dir.uri))
            written_dirs = (
                staging_dir.names(f"{self.partition_by}=")
                if self.partition_by
                else [""]
            )
            partition_versions |= dict.fromkeys(written_dirs, new_version)
            metadata = _VersionMetadata(
                new_version, df.schema.jsonValue(), partition_versions, applied
            )
            (staging_dir / _VERSION_FILE).write_text(json.dumps(asdict(metadata)))
        log.info(
            "published %s version %d, with %d partitions written",
            self,
            new_version,
            len(written_dirs),
        )
        self._retire(previous, metadata)

    def merge(
        self,
        changes: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        increment: IdempotencyKey | None = None,
    ) -> None:
        """Overwrite the partitions affected by ``changes`` with ``combine(existing, changes)``.

        A table that does not exist yet is treated as empty, with the schema of ``changes``.
        """
        if increment and self.holds(increment):
            log.info("%s already holds %s", self, increment)
            return
        if not self.exists():
            self.replace(combine(changes.limit(0), changes), increment=increment)
        elif not self.partition_by:
            self.replace(combine(self.read(), changes), increment=increment)
        else:
            with cached(changes):
                partitions = [
                    row[0]
                    for row in changes.select(self.partition_by).distinct().collect()
                ]
                self.replace(
                    combine(self.read(partitions), changes), partitions, increment
                )

    def remove_own_superseded(self) -> None:
        """Immediately delete superseded data written by this instance, even if it is being read."""
        self._retired.remove_old(0)

    def superseded_folders(self) -> list[str]:
        """List directories with no current data, which can be deleted once their readers finish."""
        current = self._newest()
        root = Location(self.spark, self.path)
        older_versions = [
            v for v in map(int, root.partition_values("version")) if v < current.number
        ]
        superseded = []
        for version in sorted(older_versions):
            version_dir = root / f"version={version}"
            in_use = {name for name, v in current.holders.items() if v == version}
            unused = [
                name
                for name in version_dir.names()
                if "=" in name and name not in in_use
            ]
            superseded += (
                [f"{version_dir}/{name}" for name in unused]
                if in_use
                else [version_dir.uri]
            )
        return superseded

    def _folders(self, partitions: Collection) -> set[str]:
        return {f"{self.partition_by}={value}" for value in partitions}

    def _newest(self) -> _VersionMetadata:
        root = Location(self.spark, self.path)
        versions = [int(value) for value in root.partition_values("version")]
        if not versions:
            return _VersionMetadata()
        return _VersionMetadata(
            **json.loads(
                (root / f"version={max(versions)}/{_VERSION_FILE}").read_text()
            )
        )

    def _retire(self, previous: _VersionMetadata, current: _VersionMetadata) -> None:
        """Mark this instance's superseded directories for cleanup and delete expired ones."""
        live_versions = {current.number, *current.holders.values()}
        for version in self._own_versions - live_versions:
            self._retired.add(f"{self.path}/version={version}")
        self._own_versions = self._own_versions & live_versions | {current.number}
        for name, partition_version in (
            previous.holders.items() - current.holders.items()
        ):
            if partition_version in self._own_versions:
                self._retired.add(f"{self.path}/version={partition_version}/{name}")
        self._retired.remove_old()
