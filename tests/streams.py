"""Helpers for feeding a streaming job in batches and simulating restarts and failures."""

from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from motionlake.sources.tables import stream_path
from motionlake.streaming.runner import await_queries
from tests.builders import make_arrow_table


class StreamHarness:
    """Manage one table's landing directory and a streaming job's output and checkpoint paths."""

    def __init__(self, spark: SparkSession, folder: Path, table: str):
        self.spark, self.table = spark, table
        self.landing = folder / "landing"
        self.landing.mkdir(parents=True)
        self.output = str(folder / "output")
        self.checkpoint = str(folder / "checkpoint")

    def land(self, rows: list[dict]) -> None:
        """Atomically write the rows to a new Parquet file in the landing directory."""
        temp_path = self.landing / "_writing"
        pq.write_table(make_arrow_table(self.table, rows), temp_path)
        temp_path.rename(self.landing / f"{len(list(self.landing.iterdir()))}.parquet")

    def stream(self) -> DataFrame:
        return stream_path(self.spark, str(self.landing), self.table)

    def run(self, start_job: Callable) -> list:
        """Start a job from its checkpoint, process all available input and return its queries."""
        started = start_job(self.stream())
        queries = started if isinstance(started, list) else [started]
        await_queries(*queries)
        return queries

    def forget_last_commit(self) -> None:
        """Delete the latest checkpoint commit to simulate a crash after writing a micro-batch."""
        for commits_dir in Path(self.checkpoint).rglob("commits"):
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            for name in (str(last_batch_id), f".{last_batch_id}.crc"):
                (commits_dir / name).unlink(missing_ok=True)

    def run_in_instalments(
        self, start_job: Callable, batches: list[list[dict]]
    ) -> None:
        """Restart the job for each batch and force a replay of the second batch."""
        for batch_index, rows in enumerate(batches):
            self.land(rows)
            self.run(start_job)
            if batch_index == 1:
                self.forget_last_commit()
                self.run(start_job)


def thirds(rows: list[dict]) -> list[list[dict]]:
    """Split the rows into three interleaved batches to simulate late-arriving data."""
    return [rows[offset::3] for offset in range(3)]
