"""Tests that retrying tasks after a partial failure, such as executor loss, writes no duplicates.

A local session retries tasks only if configured to do so at startup, so the jobs run in a
separate process and return the rows they wrote.
"""

from concurrent.futures import ProcessPoolExecutor
from multiprocessing import get_context
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from motionlake.jobs import exports, metrics_table, rollup
from motionlake.operators.metrics import newest_revisions
from motionlake.plans.catalogue import all_queries
from motionlake.sources.batch_log import BatchLog
from motionlake.sources.database import DatabaseTable, in_memory_url
from motionlake.sources.tables import read_table
from motionlake.streaming import ingest, messages, metrics
from motionlake.streaming.runner import await_queries
from tests.builders import read_rows
from tests.compare import assert_same_rows


def fail_first_attempt(df: DataFrame, marker_dir: Path) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after it emits all its rows."""

    def yield_then_fail(batches):
        yield from batches
        task_context = TaskContext.get()
        if task_context.attemptNumber() == 0:
            (marker_dir / str(task_context.taskAttemptId())).touch()
            raise OSError("the executor is gone")

    return df.mapInArrow(yield_then_fail, df.schema)


def archive(records_df, folder):
    await_queries(
        ingest.start_archive(records_df, f"{folder}/table", f"{folder}/checkpoint")
    )
    stored_df = records_df.sparkSession.read.parquet(f"{folder}/table")
    return stored_df.drop("reading_id", ingest.EVENT_DATE)


def run_metrics_job(records_df, folder):
    changelog = BatchLog(records_df.sparkSession, f"{folder}/table")
    await_queries(
        metrics.start_sensor_metrics(records_df, changelog, f"{folder}/checkpoint")
    )
    return newest_revisions(changelog.read()).drop("batch_id")


def run_deduplication_job(records_df, folder):
    await_queries(
        messages.start_deduplication(
            records_df, f"{folder}/table", f"{folder}/checkpoint"
        )
    )
    return messages.read_deduplicated_messages(
        records_df.sparkSession, f"{folder}/table"
    )


def backfill(readings_df, folder):
    return metrics_table.backfill(readings_df, folder).read()


def run_rollup_job(readings_df, folder):
    return rollup.period_means(rollup.load_by_arrival_date(readings_df, folder).read())


def insert(requests, _):
    spark = requests.sparkSession
    table = DatabaseTable(spark, in_memory_url(spark), "requests", {"batchsize": "10"})
    table.recreate(requests.schema)
    table.insert(requests)
    return spark.read.jdbc(table.url, table.table)


def land(files, folder):
    exports.land_files(files, folder)
    return files.sparkSession.read.text(folder, wholetext=True)


def run_with_dying_tasks(
    job, read, table: str, data_dir: str, folder: Path
) -> pa.Table:
    spark = (
        SparkSession.builder.master("local[4, 2]")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "10")
        .config("spark.checkpoint.dir", str(folder.parent / "shared-by-retries"))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("OFF")
    input_df = fail_first_attempt(read(spark, data_dir, table), folder / "deaths")
    return job(input_df, str(folder / "job")).toArrow()


@pytest.fixture(scope="module")
def process():
    with ProcessPoolExecutor(max_workers=1, mp_context=get_context("spawn")) as pool:
        yield pool


@pytest.fixture
def stored_by(process, odd_dir, tmp_path):
    def run(job, read, table):
        (tmp_path / "deaths").mkdir()
        rows = process.submit(
            run_with_dying_tasks, job, read, table, odd_dir, tmp_path
        ).result()
        assert any((tmp_path / "deaths").iterdir())
        return rows

    return run


def test_failed_insert_is_rolled_back(stored_by, odd_dir):
    stored_rows = stored_by(insert, read_table, "request_log")
    assert_same_rows(stored_rows, read_rows(odd_dir, "request_log"))


def test_each_file_is_landed_exactly_once(stored_by, odd_dir):
    expected_texts = [
        row["file_text"]
        for row in read_rows(odd_dir, "upload_files")
        if row["file_text"]
    ]
    landed_texts = stored_by(land, read_table, "upload_files")["value"].to_pylist()
    assert sorted(landed_texts) == sorted(expected_texts)
