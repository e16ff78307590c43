"""Tests for table storage, topics, the database and scratch space."""

import uuid
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error

from motionlake.common import files, workspace
from motionlake.jobs.application_metrics import rebuild_in_database
from motionlake.operators.metrics import newest_revisions
from motionlake.sources import compacted_log
from motionlake.sources.batch_log import BatchLog
from motionlake.sources.compacted_log import CompactedLog
from motionlake.sources.database import (
    URL_CONFIG_KEY,
    DatabaseTable,
    MetricsDatabase,
    in_memory_url,
    new_metrics_table,
)
from motionlake.sources.tables import read_table
from motionlake.sources.versioned_table import IdempotencyKey, VersionedTable
from motionlake.streaming.metrics import start_sensor_metrics
from motionlake.streaming.runner import LostCheckpointError
from tests.builders import (
    at,
    make_dataframe,
    assign_sequential_ids,
    make_record,
    revision,
    make_payload_reading,
)
from tests.compare import assert_same_rows
from tests.streams import StreamHarness

MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        values, "day date, key string, value int"
    )


@pytest.fixture
def table(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path / "table"), "day")


@pytest.fixture
def database(spark):
    return MetricsDatabase(spark, in_memory_url(spark), f"metrics_{uuid.uuid4().hex}")


def inject_failure(df):
    return df.withColumn(
        "value", raise_error(lit("an executor's disk failed")).cast("int")
    )


def test_batch_log_append_is_idempotent(spark, tmp_path, rows):
    log = BatchLog(spark, str(tmp_path / "log"))
    assert not log.exists()
    for batch_id in (0, 1, 1):
        log.append(rows((MONDAY, "a", batch_id)), batch_id)
    assert sorted(log.read().select("batch_id", "value").collect()) == [(0, 0), (1, 1)]


def test_failed_batch_leaves_no_files(spark, tmp_path, rows):
    log = BatchLog(spark, str(tmp_path))
    with pytest.raises(PySparkException):
        log.append(inject_failure(rows((MONDAY, "a", 1))), 0)
    assert list(tmp_path.iterdir()) == []
    log.append(rows((MONDAY, "a", 1)), 0)
    assert log.read().count() == 1


def test_merge_rewrites_only_affected_partitions(table, rows):
    table.replace(rows((MONDAY, "a", 1), (TUESDAY, None, 2), (TUESDAY, "b", 3)))
    monday_files = table.read([MONDAY]).inputFiles()
    updates_df = rows((TUESDAY, None, 4), (TUESDAY, "c", 5))
    table.merge(
        updates_df,
        lambda target, source: target.filter("key IS NOT NULL").union(source),
    )
    assert sorted(row.value for row in table.read().collect()) == [1, 3, 4, 5]
    assert table.read([MONDAY]).inputFiles() == monday_files


def test_log_compaction_limits_size_and_preserves_results(
    spark, tmp_path, rows, monkeypatch
):
    def deduplicate(df):
        return newest_revisions(df, ["key"])

    def append(log, *batch_ids):
        for n in batch_ids:
            log.append(
                rows((MONDAY, [None, "a"][n % 2], n)).coalesce(1), n, deduplicate
            )

    monkeypatch.setattr(compacted_log, "FAN_IN", 2)
    append(CompactedLog(spark, str(tmp_path)), 0)
    restarted = CompactedLog(spark, str(tmp_path))
    append(restarted, 0, 1, 1, 2)
    snapshot_df = deduplicate(restarted.read())
    append(restarted, 3, 3, 4)
    assert {row.key: row.value for row in snapshot_df.collect()} == {None: 2, "a": 1}

    monkeypatch.setattr(files, "KEEP_SECONDS", 0)
    append(restarted, 5, 6)
    assert {row.key: row.value for row in deduplicate(restarted.read()).collect()} == {
        None: 6,
        "a": 5,
    }
    batch_ranges = sorted(
        path.name.removeprefix("batches=") for path in tmp_path.iterdir()
    )
    assert (
        batch_ranges == ["0-0", "0-3", "4-5", "6-6"] and restarted.read().count() == 5
    )


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(table, rows):
    table.replace(rows((MONDAY, "a", 1)))
    with pytest.raises(PySparkException):
        table.merge(
            rows((MONDAY, "b", 2)),
            lambda target, source: inject_failure(target.union(source)),
        )
    assert table.read().collect() == [(MONDAY, "a", 1)]
    table.merge(rows((MONDAY, "b", 2)), lambda target, source: target.union(source))
    assert table.read().count() == 2


def test_merge_is_applied_once_per_idempotency_key(table, rows):
    for key in (
        IdempotencyKey("a"),
        IdempotencyKey("b"),
        IdempotencyKey("a"),
        IdempotencyKey("a", 1),
    ):
        table.merge(
            rows((MONDAY, "k", 1)), lambda target, source: target.union(source), key
        )
    assert table.read().count() == 3


def test_reads_have_snapshot_isolation(table, rows):
    table.replace(rows((MONDAY, "a", 1)))
    snapshot_df = table.read()
    for _ in range(25):
        table.replace(rows((TUESDAY, "b", 2)).coalesce(1))
    assert snapshot_df.collect() == [(MONDAY, "a", 1)]
    assert table.read().collect() == [(TUESDAY, "b", 2)]


def test_writer_removes_only_its_own_obsolete_versions(spark, table, rows, monkeypatch):
    monkeypatch.setattr(files, "KEEP_SECONDS", 0)
    table.replace(rows((MONDAY, "of an earlier run", 0)))
    second_writer = VersionedTable(spark, table.path, "day")
    second_writer.replace(rows((MONDAY, "still needed", 0)))
    for value in range(4):
        second_writer.replace(rows((TUESDAY, "changing", value)), [TUESDAY])
    assert sorted(path.name[-1] for path in Path(table.path).iterdir()) == [
        "1",
        "2",
        "6",
    ]
    assert sorted(table.read().collect()) == [
        (MONDAY, "still needed", 0),
        (TUESDAY, "changing", 3),
    ]


def test_superseded_folders_lists_folders_without_current_rows(table, rows):
    table.replace(rows((MONDAY, "a", 1), (TUESDAY, "b", 2)))
    assert table.superseded_folders() == []
    for value in (3, 4):
        table.replace(rows((TUESDAY, "b", value)), [TUESDAY])
    superseded = table.superseded_folders()
    assert [uri.partition("/version=")[2] for uri in superseded] == [
        f"1/day={TUESDAY}",
        "2",
    ]


def test_reading_missing_table_raises_file_not_found(table):
    with pytest.raises(FileNotFoundError):
        table.read()


def test_partial_database_load_resumes_without_duplicates(spark, database):
    names = ["gravity", "gravity ", "GRAVITY", "température 🚲", "n" * 40_000, "", None]
    revisions = [revision(7, 0, name, avg_x_value=0.1 + 0.2) for name in names]
    database.load(make_dataframe(spark, "sensor_metrics", revisions[::2]))
    database.load(make_dataframe(spark, "sensor_metrics", revisions + revisions))
    stored_df = spark.read.jdbc(database.url, database.table)
    assert_same_rows(stored_df, make_dataframe(spark, "sensor_metrics", revisions))
    assert database.read().filter(col("sensor_name") == "gravity").count() == 1


def test_database_supports_full_int64_batch_id_range(spark, database):
    revisions_df = make_dataframe(
        spark, "sensor_metrics", [revision(n, 0) for n in (-(2**63), 0, 2**63 - 1)]
    )
    for _ in range(2):
        database.load(revisions_df)
    assert database.count() == 3
    assert_same_rows(database.read(), revisions_df)


def test_metrics_job_writes_to_database_exactly_once(spark, tmp_path, database):
    harness = StreamHarness(spark, tmp_path, "topic_records")
    records = assign_sequential_ids(
        [
            make_record(1, make_payload_reading(1, x=1)),
            make_record(2, make_payload_reading(2, x=3)),
        ],
        "record_offset",
    )
    harness.run_in_instalments(
        lambda stream: start_sensor_metrics(stream, database, harness.checkpoint),
        [records[:1], records[1:], records[1:]],
    )
    stored_df = spark.read.jdbc(database.url, database.table).select(
        "batch_id", "avg_x_value"
    )
    assert sorted(stored_df.collect()) == [(0, 1.0), (1, 2.0), (2, 7 / 3)]
    with pytest.raises(LostCheckpointError):
        start_sensor_metrics(harness.stream(), database, f"{harness.checkpoint}-new")


def test_rebuild_detects_duplicate_inserts(spark, odd_dir):
    class DuplicatingTable(DatabaseTable):
        def insert(self, df):
            super().insert(df.unionByName(df.limit(1)))

    table = DuplicatingTable(spark, in_memory_url(spark), "health")
    with pytest.raises(RuntimeError, match="run the job again"):
        rebuild_in_database(read_table(spark, odd_dir, "request_log"), table)


def test_new_metrics_table_uses_database_url_from_session_config(spark):
    session = spark.newSession()
    url = in_memory_url(spark)
    session.conf.set(URL_CONFIG_KEY, url)
    first = new_metrics_table(session)
    second = new_metrics_table(session)
    first.load(make_dataframe(session, "sensor_metrics", [revision(1, 0)]))
    assert spark.read.jdbc(url, first.table).count() == 1
    assert not second.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_new_metrics_table_requires_database_url_on_cluster(master):
    session = Mock()
    session.conf.get.return_value, session.sparkContext.master = None, master
    with pytest.raises(ValueError, match=URL_CONFIG_KEY):
        new_metrics_table(session)


def test_database_address_is_parsed_into_jdbc_options(spark):
    address = "jdbc:x://host/db?ssl=true#live?driver=org.example.Driver&batchsize=5&connections=2"
    table = MetricsDatabase.at(spark, address, "unused")
    assert (table.url, table.table, table.connections) == (
        "jdbc:x://host/db?ssl=true",
        "live",
        2,
    )
    assert table.options == {"driver": "org.example.Driver", "batchsize": "5"}


def test_database_str_and_repr_omit_credentials(spark):
    # Dummy password used only in this test.
    credentials = {"password": "made-up"}
    database = MetricsDatabase(
        spark, "jdbc:x://h?password=made-up", options=credentials
    )
    assert "made-up" not in f"{database} {database!r}"


def test_scratch_tables_are_written_to_shared_folder(spark):
    shared_dir = spark.conf.get(workspace.SHARED_FOLDER_SETTING)
    assert all(
        shared_dir in path
        for path in workspace.materialize(spark.range(3), "ids").inputFiles()
    )


def test_cleanup_deletes_scratch_tables_and_keeps_result(spark):
    with workspace.freeing_scratch():
        scratch_df = workspace.materialize(spark.range(3), "ids")
        result_df = workspace.materialize(scratch_df, "result", lasting=True)
    assert not any(
        files.Location(spark, path).exists() for path in scratch_df.inputFiles()
    )
    assert result_df.count() == 3


def test_scratch_path_requires_shared_folder_on_cluster():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match=workspace.SHARED_FOLDER_SETTING):
        workspace.new_scratch_path(session, "anything")
