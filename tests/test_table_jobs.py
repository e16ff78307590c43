"""Tests that batch table maintenance jobs are idempotent and touch only the affected data."""

import math
import os
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from motionlake.jobs import (
    application_metrics,
    curation,
    dashboard,
    erasure,
    exports,
    metrics_table,
    retention,
    rollup,
)
from motionlake.operators import metrics, series
from motionlake.plans.sql import load_expected_sql
from motionlake.plans.storage import queries as storage
from motionlake.schemas import MEANS, PLOTTED_SENSORS, TABLE_SCHEMAS, WINDOW_COLUMNS
from motionlake.sources.batch_log import BatchLog
from motionlake.sources.database import new_metrics_table
from motionlake.sources.tables import read_table
from tests.builders import (
    make_dataframe,
    assign_sequential_ids,
    read_rows,
    reading,
    revision,
    make_payload_reading,
    make_upload,
)
from tests.compare import assert_same_rows, run_sql
from tests.streams import StreamHarness, thirds

DAY = 86_400


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "table")


@pytest.fixture
def readings(spark):
    return lambda *rows: make_dataframe(
        spark, "sensor_readings", assign_sequential_ids(rows)
    )


@pytest.fixture
def changelog(spark):
    return lambda *rows: make_dataframe(spark, "sensor_metrics", list(rows))


def collect_x_means(table):
    return [row.avg_x_value for row in table.read().orderBy("startdate").collect()]


def corrupt_parquet_files(folder):
    """Zero out the Parquet files under a folder, preserving their sizes and timestamps."""
    for file in Path(folder).rglob("*.parquet"):
        original_stat = file.stat()
        file.write_bytes(bytes(original_stat.st_size))
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def test_backfill_overwrites_only_covered_dates(readings, path):
    def make_daily_readings(x, *day_offsets):
        return readings(*[reading(day * DAY, (x, 0, 0)) for day in day_offsets])

    assert collect_x_means(
        metrics_table.backfill(make_daily_readings(1, 0, 1, 2, 3), path)
    ) == [1, 1, 1, 1]
    assert collect_x_means(metrics_table.backfill(make_daily_readings(2, 3), path)) == [
        1,
        1,
        1,
        2,
    ]
    table = metrics_table.backfill(
        make_daily_readings(3, 0, 1, 3), path, date(2025, 3, 7), date(2025, 3, 8)
    )
    assert collect_x_means(table) == [1, 3, 2]


def test_compaction_is_idempotent(spark, odd_dir, path):
    columns = ("batch_id", *WINDOW_COLUMNS, *MEANS)
    first_run_df = metrics_table.compact(
        read_table(spark, odd_dir, "sensor_metrics"), path
    ).read()
    second_run_df = metrics_table.compact(first_run_df, path).read()
    assert_same_rows(second_run_df.select(*columns), first_run_df.select(*columns))


def test_compaction_with_duplicate_keys_is_not_committed(changelog, path, monkeypatch):
    table = metrics_table.compact(changelog(revision(1, 0, avg_x_value=1.0)), path)
    monkeypatch.setattr(metrics, "compact", lambda df: df)
    with pytest.raises(metrics_table.DuplicateKeyError):
        metrics_table.compact(changelog(revision(1, 0), revision(2, 0)), path)
    assert collect_x_means(table) == [1]


def test_merge_upserts_whole_rows_and_is_idempotent(changelog, readings, path):
    target_rows = [
        revision(1, 0, None, avg_x_value=9.0, avg_yaw=9.0),
        revision(1, 10, avg_x_value=9.0),
    ]
    metrics_table.create_merge_target(changelog(*target_rows), path)
    windows_df = metrics.compute_archive_means(
        readings(reading(1, (1, 0, 0), None), reading(DAY, (2, 0, 0)))
    )
    merged_df = metrics_table.merge_windows(windows_df, path).read()
    assert merged_df.orderBy("startdate").select(
        "action", "avg_x_value", "avg_yaw"
    ).collect() == [
        ("updated", 1, None),
        ("kept", 9, None),
        ("inserted", 2, None),
    ]
    rerun_df = metrics_table.merge_windows(windows_df, path).read()
    assert_same_rows(rerun_df.drop("action"), merged_df.drop("action"))


def test_rollup_deduplicates_readings_and_applies_late_data(spark, readings, path):
    def load_daily_means(*rows):
        means_df = rollup.period_means(
            rollup.load_by_arrival_date(readings(*rows), path).read()
        )
        return means_df.filter("grain = 'day' AND channel = 'x'").select(
            "n_values", "mean_value"
        )

    arrivals = ["2025-03-06T00:00:09"] * 2 + [None, "", "2025-03-07T10:00:00.5"]
    first, same_date, null_arrival, empty_arrival, late = assign_sequential_ids(
        reading(4000, (x, 0, 0), recording_timestamp=arrival)
        for x, arrival in enumerate(arrivals)
    )
    assert load_daily_means(first, null_arrival).collect() == [(2, 1)]
    assert load_daily_means(first, same_date, empty_arrival, late).collect() == [(5, 2)]
    assert load_daily_means(same_date, null_arrival, late).collect() == [(5, 2)]
    assert rollup.applied_increments(spark, path).count() == 5


def test_incremental_rollup_does_not_reread_loaded_files(
    spark, odd_dir, tmp_path, path
):
    harness = StreamHarness(spark, tmp_path / "odd [name]", "sensor_readings")
    source_path = str(harness.landing).replace("[", r"\[")
    for rows in thirds(read_rows(odd_dir, "sensor_readings")):
        harness.land(rows)
        table = rollup.load_new_files(spark, source_path, path)
        corrupt_parquet_files(harness.landing)
    assert rollup.load_new_files(spark, source_path, path).version() == 3
    expected = run_sql(load_expected_sql(storage.incremental_metrics_rollup), odd_dir)
    assert_same_rows(rollup.period_means(table.read()), expected)


def test_rollup_merges_pending_load_from_failed_run(readings, path, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(rollup, "_merge_pending_loads", Mock(side_effect=OSError))
        rollup.load_by_arrival_date(readings(reading(0)), path)
    table = rollup.load_by_arrival_date(readings(reading(1, reading_id=1)), path)
    assert {row.n_values for row in table.read().collect()} == {2}


@pytest.mark.parametrize(
    "loads",
    [["batch_id < 20", "true"], ["second(startdate) < 30", "second(startdate) >= 30"]],
    ids=["a growing changelog", "other windows"],
)
def test_late_windows_are_merged_into_downsampled_dates(spark, odd_dir, path, loads):
    for condition in loads:
        source_df = read_table(spark, odd_dir, "sensor_metrics").filter(condition)
        retention.expire(table := retention.add_windows(source_df, path))
    expected = run_sql(load_expected_sql(storage.expire_old_metrics), odd_dir)
    assert_same_rows(table.read().select(*retention.TIERED_COLUMNS), expected)


def test_partial_changelog_does_not_double_count_downsampled_window(
    changelog, path, caplog
):
    latest = revision(5, 3 * DAY, avg_x_value=5.0)
    retention.expire(
        retention.add_windows(changelog(revision(1, 0), revision(1, 10), latest), path)
    )
    stale = revision(4, 3 * DAY, avg_x_value=4.0)
    table = retention.add_windows(
        changelog(revision(2, 0), revision(2, 20), stale), path
    )
    stored_df = table.read().orderBy("startdate").select("n_windows", "avg_x_value")
    assert (
        stored_df.collect() == [(3, None), (1, 5)]
        and "load the whole changelog" in caplog.text
    )


def test_retention_is_idempotent(spark, odd_dir, path):
    source_df = read_table(spark, odd_dir, "sensor_metrics")
    table = retention.add_windows(source_df, path)
    retention.expire(table)
    first_run_df = table.read()
    retention.expire(table)
    assert table.read().inputFiles() == first_run_df.inputFiles()
    retention.expire(retention.add_windows(source_df, path))
    assert_same_rows(table.read(), first_run_df)


def test_retention_cutoff_advances_with_latest_date(changelog, path):
    old_rows = [
        revision(1, 10 * n, avg_x_value=x) for n, x in enumerate([1.0, 2.0, math.nan])
    ]
    table = retention.add_windows(changelog(*old_rows, revision(2, 2 * DAY)), path)
    retention.expire(table)
    assert table.read().count() == 4
    retention.expire(retention.add_windows(changelog(revision(3, 3 * DAY)), path))
    stored_df = table.read().orderBy("startdate")
    assert stored_df.select("tier", "n_windows", "avg_x_value").collect() == [
        ("hourly", 3, 1.5),
        ("recent", 1, None),
        ("recent", 1, None),
    ]


def test_application_metrics_rebuild_is_idempotent_and_matches_schema(
    spark, odd_dir, path
):
    requests_df = read_table(spark, odd_dir, "request_log")
    first = application_metrics.rebuild(requests_df, path, "service_health").toArrow()
    second = application_metrics.rebuild(requests_df, path, "service_health")
    assert second.schema == StructType.fromDDL(TABLE_SCHEMAS["application_metrics"])
    assert_same_rows(second, first)


def test_each_dashboard_refresh_polls_changelog(
    spark, changelog, tmp_path, path, monkeypatch
):
    log = BatchLog(spark, str(tmp_path / "log"))
    batches = enumerate([revision(0, 0, "orientation"), revision(1, 10, "gravity")])

    def append_next_batch(_):
        batch_id, row = next(batches)
        log.append(changelog(row).drop("batch_id"), batch_id)

    monkeypatch.setattr(
        dashboard, "time", Mock(sleep=append_next_batch, monotonic=lambda: 0)
    )
    feed = dashboard.DashboardFeed(spark, path)
    feed.follow(log, times=2)
    assert feed.table.version() == 2 and feed.table.read().count() == 7 + 3


@pytest.mark.parametrize("distinct_windows", [False, True])
def test_dashboard_refresh_reads_only_new_batches(
    spark, odd_dir, tmp_path, path, distinct_windows
):
    metrics_df = read_table(spark, odd_dir, "sensor_metrics").filter("batch_id < 45")
    metrics_df = metrics_df.withColumn("batch_id", expr("batch_id div 15"))
    metrics_df = spark.createDataFrame(
        metrics_df.dropDuplicates(["batch_id", *WINDOW_COLUMNS]).toArrow()
    )
    log = BatchLog(spark, str(tmp_path / "log"))
    for batch_id in range(3):
        log.append(
            metrics_df.filter(col("batch_id") == batch_id).drop("batch_id"), batch_id
        )
        feed = dashboard.DashboardFeed(spark, path, distinct_windows)
        feed.catch_up(log)
        cumulative_df = metrics_df.filter(col("batch_id") <= batch_id)
        assert_same_rows(
            feed.table.read(), series.feed(cumulative_df, distinct_windows)
        )
        corrupt_parquet_files(log.path)


@pytest.mark.parametrize("distinct_windows", [False, True])
def test_dashboard_query_is_pushed_down_to_database(
    spark, odd_dir, path, distinct_windows
):
    database = new_metrics_table(spark)
    database.load(read_table(spark, odd_dir, "sensor_metrics"))
    stored_df = spark.createDataFrame(database.read().toArrow())
    database.insert(stored_df)
    fetched_df = database.newest_rows(PLOTTED_SENSORS, 10, distinct_windows)
    assert len(fetched_df.collect()) == 50
    scan = fetched_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() == 50

    feed = dashboard.DashboardFeed(spark, path, distinct_windows)
    feed.catch_up(database)
    assert_same_rows(feed.table.read(), series.feed(stored_df, distinct_windows))


def test_curation_verdicts_at_boundary_values(spark, odd_dir, readings, path):
    two_days_later = "2025-03-08T00:00:00"
    cases = [
        (reading(0, (9, 0, 0)), "bad_value"),
        (reading(0, (2, -2, 0), " Accelerometer  ", yaw=99.0), "clean"),
        (reading(0, (1, 1, 1)), "duplicate"),
        (reading(0, sensor="gravity", recording_timestamp=two_days_later), "clean"),
        (reading(-1e-9, (9, 0, 0), recording_timestamp=two_days_later), "bad_time"),
        (reading(-DAY, recording_timestamp="2025-03-08 00:00:00"), "clean"),
        (reading(1, z_value=None), "bad_value"),
        (reading(2, sensor="gravity\t"), "unknown_sensor"),
        (reading(3, sensor=None, session_id=None), "unidentified"),
    ]
    rows = assign_sequential_ids(row for row, _ in cases)
    channels_df = read_table(spark, odd_dir, "sensor_channels")
    clean_df, quarantine_df = (
        table.read()
        for table in curation.curate(readings(*rows, *rows), channels_df, path)
    )
    all_rows = (
        quarantine_df.unionByName(clean_df, allowMissingColumns=True)
        .orderBy("reading_id")
        .collect()
    )
    assert [row.verdict or "clean" for row in all_rows] == [
        verdict for _, verdict in cases
    ]

    rerun_clean, rerun_quarantine = curation.curate(clean_df, channels_df, path)
    assert_same_rows(rerun_clean.read(), clean_df)
    assert (
        rerun_quarantine.read().isEmpty()
        and rerun_clean.read([date(2025, 3, 5)]).count() == 1
    )


def test_retrying_interrupted_erasure_purges_all_device_data(
    spark, readings, path, monkeypatch
):
    archive = erasure.Archive(spark, path)
    readings_df = readings(
        reading(0, (1, 0, 0), session_id="other", device_id="kept"),
        reading(1, (3, 0, 0), device_id="kept"),
        reading(2, (math.nan, 0, 0), device_id="gone"),
        reading(3, (50, 0, 0), device_id=None),
        reading(DAY, device_id="gone"),
        reading(0, device_id="gone", sensor_time=None),
        reading(2 * DAY, (7, 0, 0), session_id=None, device_id=None),
    )
    labels = assign_sequential_ids(
        [{"session_id": "s"}, {"session_id": "other"}], "label_id"
    )
    archive.fill(readings_df, make_dataframe(spark, "session_labels", labels))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(archive.readings, "replace", Mock(side_effect=OSError))
        archive.erase(["gone"])
    assert archive.erase(["gone"]) == archive.erase(["gone"]) == []

    means_df = archive.means.read().orderBy("startdate")
    assert means_df.select("n_readings", "n_erased", "avg_x_value").collect() == [
        (2, 2, 2),
        (1, 0, 7),
    ]
    assert dict(archive.erasures.read().drop("request").collect()) == {
        "readings": 4,
        "labels": 1,
    }
    for table_name, column, expected_ids in (
        ("readings", "reading_id", [0, 1, 6]),
        ("labels", "label_id", [1]),
    ):
        files = map(pq.ParquetFile, Path(path, table_name).rglob("*.parquet"))
        assert (
            sorted(x for file in files for x in file.read()[column].to_pylist())
            == expected_ids
        )

    stale_folders = erasure.Archive(spark, path).erase(["kept"])
    assert any(folder.endswith("readings/version=2") for folder in stale_folders)


def test_landed_files_match_source_text_exactly(spark, odd_dir, tmp_path):
    exports.land_files(
        read_table(spark, odd_dir, "upload_files"), str(tmp_path / "with space")
    )
    landed_texts = sorted(
        file.read_bytes().decode() for file in (tmp_path / "with space").iterdir()
    )
    assert landed_texts == sorted(
        row["file_text"] for row in read_rows(odd_dir, "upload_files")
    )


def test_reload_ingests_only_new_files(spark, tmp_path, path):
    folder = tmp_path / "exports"
    folder.mkdir()

    def load_and_collect(table_name, column):
        exports.load_folder(spark, str(folder), path)
        df = exports.read_loaded(spark, path, table_name)
        return sorted(df.select("source_file", column).collect())

    x_col = col("payload")[0]["values"]["x"]
    special_name = "a+ü [50%].jsonl"
    # The second line is intentionally malformed.
    (folder / special_name).write_text(
        make_upload(0, make_payload_reading(0, x=0.1))["body"] + "\nnot json\n"
    )
    assert (
        load_and_collect("messages", x_col)
        == load_and_collect("messages", x_col)
        == [(special_name, 0.1)]
    )
    (folder / "b.json").write_text(
        f"[\n{make_upload(0, make_payload_reading(0, x=0.2))['body']}\n]"
    )
    (folder / "empty.json").touch()
    # Write an invalid checksum so that rereading the already loaded file would fail.
    (folder / f".{special_name}.crc").write_bytes(
        b"crc\0" + (512).to_bytes(4) + bytes(4)
    )
    assert load_and_collect("messages", x_col) == [(special_name, 0.1), ("b.json", 0.2)]
    assert load_and_collect("corrupt", "corrupt_text") == [(special_name, "not json")]
    assert load_and_collect("files", "n_messages") == [
        (special_name, 1),
        ("b.json", 1),
        ("empty.json", 0),
    ]
