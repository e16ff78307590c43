"""Tests that streaming output is unaffected by micro-batch boundaries, restarts and retries."""

import pytest

from motionlake.models import activity
from motionlake.models.store import save_model
from motionlake.operators.metrics import newest_revisions
from motionlake.operators.motion import MOTION_WINDOW_KEY
from motionlake.plans.catalogue import all_queries
from motionlake.plans.sql import load_expected_sql
from motionlake.schemas import CHANNEL_WINDOW_KEY
from motionlake.sources.batch_log import BatchLog
from motionlake.sources.compacted_log import CompactedLog
from motionlake.sources.tables import read_readings, read_table
from motionlake.streaming import alerts, fleet, impacts, ingest, messages, metrics
from motionlake.streaming.activity import start_activity_scoring
from motionlake.streaming.chain import run_pipeline
from motionlake.streaming.settings import ROCKSDB_STATE_CONFIG
from tests.brute_force import group_rows
from tests.builders import read_rows
from tests.compare import assert_same_rows, run_sql
from tests.streams import StreamHarness, thirds


@pytest.fixture(autouse=True)
def state_as_on_a_cluster(spark):
    for key, value in ROCKSDB_STATE_CONFIG.items():
        spark.conf.set(key, value)
    yield
    for key in ROCKSDB_STATE_CONFIG:
        spark.conf.unset(key)


@pytest.fixture
def run_job(spark, odd_dir, tmp_path):
    """Stream an edge-case table to ``start(stream, output, checkpoint)``; return the output path."""

    def run(table_name, start, split=thirds):
        harness = StreamHarness(spark, tmp_path, table_name)
        harness.run_in_instalments(
            lambda stream: start(stream, harness.output, harness.checkpoint),
            split(read_rows(odd_dir, table_name)),
        )
        return harness.output

    return run


@pytest.fixture
def in_one_pass(odd_dir):
    """Return a function that runs a query's reference SQL over the full edge-case tables."""
    return lambda query_name: run_sql(
        load_expected_sql(all_queries()[query_name]), odd_dir
    )


def make_daily_splitter(column):
    def split(rows):
        rows_by_day = group_rows(rows, lambda row: row[column].date())
        return [rows_by_day[day] for day in sorted(rows_by_day)]

    return split


def test_end_to_end_pipeline(spark, run_job, in_one_pass):
    feeds = []

    def start(uploads_df, _, work_dir):
        feeds.append(run_pipeline(uploads_df, work_dir))
        return []

    run_job("device_uploads", start)
    assert_same_rows(feeds[-1].read(), in_one_pass("uploads_to_dashboard"))


def test_archive(spark, run_job, in_one_pass):
    archive_df = spark.read.parquet(run_job("topic_records", ingest.start_archive))
    assert archive_df.select("reading_id").distinct().count() == archive_df.count()
    readings_df = archive_df.drop("reading_id", ingest.EVENT_DATE)
    assert_same_rows(readings_df, in_one_pass("archive_flat_readings"))
    dates = {
        str(row[0]) for row in archive_df.select(ingest.EVENT_DATE).distinct().collect()
    }
    edge_case_dates = {"None", "1969-12-31", "1970-01-01", "2026-04-10"}
    assert dates == edge_case_dates | {"2025-03-04", "2025-03-05", "2025-03-06"}


def test_late_revisions(spark, run_job, in_one_pass):
    changelog_df = BatchLog(
        spark, run_job("topic_records", metrics.start_late_revisions)
    ).read()
    latest_df = newest_revisions(changelog_df, CHANNEL_WINDOW_KEY)
    assert_same_rows(latest_df.drop("batch_id"), in_one_pass("stream_late_revisions"))


def test_message_deduplication(spark, odd_dir, run_job, in_one_pass):
    path = run_job("topic_records", messages.start_deduplication)
    expected = in_one_pass("stream_deduplicate_messages")
    assert_same_rows(messages.read_deduplicated_messages(spark, path), expected)
    offsets = set(expected["record_offset"].to_pylist())
    expected_records = [
        row
        for row in read_rows(odd_dir, "topic_records")
        if row["record_offset"] in offsets
    ]
    assert_same_rows(messages.read_deduplicated_records(spark, path), expected_records)


def test_latest_device_state(spark, run_job, in_one_pass):
    stored_df = CompactedLog(
        spark, run_job("sensor_readings", fleet.start_latest_state)
    ).read()
    assert_same_rows(
        fleet.latest_state(stored_df), in_one_pass("stream_latest_device_state")
    )


def test_bursts(spark, run_job, in_one_pass):
    stored_df = CompactedLog(
        spark, run_job("sensor_readings", fleet.start_bursts)
    ).read()
    assert_same_rows(
        fleet.device_bursts(stored_df), in_one_pass("stream_device_bursts")
    )


def test_silent_sensors(spark, run_job, in_one_pass):
    stored_df = CompactedLog(
        spark, run_job("sensor_readings", fleet.start_silences)
    ).read()
    assert_same_rows(fleet.silences(stored_df), in_one_pass("stream_silent_sensors"))


def test_range_alerts(spark, odd_dir, run_job, in_one_pass):
    def start(readings_df, path, checkpoint):
        channels_df = read_table(spark, odd_dir, "sensor_channels")
        return alerts.start_range_alerts(readings_df, channels_df, path, checkpoint)

    stored_df = BatchLog(spark, run_job("sensor_readings", start)).read()
    assert_same_rows(stored_df.drop("batch_id"), in_one_pass("stream_range_alerts"))


def test_impact_rotation_pairs(spark, run_job, in_one_pass):
    stored_df = BatchLog(
        spark, run_job("sensor_readings", impacts.start_impact_rotations)
    ).read()
    assert_same_rows(
        stored_df.drop("batch_id"), in_one_pass("stream_impact_rotation_pairs")
    )


def test_activity_scoring(spark, odd_dir, run_job, tmp_path):
    model = activity.ActivityModel(
        ["calm", "wild"], [[-1.0, 0.0], [1.0, 0.0]], [0.0, 0.0]
    )
    save_model(spark, f"{tmp_path}/model.json", model)

    def start(readings_df, path, checkpoint):
        return start_activity_scoring(
            readings_df, f"{tmp_path}/model.json", path, checkpoint
        )

    predictions_df = BatchLog(spark, run_job("sensor_readings", start)).read()
    expected_df = activity.window_features(read_readings(spark, odd_dir)).select(
        *MOTION_WINDOW_KEY, "n_rows", model.prediction().alias("predicted")
    )
    assert predictions_df.count() > expected_df.count() > 0
    assert_same_rows(
        newest_revisions(predictions_df, MOTION_WINDOW_KEY).drop("batch_id"),
        expected_df,
    )
