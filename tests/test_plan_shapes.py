"""Tests for the physical plan properties that the jobs rely on at scale."""

import pytest
from motionlake.jobs.curation import validate_readings
from motionlake.plans.catalogue import all_queries
from motionlake.sources.tables import read_readings, read_table


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(name, mode="simple"):
        all_queries()[name](spark, data_dir).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.fixture
def without_coalescing(spark):
    """Disable AQE coalescing so that small test tables keep their shuffle partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_window_means_use_partial_aggregation_one_shuffle_and_one_initial_parse(
    plan_of,
):
    plan = plan_of("log_means")
    assert plan.count("Exchange") == 1
    assert "partial_avg" in plan
    assert (
        plan.count(
            "from_json(StructField(pair,ArrayType(StructType(StructField(messageId"
        )
        == 1
    )


@pytest.mark.parametrize(
    "name", ["envelope_texts", "unpack_upload_channels", "parse_topic_records"]
)
def test_json_queries_avoid_shuffles_and_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert "Exchange" not in plan and "Python" not in plan


def test_latest_rows_query_applies_partial_limit_before_shuffle(plan_of):
    plan = plan_of("latest_rows_per_sensor")
    assert plan.count("FileScan") == 1
    assert "PushedFilters: [In(sensor_name" in plan
    assert plan.index("Exchange") < plan.index("10, Partial")


def test_signal_queries_push_down_sensor_filter_and_prune_columns(plan_of):
    plan = plan_of("motion_bouts", "formatted")
    assert "EqualTo(sensor_name,accelerometer)" in plan
    assert "recording_timestamp" not in plan and "yaw" not in plan


@pytest.mark.parametrize(
    "name",
    ["align_sensors", "resample_readings", "world_frame_acceleration"]
    + ["rolling_spikes", "dominant_frequency"],
)
def test_ordered_signal_queries_shuffle_once_after_deduplication(plan_of, name):
    plan = plan_of(name)
    assert plan.count("Exchange") == 2
    assert "Join" not in plan and "Python" not in plan


def test_smoothing_scans_once_and_reuses_exchange(spark, data_dir, capsys):
    smoothed_df = all_queries()["smooth_acceleration"](spark, data_dir)
    smoothed_df.collect()
    smoothed_df.explain()
    plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert (
        plan.count("FileScan") == 1
        and "ReusedExchange" in plan
        and "Python" not in plan
    )


def test_duplicate_detection_shuffles_archive_once(spark, data_dir, capsys):
    channels_df = read_table(spark, data_dir, "sensor_channels")
    validate_readings(read_readings(spark, data_dir), channels_df).explain()
    plan = capsys.readouterr().out
    shuffles = [
        line for line in plan.splitlines() if "Exchange hashpartitioning" in line
    ]
    reading_shuffles = [line for line in shuffles if "session_id" in line]
    assert len(reading_shuffles) == 1 and "block" in reading_shuffles[0]
    assert "SortMergeJoin" not in plan


def test_session_summary_scans_archive_twice(plan_of):
    assert plan_of("session_summary").count("FileScan") == 2
