"""Tests for streaming job behaviour across micro-batches, using small, readable inputs."""

import os
import re
import time
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from motionlake.sources import tables
from motionlake.sources.batch_log import BatchLog
from motionlake.sources.compacted_log import CompactedLog
from motionlake.streaming import fleet, impacts, ingest, messages, metrics, settings
from motionlake.streaming.runner import (
    LostCheckpointError,
    start_foreach_batch,
    await_queries,
)
from tests.builders import (
    make_dataframe,
    to_epoch_nanos,
    assign_sequential_ids,
    reading,
    make_record,
    make_payload_reading,
)
from tests.streams import StreamHarness

DAY = 86_400


@pytest.fixture
def log(spark, tmp_path):
    return StreamHarness(spark, tmp_path, "topic_records")


@pytest.fixture
def archive(spark, tmp_path):
    return StreamHarness(spark, tmp_path, "sensor_readings")


def test_late_reading_updates_window_and_preserves_earlier_revisions(spark, log):
    changelog = BatchLog(spark, log.output)
    for offset, (seconds, x) in enumerate([(1, 1), (1000, 9), (2, 3)]):
        log.land(
            [
                make_record(1000, make_payload_reading(seconds, x=x))
                | {"record_offset": offset}
            ]
        )
        log.run(
            lambda records: metrics.start_sensor_metrics(
                records, changelog, log.checkpoint
            )
        )
    stored_df = changelog.read().select("batch_id", "n_readings", "avg_x_value")
    assert sorted(stored_df.collect()) == [(0, 1, 1.0), (1, 1, 9.0), (2, 2, 2.0)]


def test_cluster_uses_rocksdb_state_store_without_changing_session_conf(
    spark, log, monkeypatch
):
    monkeypatch.setattr(settings, "is_one_machine", lambda _: False)
    changelog = BatchLog(spark, log.output)
    for offset, x in enumerate([1, 3]):
        log.land(
            [make_record(1, make_payload_reading(1, x=x)) | {"record_offset": offset}]
        )
        [query] = log.run(
            lambda df: metrics.start_sensor_metrics(df, changelog, log.checkpoint)
        )
    assert sorted(row.avg_x_value for row in changelog.read().collect()) == [1, 2]
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert not any(spark.conf.get(key, None) for key in settings.ROCKSDB_STATE_CONFIG)


def test_query_with_trigger_interval_processes_new_records(spark, log):
    changelog = BatchLog(spark, log.output)
    query = metrics.start_sensor_metrics(
        log.stream(), changelog, log.checkpoint, "1 second"
    )
    try:
        log.land(
            assign_sequential_ids(
                [make_record(1, make_payload_reading(1, x=4))], "record_offset"
            )
        )
        deadline = time.monotonic() + 60
        while not changelog.exists() and time.monotonic() < deadline:
            time.sleep(0.2)
        assert query.isActive
    finally:
        query.stop()
    assert changelog.read().first().avg_x_value == 4


def test_new_file_with_old_modification_time_is_processed(spark, log):
    changelog = BatchLog(spark, log.output)
    for offset, age in enumerate([0, 30 * DAY]):
        log.land(
            [make_record(1, make_payload_reading(1, x=1)) | {"record_offset": offset}]
        )
        os.utime(log.landing / f"{offset + 1}.parquet", (0, time.time() - age))
        log.run(
            lambda records: metrics.start_sensor_metrics(
                records, changelog, log.checkpoint
            )
        )
    assert sorted(row.n_readings for row in changelog.read().collect()) == [1, 2]


def test_backlog_is_processed_in_bounded_micro_batches(spark, log, monkeypatch):
    monkeypatch.setattr(tables, "BATCH_BYTES_PER_CORE", 1)
    changelog = BatchLog(spark, log.output)
    for offset in range(3):
        log.land(
            [make_record(1, make_payload_reading(1, x=1)) | {"record_offset": offset}]
        )
    log.run(
        lambda records: metrics.start_sensor_metrics(records, changelog, log.checkpoint)
    )
    assert sorted(row.n_readings for row in changelog.read().collect()) == [1, 2, 3]


@pytest.mark.parametrize("start", [ingest.start_archive, metrics.start_device_metrics])
def test_lost_checkpoint_raises_before_any_write(log, start):
    log.land(
        assign_sequential_ids(
            [make_record(1, make_payload_reading(1, x=1))], "record_offset"
        )
    )
    log.run(lambda records: start(records, log.output, log.checkpoint))
    with pytest.raises(LostCheckpointError):
        start(log.stream(), log.output, f"{log.checkpoint}-new")


def test_archived_reading_ids_are_unique_at_extreme_offsets(spark):
    message = make_record(1, make_payload_reading(1, x=1), make_payload_reading(1, x=1))
    records = [
        message | {"record_offset": offset} for offset in (0, 1, 2**62, -(2**63))
    ]
    ids_df = ingest.to_archive_rows(
        make_dataframe(spark, "topic_records", records)
    ).select("reading_id")
    assert len({row.reading_id for row in ids_df.collect()} - {None}) == 8


def test_query_failure_stops_other_queries(log):
    def fail_batch(batch_df, batch_id):
        raise OSError("the disk is full")

    log.land(assign_sequential_ids([make_record(1)], "record_offset"))
    healthy_query = start_foreach_batch(
        log.stream(), lambda *_: None, [], f"{log.checkpoint}/a", "1 second"
    )
    failing_query = start_foreach_batch(
        log.stream(), fail_batch, [], f"{log.checkpoint}/b"
    )
    with pytest.raises(StreamingQueryException, match="the disk is full"):
        await_queries(healthy_query, failing_query)
    assert not healthy_query.isActive


def test_replay_overwrites_stored_metrics(log):
    def run_replay(suffix):
        report_df = metrics.replay(
            log.stream(), log.output, f"{log.checkpoint}-{suffix}"
        )
        return (
            report_df.orderBy("startdate")
            .select("n_before", "n_readings", "outcome")
            .collect()
        )

    log.land(
        assign_sequential_ids(
            [
                make_record(
                    1, make_payload_reading(1, x=1), make_payload_reading(11, x=1)
                )
            ],
            "record_offset",
        )
    )
    assert run_replay("first") == [(0, 1, "new"), (0, 1, "new")]
    log.land(
        assign_sequential_ids(
            [
                make_record(
                    2, make_payload_reading(12, x=1), make_payload_reading(DAY, x=1)
                )
            ],
            "record_offset",
            start=1,
        )
    )
    assert run_replay("second") == [(1, 1, "same"), (1, 2, "revised"), (0, 1, "new")]
    assert run_replay("third") == [(1, 1, "same"), (2, 2, "same"), (1, 1, "same")]


def test_bounded_state_is_evicted_only_after_allowed_lateness(spark, log):
    changelog = BatchLog(spark, f"{log.output}/means")
    quarantine_path = f"{log.output}/aside"

    def process_records(*records):
        log.land(assign_sequential_ids(records, "record_offset"))
        start = metrics.start_bounded_metrics
        return log.run(lambda df: start(df, changelog, quarantine_path, log.checkpoint))

    # Send readings at and beyond the maximum forward clock skew, then at the lateness limit.
    process_records(
        make_record(
            70,
            make_payload_reading(139.999, x=1),
            make_payload_reading(140, x=1),
            make_payload_reading(DAY, x=1),
        )
    )
    process_records(
        make_record(70, make_payload_reading(0, x=5)),
        make_record(70.000001, make_payload_reading(9, x=1)),
    )
    [query] = process_records(make_record(1000, make_payload_reading(1000, x=7)))

    assert sorted(row.avg_x_value for row in changelog.read().collect()) == [1, 5, 7]
    reasons = sorted(
        row.reason for row in spark.read.parquet(quarantine_path).collect()
    )
    assert reasons == ["future", "future", "late"]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_earlier_duplicate_from_another_day_replaces_stored_message(spark, log):
    for offset, append_time, message_id in ((9, 2 * DAY, 8), (3, 0, "8")):
        log.land(
            [make_record(append_time, messageId=message_id) | {"record_offset": offset}]
        )
        log.run(
            lambda records: messages.start_deduplication(
                records, log.output, log.checkpoint
            )
        )
    stored_df = messages.read_deduplicated_messages(spark, log.output)
    assert stored_df.select("record_offset", "n_copies").collect() == [(3, 2)]
    assert [
        row.record_offset
        for row in messages.read_deduplicated_records(spark, log.output).collect()
    ] == [3]


def test_later_duplicates_are_counted_but_not_written(spark, log):
    for offset in (0, 2):
        log.land(
            assign_sequential_ids(
                [make_record(1, make_payload_reading(1, x=1))] * 2,
                "record_offset",
                start=offset,
            )
        )
        log.run(
            lambda records: messages.start_deduplication(
                records, log.output, log.checkpoint
            )
        )
    assert messages.read_deduplicated_messages(spark, log.output).first().n_copies == 4
    assert spark.read.parquet(f"{log.output}/records").count() == 1


def test_each_micro_batch_is_logged_once(spark, log, monkeypatch, caplog):
    monkeypatch.setattr(tables, "BATCH_BYTES_PER_CORE", 1)
    caplog.set_level("INFO", "motionlake")
    changelog = BatchLog(spark, log.output)
    for offset in range(3):
        log.land(
            [
                make_record(1, make_payload_reading(10 * offset, x=1))
                | {"record_offset": offset}
            ]
        )
    log.run(
        lambda records: metrics.start_sensor_metrics(records, changelog, log.checkpoint)
    )
    logged_batches = re.findall(
        r"batch (\d) scanned 1 rows .* holds (\d) in", caplog.text
    )
    assert logged_batches == [("0", "1"), ("1", "2"), ("2", "3")]


@pytest.mark.parametrize("disorder_seconds, reasons", [(0, ["expired"] * 2), (DAY, [])])
def test_out_of_order_records_cause_no_data_loss(spark, log, disorder_seconds, reasons):
    changelog = BatchLog(spark, f"{log.output}/means")
    quarantine_path = f"{log.output}/aside"
    start = partial(metrics.start_bounded_metrics, disorder_seconds=disorder_seconds)
    for seconds in (1_000, 2_000, 1_800):
        readings = make_payload_reading(seconds, x=1), make_payload_reading(
            seconds, None, x=1
        )
        log.land(
            assign_sequential_ids([make_record(seconds, *readings)], "record_offset")
        )
        log.run(
            lambda records: start(records, changelog, quarantine_path, log.checkpoint)
        )
    assert [
        row.reason for row in spark.read.parquet(quarantine_path).collect()
    ] == reasons
    assert sum(row.n_readings for row in changelog.read().collect()) + len(reasons) == 6


@pytest.mark.parametrize(
    "table, start",
    [
        ("topic_records", metrics.start_device_metrics),
        ("topic_records", messages.start_deduplication),
        ("sensor_readings", fleet.start_latest_state),
        ("sensor_readings", fleet.start_bursts),
        ("sensor_readings", fleet.start_silences),
    ],
)
def test_adding_one_row_to_large_day_has_low_write_amplification(
    spark, tmp_path, table, start
):
    harness = StreamHarness(spark, tmp_path, table)

    def ingest_and_count_stored_rows(ids):
        rows = [
            make_record(n, make_payload_reading(n, x=1), deviceId=str(n))
            | {"record_offset": n, "reading_id": n}
            | reading(n, device_id=str(n), session_id=str(n))
            for n in ids
        ]
        harness.land(rows)
        harness.run(lambda df: start(df, harness.output, harness.checkpoint))
        return sum(
            pq.read_metadata(path).num_rows
            for path in Path(harness.output).rglob("*.parquet")
        )

    initial_count = ingest_and_count_stored_rows(range(2_000))
    assert (
        initial_count >= 2_000
        and ingest_and_count_stored_rows([2_000]) - initial_count <= 2
    )


def test_impact_join_prunes_unrelated_rotation_partitions(spark, archive):
    def ingest_and_get_pairs(*rows):
        archive.land(rows)
        archive.run(
            lambda df: impacts.start_impact_rotations(
                df, archive.output, archive.checkpoint
            )
        )
        pairs_df = BatchLog(spark, archive.output).read()
        return sorted(pairs_df.select("impact_id", "rotation_id").collect())

    def make_rotation(reading_id, seconds):
        return reading(seconds, sensor="gyroscope", reading_id=reading_id)

    assert ingest_and_get_pairs(make_rotation(1, -0.2), make_rotation(2, 7_200)) == []
    # Corrupt this hourly partition so that the job fails if it reads it again.
    for file in max(Path(archive.checkpoint).glob("seen/*/hour=*")).glob("*.parquet"):
        file.write_text("not Parquet")
    impact = reading(0.1, (30, 0, 0), reading_id=3)
    assert ingest_and_get_pairs(impact, make_rotation(4, 7_201)) == [(3, 1)]
    assert ingest_and_get_pairs(
        make_rotation(5, 0.6), make_rotation(1, -0.2), impact
    ) == [(3, 1), (3, 5)]


def test_late_reading_merges_two_bursts_across_midnight(spark, archive):
    def ingest_and_get_burst_sizes(*seconds):
        archive.land(assign_sequential_ids(map(reading, seconds)))
        archive.run(
            lambda df: fleet.start_bursts(df, archive.output, archive.checkpoint)
        )
        bursts_df = fleet.device_bursts(CompactedLog(spark, archive.output).read())
        return [row.n_rows for row in bursts_df.orderBy("burst_start").collect()]

    assert ingest_and_get_burst_sizes(-40, -40, 20, 50.000001) == [2, 1, 1]
    assert ingest_and_get_burst_sizes(-10) == [4, 1]


def test_late_readings_shorten_then_retract_silence(spark, archive):
    def ingest_and_get_silences(*rows):
        archive.land(assign_sequential_ids(rows))
        archive.run(
            lambda df: fleet.start_silences(df, archive.output, archive.checkpoint)
        )
        silences_df = fleet.silences(CompactedLog(spark, archive.output).read())
        return sorted(silences_df.drop("session_id").collect())

    assert ingest_and_get_silences(
        reading(0), reading(9), reading(1, sensor="gravity")
    ) == [
        ("accelerometer", to_epoch_nanos(0), to_epoch_nanos(9), True),
        ("gravity", to_epoch_nanos(1), to_epoch_nanos(9), False),
    ]
    late_readings = [
        reading(3),
        reading(4, sensor="gravity"),
        reading(6, sensor="gravity"),
    ]
    assert ingest_and_get_silences(*late_readings) == [
        ("accelerometer", to_epoch_nanos(3), to_epoch_nanos(9), True)
    ]
    assert ingest_and_get_silences(reading(6)) == []
