"""Tests for window means and timestamp handling, with one minimal case per rule."""

import math
from datetime import UTC, datetime

import pytest
from pyspark.sql.functions import lit

from motionlake.functions import clock
from motionlake.operators.envelopes import flatten_readings
from motionlake.operators.metrics import compute_window_means
from motionlake.operators.series import to_series
from motionlake.schemas import MEANS
from tests.builders import (
    T0,
    make_dataframe,
    assign_sequential_ids,
    make_record,
    make_payload_reading,
    make_upload,
)
from tests.compare import as_dicts


@pytest.fixture
def means_of(spark):
    def compute(*records):
        records_df = make_dataframe(
            spark, "topic_records", assign_sequential_ids(records, "record_offset")
        )
        return compute_window_means(flatten_readings(records_df)).orderBy(
            "startdate", "sensor_name"
        )

    return compute


def test_single_message_produces_one_row_per_sensor(means_of):
    message = make_record(
        7,
        make_payload_reading(3.7, "gravity", x=0.5, y=-2, z=9),
        make_payload_reading(6.5, "gravity", x=1.5, y=-4, z=9),
        make_payload_reading(
            3.7, "orientation", yaw=1, pitch=0.5, roll=0.25, qw=1, qx=0, qy=0, qz=0
        ),
    )
    gravity, orientation = as_dicts(means_of(message))
    assert gravity["startdate"] == datetime(2025, 3, 6, 0, 0, 0)
    assert gravity["enddate"] == datetime(2025, 3, 6, 0, 0, 10)
    assert [gravity[column] for column in MEANS] == [1, -3, 9] + [None] * 7
    assert [orientation[column] for column in MEANS] == [None] * 3 + [
        1,
        0.5,
        0.25,
        1,
        0,
        0,
        0,
    ]


def test_reading_one_nanosecond_before_boundary_falls_in_previous_window(means_of):
    readings = [
        make_payload_reading(0, x=1) | {"time": T0 - 1},
        make_payload_reading(0, x=2),
    ]
    assert [
        row.avg_x_value for row in means_of(make_record(0, *readings)).collect()
    ] == [1, 2]


def test_values_are_cast_to_float32_before_averaging(means_of):
    assert (
        means_of(make_record(0, make_payload_reading(0, x=0.1))).first().avg_x_value
        == 0.10000000149011612
    )


def test_means_aggregate_across_devices_without_deduplication(means_of):
    duplicate = make_record(0, make_payload_reading(0, x=3))
    other_device = make_record(0, make_payload_reading(1, x=6), deviceId="other")
    assert means_of(duplicate, duplicate, other_device).select(
        "n_readings", "avg_x_value"
    ).collect() == [(3, 4)]


def test_angles_use_arithmetic_mean_and_nan_propagates(means_of):
    readings = make_payload_reading(
        0, "orientation", yaw=179, roll=math.nan
    ), make_payload_reading(1, "orientation", yaw=-179)
    row = means_of(make_record(0, *readings)).first()
    assert row.avg_yaw == 0 and math.isnan(row.avg_roll)


def test_non_numeric_entry_nulls_values_of_its_own_reading_only(means_of):
    row = means_of(
        make_record(
            0, make_payload_reading(0, x=1, state="on"), make_payload_reading(1, x=5)
        )
    ).first()
    assert (row.n_readings, row.avg_x_value) == (2, 5)


def test_raw_message_that_bypassed_ingestion_produces_no_readings(means_of):
    raw_record = make_record(0) | {
        "record_value": make_upload(0, make_payload_reading(0, x=1))["body"].encode()
    }
    assert means_of(raw_record).isEmpty()


def test_unknown_sensor_is_counted_but_not_plotted(means_of):
    means_df = means_of(
        make_record(0, make_payload_reading(0, "barometer", pressure=1013))
    )
    assert means_df.select("n_readings", *MEANS).collect() == [(1, *[None] * 10)]
    assert to_series(means_df).isEmpty()


@pytest.mark.parametrize(
    "text",
    [
        "2025-03-09T02:30:00.000000",
        "2025-11-02T01:30:00.000001",
        "1969-12-31T23:59:59.999999",
    ],
)
def test_arrival_timestamps_use_utc_across_dst_transitions(spark, text):
    timestamp = lit(datetime.fromisoformat(text).replace(tzinfo=UTC))
    round_trip_cols = (
        clock.format_arrival(timestamp),
        clock.parse_arrival(lit(text)) == timestamp,
    )
    assert spark.range(1).select(*round_trip_cols).first() == (text, True)


@pytest.mark.parametrize(
    "text",
    [
        "",
        "2025-03-06",
        "2025-02-30T00:00:00",
        "2025-03-06T24:00:00",
        "2025-03-06T00:00:00Z",
    ]
    + ["2025-03-06T00:00:00.1234567", "2025-03-06T00:00:00\n", "2025-03-06T00:00:60"],
)
def test_parse_arrival_returns_null_for_invalid_timestamps(spark, text):
    assert spark.range(1).select(clock.parse_arrival(lit(text))).first() == (None,)
