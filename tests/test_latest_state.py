"""Tasks find the latest reading per device and sensor while buffering a bounded number of rows."""

import random

import pyarrow as pa
import pytest

from motionlake.streaming import fleet
from tests import brute_force as plain
from tests.builders import make_arrow_table, assign_sequential_ids, reading


def get_latest_readings(rows: list[dict]) -> dict:
    groups = plain.group_rows(rows, lambda row: (row["device_id"], row["sensor_name"]))
    return {
        key: max(group, key=lambda row: (row["sensor_time"], row["reading_id"]))
        for key, group in groups.items()
    }


@pytest.mark.parametrize("n_devices", [5, 400])
def test_keeps_latest_readings_with_bounded_buffer(spark, monkeypatch, n_devices):
    rng = random.Random(0)
    buffer_sizes = []
    original_reduce = fleet._newest_of
    rows = assign_sequential_ids(
        reading(
            rng.randrange(9), device_id=f"d{n % n_devices}", yaw=rng.choice([None, 1.0])
        )
        for n in range(2_000)
    )
    readings = make_arrow_table("sensor_readings", rng.sample(rows, len(rows)))

    def reduce_spy(batches):
        buffer_sizes.append(sum(map(len, batches)))
        return original_reduce(batches)

    monkeypatch.setattr(fleet, "HELD_READINGS", 100)
    monkeypatch.setattr(fleet, "_newest_of", reduce_spy)
    actual = pa.Table.from_batches(
        fleet._keep_latest_per_partition(readings.to_batches(20))
    ).to_pylist()
    assert get_latest_readings(actual) == get_latest_readings(readings.to_pylist())
    assert max(buffer_sizes) < 120
    assert len(actual) == n_devices or n_devices > fleet.HELD_READINGS
