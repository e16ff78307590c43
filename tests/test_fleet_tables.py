"""Fleet tables support incremental updates."""

from itertools import product

import pytest

from motionlake.jobs import fleet_tables
from motionlake.operators.sketches import active_devices, hourly_activity
from motionlake.sources.tables import read_readings
from tests.builders import make_dataframe, assign_sequential_ids, reading
from tests.compare import assert_same_rows


def test_incremental_sketches_match_full_recompute(spark, odd_dir, tmp_path):
    readings_df = read_readings(spark, odd_dir)
    load_filters = {"early": "reading_id < 5000", "late": "reading_id >= 5000"}
    for name in ("early", "late", "early"):
        table = fleet_tables.add_activity(
            readings_df.filter(load_filters[name]), str(tmp_path), name
        )
    assert_same_rows(
        active_devices(table.read()), active_devices(hourly_activity(readings_df))
    )


def test_calibration_is_replaced_only_by_new_fit(spark, tmp_path):
    def sample_sphere(device_id, offset, n_points=24):
        corners = list(product([offset - 20, offset + 20], [-20, 20], [-20, 20])) * 3
        return [
            reading(0, xyz, "magnetometer", device_id=device_id)
            for xyz in corners[:n_points]
        ]

    def upsert_and_get_offsets(rows):
        readings_df = make_dataframe(
            spark, "sensor_readings", assign_sequential_ids(rows)
        )
        calibrations_df = fleet_tables.update_calibrations(
            readings_df, str(tmp_path)
        ).read()
        return dict(calibrations_df.select("device_id", "offset_x").collect())

    first_load = (
        sample_sphere("refitted", 1)
        + sample_sphere("idle", 2)
        + sample_sphere("absent", 3)
    )
    assert upsert_and_get_offsets(first_load) == pytest.approx(
        {"refitted": 1, "idle": 2, "absent": 3}
    )
    second_load = (
        sample_sphere("refitted", 7)
        + sample_sphere("idle", 8, 5)
        + sample_sphere("new", 9, 5)
    )
    expected = {"refitted": 7, "idle": 2, "absent": 3, "new": None}
    assert upsert_and_get_offsets(second_load) == pytest.approx(expected)
