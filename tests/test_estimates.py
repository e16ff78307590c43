"""Sketch estimates stay within their error bounds."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from motionlake.operators import sketches
from motionlake.plans.monitoring import queries as monitoring
from motionlake.plans.statistics import queries as statistics
from motionlake.schemas import CHANNELS
from motionlake.sources.versioned_table import VersionedTable
from motionlake.streaming import fleet
from tests import brute_force as plain
from tests.builders import T0, assign_sequential_ids, read_rows
from tests.compare import as_dicts, run_sql
from tests.streams import StreamHarness

EXACT_ACTIVITY_SQL = """
SELECT grain, if(grain = 'all', NULL, make_timestamp(seconds * 1000000)) AS period_start,
    count(*) AS n_rows, count(DISTINCT device_id) AS n_devices,
    count(DISTINCT session_id) AS n_sessions
FROM (
    SELECT *, (sensor_time - (sensor_time % span + span) % span) // 1000000000 AS seconds
    FROM sensor_readings,
        (VALUES ('hour', 3600000000000), ('day', 86400000000000), ('all', 1)) AS grains(grain, span)
    WHERE sensor_time IS NOT NULL
)
GROUP BY ALL
"""


def assert_reports_heavy_hitters(report_df, rows):
    counts = Counter(row["device_id"] for row in rows if row["device_id"] is not None)
    total = counts.total()
    reported = report_df.collect()
    assert {row.device_id for row in reported} >= {
        d for d, n in counts.items() if n >= total / 100
    }
    for row in reported:
        assert row.total_rows == total
        assert counts[row.device_id] >= 0.005 * total
        assert (
            0
            <= counts[row.device_id] - row.estimated_rows
            <= total / sketches.HEAVY_HITTER_COUNTERS
        )


def test_approx_quantiles_are_input_values_within_rank_error(spark, any_dir):
    values = defaultdict(list)
    for row in read_rows(any_dir, "sensor_readings"):
        for channel, column in CHANNELS.items():
            if plain.all_finite(row, [column]):
                values[row["sensor_name"], channel].append(row[column])
    quantiles = as_dicts(
        statistics.approx_channel_quantiles(spark, any_dir).orderBy("percentile")
    )
    by_channel = plain.group_rows(
        quantiles, lambda row: (row["sensor_name"], row["channel"])
    )
    assert by_channel.keys() == values.keys()
    for key, rows in by_channel.items():
        sorted_values = sorted(values[key])
        n = len(values[key])
        assert [row["percentile"] for row in rows] == [1, 5, 25, 50, 75, 95, 99]
        assert [row["estimate"] for row in rows] == sorted(
            row["estimate"] for row in rows
        )
        for row in rows:
            min_rank = bisect_left(sorted_values, row["estimate"])
            max_rank = bisect_right(sorted_values, row["estimate"])
            assert row["n_values"] == n and min_rank < max_rank
            assert (
                min_rank - 0.001 * n
                <= n * row["percentile"] / 100
                <= max_rank + 0.001 * n + 1
            )


def test_approx_active_devices_are_close_to_exact_counts(spark, any_dir):
    def index_by_period(rows):
        return {(row["grain"], row["period_start"]): row for row in as_dicts(rows)}

    approx = index_by_period(statistics.approx_active_devices(spark, any_dir))
    exact = index_by_period(run_sql(EXACT_ACTIVITY_SQL, any_dir))
    assert approx.keys() == exact.keys()
    for period, row in approx.items():
        assert row["n_rows"] == exact[period]["n_rows"]
        for name in ("n_devices", "n_sessions"):
            assert row[name] == pytest.approx(exact[period][name], rel=0.05)


def test_hourly_sketches_stay_small_and_merge_at_high_cardinality(spark):
    readings_df = spark.range(600_000).select(
        (lit(T0) + col("id") * 20_000_000).alias("sensor_time"),
        (col("id") % 250_000).cast("string").alias("device_id"),
        lit(None).cast("string").alias("session_id"),
    )
    hourly_df = sketches.hourly_activity(readings_df)
    assert hourly_df.agg(F.max(length("devices"))).first()[0] < 17_000
    overall = sketches.active_devices(hourly_df).filter("grain = 'all'").first()
    assert overall.n_devices == pytest.approx(250_000, rel=0.03)
    assert overall.n_sessions == 0


def test_approx_heavy_devices_reports_heavy_hitters(spark, any_dir):
    report_df = monitoring.approx_heavy_devices(spark, any_dir)
    assert_reports_heavy_hitters(report_df, read_rows(any_dir, "sensor_readings"))


def test_bounded_state_retains_heavy_hitters_despite_long_tail(spark, tmp_path):
    rng = random.Random(3)
    long_tail = [
        [f"light-{rng.randrange(4_000)}" for _ in range(9_800)] for _ in range(3)
    ]
    batches = [
        ["early"] * 300 + long_tail[0],
        long_tail[1],
        long_tail[2] + ["late"] * 300,
    ]
    batches = [
        assign_sequential_ids({"device_id": device} for device in batch)
        for batch in batches
    ]
    harness = StreamHarness(spark, tmp_path, "sensor_readings")
    harness.run_in_instalments(
        lambda df: fleet.start_heavy_devices(df, harness.output, harness.checkpoint),
        batches,
    )
    summary_df = VersionedTable(spark, harness.output).read()
    assert [
        len(row.counters) <= sketches.HEAVY_HITTER_COUNTERS
        for row in summary_df.collect()
    ] == [True]
    assert_reports_heavy_hitters(sketches.heavy_devices(summary_df), sum(batches, []))
