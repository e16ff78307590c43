"""Block-wise operators match their single-task equivalents, even with very small blocks."""

import random
from itertools import accumulate, groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, lit

from motionlake.common import joins
from motionlake.functions.clock import MILLISECOND
from motionlake.operators import blocks, ranks, steps
from motionlake.operators.runs import RunSpec, as_spans

KEYS = ("hot", "cold", None)


@pytest.fixture(scope="module")
def sequences():
    rng = random.Random(2)
    sizes = dict(zip(KEYS, (300, 1, 40)))
    return {
        key: [
            (time, rng.choice([0, 0, 0, 1]))
            for time in sorted(rng.sample(range(-250, 250), n))
        ]
        for key, n in sizes.items()
    }


@pytest.fixture(scope="module")
def rows(spark, sequences):
    records = [(key, *point) for key, points in sequences.items() for point in points]
    return spark.createDataFrame(records, "key string, time long, value long")


@pytest.mark.parametrize("width", [1, 7, 1_000])
def test_finds_runs_across_blocks(rows, sequences, width):
    expected = set()
    for key, points in sequences.items():
        breaks = [0] + [b[0] - a[0] > 3 or a[1] != b[1] for a, b in pairwise(points)]
        run_ids = dict(zip(points, accumulate(breaks)))
        runs = [[time for time, _ in run] for _, run in groupby(points, run_ids.get)]
        for prev_run, run, next_run in zip([[None], *runs], runs, [*runs[1:], [None]]):
            expected.add((key, run[0], run[-1], prev_run[-1], next_run[0], sum(run)))
    runs_df = (
        RunSpec(["key"], width, 3, ["value"], ["time"])
        .find(as_spans(rows, "time"))
        .drop("value")
    )
    assert sorted(map(tuple, runs_df.collect()), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("width", [1, 7])
def test_running_sums_and_consecutive_pairs(rows, sequences, width):
    block = floor(col("time") / width)
    totals_df = blocks.accumulate(
        rows, ["key"], ["time"], block, F.sum, total=col("value")
    )
    assert {(row.key, row.time): row.total_before for row in totals_df.collect()} == {
        (key, time): sum(value for _, value in points[:n]) if n else None
        for key, points in sequences.items()
        for n, (time, _) in enumerate(points)
    }
    pairs_df = blocks.consecutive_pairs(rows.union(rows), ["key"], "time", width).drop(
        "block"
    )
    expected = [
        (key, a[0], b[0])
        for key, points in sequences.items()
        for a, b in pairwise(points)
    ]
    assert sorted(map(tuple, pairs_df.collect()), key=str) == sorted(expected, key=str)


def test_splits_only_oversized_blocks_and_preserves_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_SMALL_GROUP", 100)
    times_by_key = {
        "dense": [-(2**63), *range(-1_500, 1_500), 2**63 - 1],
        None: [5, 900, 70_000],
    }
    records = [(key, time) for key, times in times_by_key.items() for time in times] + [
        (None, 5)
    ] * 500
    df = spark.createDataFrame(records, "key string, time long")
    actual = blocks.consecutive_arrays(df, ["key"], "time", 2**20).collect()
    assert max(len(row.earlier) for row in actual) <= 100
    assert [row.earlier for row in actual if row.key is None] == [[5, 900]]
    pairs = [pair for row in actual if row.key for pair in zip(row.earlier, row.later)]
    assert sorted(pairs) == list(pairwise(times_by_key["dense"]))


def test_block_overlap_includes_exactly_the_rows_in_range(spark):
    df = blocks.with_block_overlap(
        spark.range(-20, 20), before=3, after=2, position="id", width=10
    )
    block_rows = df.filter("block = -1").orderBy("id").collect()
    assert [row.id for row in block_rows] == list(range(-13, 2))
    assert [row.id for row in block_rows if row.is_own] == list(range(-10, 0))


def test_map_blocks_passes_complete_sorted_blocks_across_arrow_batches(spark):
    def summarize_block(block):
        in_order = bool((np.diff(block["sensor_time"].to_numpy()) > 0).all())
        return pa.table({"n": [len(block)], "in_order": [in_order]})

    samples_df = spark.range(40_000).select(
        (col("id") % 2).cast("string").alias("session_id"),
        floor(greatest("id", lit(34_999)) / 100).alias("block"),
        (-col("id")).alias("sensor_time"),
    )
    summary_df = blocks.map_blocks(
        samples_df, summarize_block, "n long, in_order boolean"
    )
    assert sorted(summary_df.collect()) == [(50, True)] * 100 + [(17_500, True)] * 2


def test_histogram_ranks_handle_full_float_range_and_skew(spark):
    rng = np.random.default_rng(4)
    wide_range = rng.choice([-1, 1], 400) * 10 ** rng.uniform(-45, 38, 400)
    values = sorted(
        np.float32([*wide_range, *rng.normal(9.8, 1e-4, 300), *[0.0] * 300]).tolist()
    )
    df = spark.createDataFrame(
        [("k", value) for value in values], "key string, value double"
    )
    targets = {
        f"p{percent}": ranks.percentile(percent)
        for percent in (1, 15, 30, 50, 70, 99, 100)
    }
    actual = ranks.ranks_by_histogram(df, ["key"], targets, ranks.float_bin()).first()
    assert [actual[name] for name in targets] == [
        values[int(name[1:]) * 10 - 1] for name in targets
    ]


@pytest.mark.parametrize("max_gathered", [999, 1_000])
def test_counts_steps_in_continuous_peaks_across_blocks(
    spark, monkeypatch, max_gathered
):
    monkeypatch.setattr(blocks, "TIME_BLOCK", 300 * MILLISECOND)
    monkeypatch.setattr(joins, "MAX_SMALL_GROUP", max_gathered)
    rng = random.Random(8)
    times = list(
        accumulate(rng.choice([25, 50, 75]) * MILLISECOND for _ in range(2_001))
    )
    samples = [("s", time, 2.0 * (n % 2)) for n, time in enumerate(times)]
    step_times = [times[1]]
    for time in times[1::2]:
        if time - step_times[-1] >= 350 * MILLISECOND:
            step_times.append(time)
    df = spark.createDataFrame(samples, ["session_id", "sensor_time", "magnitude"])
    assert steps.step_counts(df).first() == (
        "s",
        2_001,
        1_000,
        len(step_times),
        step_times[0],
        step_times[-1],
    )
