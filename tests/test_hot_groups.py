"""Query plans for skewed groups and aggregates too large to broadcast leave results unchanged."""

import pytest
from pyspark.sql.functions import col, lit

from motionlake.common import joins
from motionlake.functions.clock import SECOND
from motionlake.operators.motion import detect_falls
from motionlake.operators.steps import step_counts
from motionlake.plans.catalogue import all_queries


def test_keys_over_byte_limit_are_not_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_TEXT_BYTES", 1_000)
    for length, is_small in ((250, True), (251, False)):
        keys_df = spark.createDataFrame(
            [("é" * length,), ("ü" * length,), (None,)], "key string"
        )
        assert joins.KeyedAggregate(keys_df, ["key"]).is_small == is_small


def test_fall_detection_avoids_row_explosion_on_dense_impacts(spark):
    interval = SECOND // 50_000
    readings_df = spark.range(200_000).select(
        col("id").alias("reading_id"),
        *[lit("faulty").alias(name) for name in ("session_id", "device_id")],
        lit("accelerometer").alias("sensor_name"),
        (col("id") * interval).alias("sensor_time"),
        *[lit(50.0).cast("float").alias(f"{axis}_value") for axis in "xyz"],
    )
    falls = detect_falls(readings_df, min_samples=1, still_below=100.0).toArrow()
    assert dict(
        zip(falls["impact_time"].to_pylist(), falls["n_after"].to_pylist())
    ) == {n * interval: min(100_000, 149_999 - n) for n in range(149_999)}


def test_step_counts_avoid_row_explosion_on_dense_peaks(spark):
    interval = SECOND // 10_000
    samples_df = spark.range(700_000).select(
        lit("shared by many phones").alias("session_id"),
        (col("id") * interval).alias("sensor_time"),
        (col("id") % 2 * 2.0).alias("magnitude"),
    )
    last_step_time = interval + 199 * 3_500 * interval
    assert step_counts(samples_df).first()[1:] == (
        700_000,
        349_999,
        200,
        interval,
        last_step_time,
    )
