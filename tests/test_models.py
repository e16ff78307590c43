"""Tests for model reproducibility and accuracy on held-out data."""

from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from motionlake.models import activity, anomaly, forecast, intensity
from motionlake.models.store import load_model, save_model
from motionlake.plans.learning import queries as learning
from motionlake.sources.tables import read_table
from tests import brute_force as plain
from tests.builders import read_rows, write_tables
from tests.compare import as_dicts, assert_same_rows


@pytest.fixture(scope="module")
def large_dir(data_root):
    return str(data_root / "sf0.1")


def test_activity_classifier_is_accurate_on_held_out_sessions(spark, large_dir):
    rows = learning.activity_model_accuracy(spark, large_dir).collect()
    report = {row.label: row for row in rows}
    assert report[None].n_held_out >= 100
    assert report[None].accuracy >= 0.9
    assert len(report) == 6 and all(row.accuracy >= 0.75 for row in report.values())


def test_predicts_training_label_for_every_session_with_accelerometer_data(
    spark, any_dir
):
    predictions = learning.classify_session_activity(spark, any_dir).collect()
    samples = plain.accelerometer_samples(read_rows(any_dir, "sensor_readings"))
    session_ids = {row["session_id"] for row in samples}
    label_rows = sorted(
        read_rows(any_dir, "session_labels"), key=lambda row: row["label_id"]
    )
    labels = {
        row["session_id"]: row["activity"] for row in label_rows if row["activity"]
    }
    assert sorted(row.session_id for row in predictions) == sorted(session_ids)
    for row in predictions:
        assert row.label == labels.get(row.session_id)
        assert row.held_out == (row.session_id[-1] in "0123")
        assert row.predicted in {
            other.label for other in predictions if not other.held_out
        } - {None}


def test_held_out_labels_and_duplicate_rows_do_not_affect_predictions(
    spark, data_dir, tmp_path
):
    readings = read_rows(data_dir, "sensor_readings")
    label_rows = read_rows(data_dir, "session_labels")
    modified_labels = [
        r | {"activity": "flying"} if r["session_id"][-1] in "0123" else r
        for r in label_rows
    ]
    modified_dir = write_tables(
        tmp_path,
        sensor_readings=readings[::-1] + readings[::7],
        session_labels=modified_labels,
    )
    assert_same_rows(
        learning.classify_session_activity(spark, modified_dir).drop("label"),
        learning.classify_session_activity(spark, data_dir).drop("label"),
    )


def test_predictions_are_null_without_labels(spark, odd_dir, tmp_path):
    readings = read_rows(odd_dir, "sensor_readings")
    unlabelled_dir = write_tables(tmp_path, sensor_readings=readings, session_labels=[])
    for query in (learning.classify_session_activity, learning.stream_activity_scoring):
        assert {row.predicted for row in query(spark, unlabelled_dir).collect()} == {
            None
        }


def test_streaming_window_predictions_are_accurate_on_held_out_sessions(
    spark, large_dir
):
    labels_df = activity.get_latest_labels(
        read_table(spark, large_dir, "session_labels")
    )
    scored_df = learning.stream_activity_scoring(spark, large_dir).join(
        labels_df, "session_id"
    )
    is_correct = (col("predicted") == col("label")).cast("int")
    accuracies = (
        scored_df.filter("held_out")
        .groupBy("session_id")
        .agg(avg(is_correct))
        .collect()
    )
    assert len(accuracies) >= 100
    assert np.mean([accuracy for _, accuracy in accuracies]) >= 0.8


def test_intensity_clusters_are_compact_and_ordered(spark, data_dir):
    rows = as_dicts(learning.cluster_motion_windows(spark, data_dir))
    windows = plain.motion_windows(read_rows(data_dir, "sensor_readings"))
    assert len(rows) == len(windows)
    points = plain.to_matrix(rows, ["low", "middle", "high"])
    profiles = [
        plain.profile(windows[row["session_id"], row["startdate"]]) for row in rows
    ]
    assert points == pytest.approx(np.log1p(profiles)[:, [0, 4, 8]])

    clusters = np.array([row["cluster"] for row in rows])
    assert set(clusters) == {0, 1, 2, 3, 4}
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == clusters).mean() >= 0.99
    assert ((points - centroids[clusters]) ** 2).sum() <= 0.25 * points.var(
        axis=0
    ).sum() * len(points)
    assert list(centroids.sum(axis=1)) == sorted(centroids.sum(axis=1))


def test_intensity_model_does_not_depend_on_partitioning(spark, data_dir):
    features_df = learning.cluster_motion_windows(spark, data_dir).drop("cluster")
    repartitioned_df = features_df.repartition(7)
    coalesced_df = features_df.coalesce(1)
    assert intensity.fit_intensity_model(
        repartitioned_df
    ) == intensity.fit_intensity_model(coalesced_df)


def test_anomaly_scores_are_null_for_collinear_features(spark):
    features_df = spark.range(9).select(
        *[(col("id") / 10).alias(name) for name in anomaly.FEATURES]
    )
    scores_df = features_df.select(anomaly.fit_motion_baseline(features_df).score())
    assert {row[0] for row in scores_df.collect()} == {None}


def test_forecasts_cover_exactly_the_test_points_with_complete_lags(spark, data_dir):
    changelog = read_rows(data_dir, "sensor_metrics")
    step = timedelta(seconds=10)
    expected = [
        {"sensor_name": sensor, "series": series, "startdate": time}
        | {"actual": value, "previous": points[time - step]}
        for (sensor, series), points in plain.chart_points(changelog).items()
        for time, value in points.items()
        if time >= learning.FORECAST_TEST_FROM
        and all(time - lag * step in points for lag in (1, 2, 3))
    ]
    assert_same_rows(
        learning.forecast_sensor_series(spark, data_dir).drop("forecast"), expected
    )


def test_forecasts_outperform_naive_baseline(spark, large_dir):
    ratios = [
        row.error_ratio
        for row in learning.forecast_error_report(spark, large_dir).collect()
    ]
    assert len(ratios) == 19
    assert np.mean(ratios) <= 0.9


def test_forecasts_do_not_leak_future_data(spark, data_dir, tmp_path):
    changelog = read_rows(data_dir, "sensor_metrics")
    original_df = learning.forecast_sensor_series(spark, data_dir)
    times = sorted(original_df.toArrow()["startdate"].to_pylist())
    cutoff = times[len(times) // 2]
    modified_rows = [
        r | {"avg_x_value": 500.0} if r["startdate"] >= cutoff else r for r in changelog
    ]
    modified_df = learning.forecast_sensor_series(
        spark, write_tables(tmp_path, sensor_metrics=modified_rows)
    )
    forecasts_to_cutoff = [
        df.filter(col("startdate") <= cutoff).drop("actual")
        for df in (modified_df, original_df)
    ]
    assert_same_rows(*forecasts_to_cutoff)


def test_untrained_forecaster_falls_back_to_previous_value(spark):
    lags_df = spark.createDataFrame(
        [("gravity", "X", 4.0, 3.0, 2.0, 1.0)],
        ["sensor_name", "series", *forecast.LAGS],
    )
    assert (
        lags_df.select(forecast.fit_forecaster(lags_df.limit(0)).forecast()).first()[0]
        == 3
    )


def test_saved_model_round_trips_and_cannot_be_overwritten(spark, tmp_path):
    model = activity.ActivityModel(["läuft"], [[0.1 + 0.2, -1e-9]], [3.0])
    path = str(tmp_path / "models" / "activity.json")
    save_model(spark, path, model)
    with pytest.raises(FileExistsError):
        save_model(spark, path, activity.ActivityModel([], [], []))
    assert Path(path).is_file()
    assert load_model(spark, path, activity.ActivityModel) == model
