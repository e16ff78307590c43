"""Jobs that fit a model, save it to an output directory as ``model.json``, and apply it.

Models that can be evaluated also get a JSON Lines ``report`` in the same directory. Outputs are never
overwritten, so each run needs its own directory.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from motionlake.common.workspace import materialize
from motionlake.models import activity, anomaly, forecast, intensity
from motionlake.models.store import save_model
from motionlake.operators import series
from motionlake.operators.readings import acceleration_samples


def model_path(folder: str) -> str:
    """Return the path of the model file in ``folder``."""
    return f"{folder}/model.json"


def classify_sessions(readings: DataFrame, tags: DataFrame, folder: str) -> DataFrame:
    """Return each session's label and predicted activity, and write a holdout accuracy report."""
    features = activity.session_features(readings)
    labels = activity.get_latest_labels(tags)
    examples = materialize(
        features.join(labels, "session_id", "left"), "session-features"
    )
    return _train_and_test(examples, folder).select(
        "session_id", "label", activity.is_held_out().alias("held_out"), "predicted"
    )


def train_window_classifier(
    readings: DataFrame, tags: DataFrame, folder: str
) -> DataFrame:
    """Train the model for streaming inference and return the labelled windows with predictions."""
    examples = activity.build_labelled_windows(
        readings, activity.get_latest_labels(tags)
    )
    return _train_and_test(materialize(examples, "window-features"), folder)


def cluster_windows(readings: DataFrame, folder: str) -> DataFrame:
    """Cluster motion windows by intensity and return each with its features and ``cluster``."""
    samples = acceleration_samples(readings)
    features = materialize(intensity.extract_intensity_features(samples), "intensities")
    model = intensity.fit_intensity_model(features)
    save_model(readings.sparkSession, model_path(folder), model)
    return features.withColumn("cluster", model.nearest())


def score_anomalies(readings: DataFrame, folder: str) -> DataFrame:
    """Return each motion window with its anomaly score relative to the fleet baseline."""
    features = materialize(
        anomaly.extract_spread_features(acceleration_samples(readings)), "spreads"
    )
    model = anomaly.fit_motion_baseline(features)
    save_model(readings.sparkSession, model_path(folder), model)
    return anomaly.score_windows(features, model)


def forecast_series(
    changelog: DataFrame, test_start: datetime, folder: str
) -> DataFrame:
    """Train on points before ``test_start``, forecast the rest and write a forecast error report."""
    examples = materialize(
        forecast.build_lag_features(series.get_finite_history(changelog)), "cases"
    )
    is_test = col("startdate") >= lit(test_start)
    model = forecast.fit_forecaster(examples.filter(~is_test))
    save_model(changelog.sparkSession, model_path(folder), model)
    forecasts = examples.filter(is_test).select(
        *series.SERIES_KEY,
        "startdate",
        "actual",
        "previous",
        model.forecast().alias("forecast"),
    )
    forecast.compute_forecast_errors(forecasts).write.json(f"{folder}/report")
    return forecasts


def _train_and_test(examples: DataFrame, folder: str) -> DataFrame:
    model = activity.train(examples)
    save_model(examples.sparkSession, model_path(folder), model)
    predictions = examples.withColumn("predicted", model.prediction())
    activity.compute_holdout_accuracy(predictions).write.json(f"{folder}/report")
    return predictions
