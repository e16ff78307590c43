"""Classify the activity in each window of a stream of readings."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from motionlake.models.activity import ActivityModel, window_features
from motionlake.models.store import load_model
from motionlake.operators.motion import MOTION_WINDOW_KEY
from motionlake.sources.batch_log import BatchLog
from motionlake.streaming.runner import start_foreach_batch


def start_activity_scoring(
    readings: DataFrame,
    model_path: str,
    path: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Append a prediction for each window updated by a micro-batch, superseding earlier ones.

    Window state is just a few running sums, so late data can update it without retaining raw rows.
    """
    spark = readings.sparkSession
    model = load_model(spark, model_path, ActivityModel)
    prediction_log = BatchLog(spark, path)
    predictions = window_features(readings).select(
        *MOTION_WINDOW_KEY, "n_rows", model.prediction().alias("predicted")
    )
    return start_foreach_batch(
        predictions, prediction_log.append, [prediction_log], checkpoint, every
    )
