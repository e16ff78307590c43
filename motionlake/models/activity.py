"""Classify activities, such as walking or driving, from accelerometer readings.

Two orientation-invariant features separate the activities: the intensity of motion while the phone
is moving, and how concentrated that motion is along one direction. Both use integer sums, so they
are independent of partitioning and micro-batch boundaries. The classifier is linear discriminant
analysis (LDA), which can be fitted using only aggregations.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    lit,
    log,
    max_by,
    right,
    rint,
    struct,
    try_divide,
    when,
)

from motionlake.common.joins import KeyedAggregate
from motionlake.functions.clock import SECONDS_PER, event_period, floor_time
from motionlake.functions.columns import sum_columns, is_finite
from motionlake.functions.geometry import dot, symmetric_matrix, vector
from motionlake.operators.motion import MIN_WINDOW_SAMPLES, MOTION_WINDOW_KEY
from motionlake.operators.readings import (
    all_not_null,
    is_sensor,
    magnitude,
    sensor_samples,
)
from motionlake.schemas import ACCELEROMETER, AXES, WINDOW_SECONDS

FEATURES = ("intensity", "directedness")
HELD_OUT_SUFFIXES = ("0", "1", "2", "3")

# Magnitudes in m/s2: below the first is stationary, above the second is an impact or sensor fault.
MOVING_THRESHOLD = 0.25
MAX_PLAUSIBLE_INTENSITY = 15.0
# To ignore brief spikes, movement requires this fraction of the samples plus a fixed minimum.
MIN_MOVING_FRACTION = 0.05
MIN_MOVING_SAMPLES = 3
# Products are multiplied by this scale and summed as integers.
FIXED_POINT_SCALE = 2**14
# Added to each feature's variance so that very small training sets can still be fitted.
RIDGE_PENALTY = 1e-4
# Limit label cardinality: tags are user-supplied, and each activity adds a term to the model.
MAX_LABELS = 256


@dataclass(frozen=True)
class ActivityModel:
    """Linear classifier that predicts the label with the highest score."""

    labels: list[str]
    weights: list[list[float]]
    intercepts: list[float]

    def prediction(self) -> Column:
        """Return the most likely label for a feature row, or null if the model has no labels."""
        scores = [
            struct(
                (dot(vector(FEATURES), weights) + intercept).alias("score"), lit(label)
            )
            for label, weights, intercept in zip(
                self.labels, self.weights, self.intercepts
            )
        ]
        return array_max(array(*scores))["col2"] if scores else lit(None).cast("string")


def is_held_out() -> Column:
    """Return true for sessions in the holdout set: about a quarter, given random session ids."""
    return right("session_id", lit(1)).isin(*HELD_OUT_SUFFIXES)


def get_latest_labels(tags: DataFrame) -> DataFrame:
    """Return the latest non-null activity tag of each session as ``label``."""
    latest_label = max_by("activity", "label_id").alias("label")
    return tags.filter(all_not_null("activity")).groupBy("session_id").agg(latest_label)


def session_features(readings: DataFrame) -> DataFrame:
    """Compute accelerometer features per session."""
    return _extract_features(sensor_samples(readings, ACCELEROMETER), ["session_id"])


def window_features(readings: DataFrame) -> DataFrame:
    """Compute features per session and window, in batch or streaming, without deduplicating."""
    is_valid = (
        is_sensor(ACCELEROMETER)
        & all_not_null("session_id", "sensor_time")
        & is_finite(*AXES)
    )
    samples = readings.filter(is_valid).withColumn(
        "startdate", event_period(WINDOW_SECONDS)
    )
    return _extract_features(samples, MOTION_WINDOW_KEY).filter(
        col("n_rows") >= MIN_WINDOW_SAMPLES
    )


def build_labelled_windows(readings: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the window features of tagged sessions, joined with the session's label."""
    hour = floor_time("startdate", SECONDS_PER["hour"])
    return KeyedAggregate(labels, ["session_id"]).join_to(
        window_features(readings), hour
    )


def train(examples: DataFrame) -> ActivityModel:
    """Train on the feature rows that have a ``label`` and are not held out.

    Labels are noisy: some tags are wrong, and active sessions include pauses. The model is
    therefore refitted without the examples that the initial fit misclassifies.
    """
    training_set = examples.filter(all_not_null("label") & ~is_held_out())
    initial_model = _fit(training_set)
    refitted_model = _fit(
        training_set.filter(initial_model.prediction() == col("label"))
    )
    return (
        refitted_model
        if refitted_model.labels == initial_model.labels
        else initial_model
    )


def compute_holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute holdout accuracy per ``label``, plus an overall row with a null label."""
    return (
        predictions.filter(all_not_null("label") & is_held_out())
        .withColumn("is_right", col("predicted").eqNullSafe(col("label")).cast("int"))
        .rollup("label")
        .agg(count("*").alias("n_held_out"), avg("is_right").alias("accuracy"))
    )


def _extract_features(samples: DataFrame, keys: Sequence[str]) -> DataFrame:
    accel = col("magnitude")
    is_plausible = accel < MAX_PLAUSIBLE_INTENSITY
    is_moving = is_plausible & (accel > MOVING_THRESHOLD)

    def sum_fixed_point(product: Column, condition: Column) -> Column:
        scaled = when(
            condition, rint(product * FIXED_POINT_SCALE).cast("long")
        ).otherwise(0)
        return F.sum(scaled) / FIXED_POINT_SCALE

    n_rows = count("*")
    n_moving = count_if(is_moving)
    energy = when(
        n_moving >= n_rows * MIN_MOVING_FRACTION + MIN_MOVING_SAMPLES,
        sum_fixed_point(accel * accel, is_moving) / n_moving,
    ).otherwise(sum_fixed_point(accel * accel, accel <= MOVING_THRESHOLD) / n_rows)
    # Directedness is the squared Frobenius norm of the second-moment matrix over its squared trace:
    # 1/3 for isotropic motion and 1 for motion along a line, regardless of orientation.
    axes = vector(AXES)
    moments = {
        (i, j): sum_fixed_point(axes[i] * axes[j], is_plausible)
        for i, j in combinations_with_replacement(range(3), 2)
    }
    squared_norm = sum_columns(
        moment * moment * (1 if i == j else 2) for (i, j), moment in moments.items()
    )
    trace = sum_columns(moments[i, i] for i in range(3))
    return (
        samples.withColumn("magnitude", magnitude())
        .groupBy(*keys)
        .agg(
            n_rows.alias("n_rows"),
            (log(energy + 1 / FIXED_POINT_SCALE) / 2).alias("intensity"),
            coalesce(try_divide(squared_norm, trace * trace), lit(1 / 3)).alias(
                "directedness"
            ),
        )
    )


def _fit(training_set: DataFrame) -> ActivityModel:
    """Fit the LDA coefficients from each label's count, mean and covariance."""
    features = vector(FEATURES)
    moments = training_set.groupBy("label").agg(
        count("*"), array(*map(avg, features)), symmetric_matrix(features, covar_pop)
    )
    class_stats = sorted(moments.take(MAX_LABELS + 1))
    if len(class_stats) > MAX_LABELS:
        raise ValueError(
            f"the tags name more than {MAX_LABELS} activities: group them first"
        )
    if not class_stats:
        return ActivityModel([], [], [])
    labels, counts, means, covariances = map(np.array, zip(*class_stats))
    pooled_cov = np.average(covariances, axis=0, weights=counts).reshape(
        len(FEATURES), -1
    )
    weights = np.linalg.solve(
        pooled_cov + RIDGE_PENALTY * np.eye(len(FEATURES)), means.T
    ).T
    intercepts = -(weights * means).sum(axis=1) / 2
    # Round off floating-point noise, which depends on Spark's summation order.
    return ActivityModel(
        labels.tolist(), weights.round(6).tolist(), intercepts.round(6).tolist()
    )
