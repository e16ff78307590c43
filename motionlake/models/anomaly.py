"""Score motion windows by their Mahalanobis distance from the fleet-wide baseline."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    lit,
    log1p,
    stddev_pop,
)

from motionlake.functions.clock import event_period
from motionlake.functions.geometry import dot, subtract, symmetric_matrix, vector
from motionlake.operators.motion import MIN_WINDOW_SAMPLES, MOTION_WINDOW_KEY
from motionlake.schemas import AXES, WINDOW_SECONDS

FEATURES = ("spread_x", "spread_y", "spread_z")
# The 99.9th percentile of a chi-squared distribution with three degrees of freedom.
ANOMALY_THRESHOLD = 16.27
# Below this variance in any direction, the covariance is near-singular and distances are meaningless.
MIN_VARIANCE = 1e-9


@dataclass(frozen=True)
class MotionBaseline:
    """The mean and the row-major population covariance of the features."""

    mean: list[float]
    covariance: list[float]

    def score(self) -> Column:
        """Return a row's squared Mahalanobis distance, or null if the model is degenerate."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            np.reshape(self.covariance, (len(FEATURES), -1))
        )
        if eigenvalues[0] < MIN_VARIANCE:
            return lit(None).cast("double")
        deviation = subtract(vector(FEATURES), self.mean)
        whitened = [
            dot(deviation, row)
            for row in (eigenvectors / np.sqrt(eigenvalues)).T.tolist()
        ]
        return dot(whitened, whitened)


def extract_spread_features(samples: DataFrame) -> DataFrame:
    """Compute ln(1 + standard deviation) per axis for each window of acceleration samples."""
    spreads = [
        log1p(stddev_pop(axis)).alias(name) for axis, name in zip(AXES, FEATURES)
    ]
    return (
        samples.groupBy("session_id", event_period(WINDOW_SECONDS).alias("startdate"))
        .agg(count("*").alias("n_samples"), *spreads)
        .filter(col("n_samples") >= MIN_WINDOW_SAMPLES)
    )


def fit_motion_baseline(features: DataFrame) -> MotionBaseline:
    """Fit the baseline in a single aggregation, weighting all windows equally."""
    columns = vector(FEATURES)
    moments = features.agg(
        array(*map(avg, columns)), symmetric_matrix(columns, covar_pop)
    )
    return MotionBaseline(
        *[[value or 0.0 for value in values] for values in moments.first()]
    )


def score_windows(features: DataFrame, model: MotionBaseline) -> DataFrame:
    """Return each window with its ``score`` and an ``anomalous`` flag."""
    scored = features.select(
        *MOTION_WINDOW_KEY, "n_samples", model.score().alias("score")
    )
    return scored.withColumn("anomalous", col("score") > ANOMALY_THRESHOLD)
