"""Forecast the next point of each chart series from the previous three.

The forecast is the previous value plus a learned weighted sum of the two earlier values'
differences from it. Differencing makes the model robust to level shifts after training.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    posexplode,
    try_divide,
    when,
)

from motionlake.functions.clock import add_seconds
from motionlake.functions.geometry import dot, symmetric_matrix
from motionlake.operators.readings import all_not_null
from motionlake.operators.series import SERIES_KEY
from motionlake.schemas import WINDOW_SECONDS

# The target value, followed by its lags of one, two and three windows.
LAGS = ("actual", "previous", "second_previous", "third_previous")
# Strength of the prior shared by all series, as an equivalent number of per-series examples.
SHRINKAGE_WEIGHT = 50
RIDGE_PENALTY = 1e-6


@dataclass(frozen=True)
class Forecaster:
    """Autoregressive model with two weights per series and fallback weights for unseen series."""

    weights: dict[str, list[float]]
    shared_weights: list[float]

    def forecast(self) -> Column:
        """Return the forecast for a row of lag features."""
        series_weights = [
            when(_series_name() == name, lit(pair))
            for name, pair in self.weights.items()
        ]
        weights = coalesce(*series_weights, lit(self.shared_weights))
        return col("previous") + dot(_lag_differences()[1:], [weights[0], weights[1]])


def build_lag_features(points: DataFrame) -> DataFrame:
    """Return each finite point that directly follows three others, with their values as lags."""
    target_times = array(
        *[add_seconds("startdate", lag * WINDOW_SECONDS) for lag in range(len(LAGS))]
    )
    lagged = points.select(
        *SERIES_KEY, "value", posexplode(target_times).alias("lag", "startdate")
    )
    lag_columns = [
        F.max(when(col("lag") == i, col("value"))).alias(name)
        for i, name in enumerate(LAGS)
    ]
    return (
        lagged.groupBy(*SERIES_KEY, "startdate")
        .agg(*lag_columns)
        .filter(all_not_null(*LAGS))
    )


def fit_forecaster(examples: DataFrame) -> Forecaster:
    """Fit least squares from per-series moments, shrinking short series towards the pooled fit."""
    gram_matrix = symmetric_matrix(_lag_differences(), lambda a, b: F.sum(a * b))
    moments = {}
    for name, n_examples, sums in (
        examples.groupBy(_series_name()).agg(count("*"), gram_matrix).collect()
    ):
        matrix = np.reshape(sums, (3, 3))
        if 0 < matrix.trace() < np.inf:
            moments[name] = n_examples * matrix / matrix.trace()
    if not moments:
        return Forecaster({}, [0.0, 0.0])
    pooled = sum(moments[name] for name in sorted(moments))
    prior = SHRINKAGE_WEIGHT * pooled / pooled.trace()
    return Forecaster(
        {
            name: _solve_ridge(series_moments + prior)
            for name, series_moments in moments.items()
        },
        _solve_ridge(pooled),
    )


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compare each series' squared error with a naive baseline that repeats the previous value."""
    error = F.sum((col("forecast") - col("actual")) ** 2)
    naive_error = F.sum((col("previous") - col("actual")) ** 2)
    return forecasts.groupBy(*SERIES_KEY).agg(
        count("*").alias("n_cases"),
        error.alias("squared_error"),
        naive_error.alias("naive_squared_error"),
        try_divide(error, naive_error).alias("error_ratio"),
    )


def _series_name() -> Column:
    return concat_ws(".", *SERIES_KEY)


def _lag_differences() -> list[Column]:
    """Return the target and the two predictors, each minus the previous value."""
    return [col(name) - col("previous") for name in LAGS if name != "previous"]


def _solve_ridge(moments: np.ndarray) -> list[float]:
    return (
        np.linalg.solve(moments[1:, 1:] + RIDGE_PENALTY * np.eye(2), moments[0, 1:])
        .round(9)
        .tolist()
    )
