"""Sort windows of motion into levels of intensity with k-means, without labels."""

import math
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_min, array_position, col, log1p

from motionlake.functions.geometry import norm, subtract, vector
from motionlake.operators.motion import MOTION_WINDOW_KEY, compute_magnitude_profiles

# Each feature is ln(1 + magnitude) at a decile of the window.
FEATURE_DECILES = {"low": 1, "middle": 5, "high": 9}
WINDOWS_PER_TASK = 100_000
MIN_TASKS = 4
MAX_ITERATIONS = 50
SEED = 7


@dataclass(frozen=True)
class IntensityModel:
    """The centres of the levels, from the calmest to the most violent."""

    centres: list[list[float]]

    def nearest(self) -> Column:
        """The level of a row of features, counted from 0."""
        distances = [
            norm(subtract(vector(FEATURE_DECILES), centre)) for centre in self.centres
        ]
        distances = array(*distances).cast("array<double>")
        return (array_position(distances, array_min(distances)) - 1).cast("int")


def extract_intensity_features(samples: DataFrame) -> DataFrame:
    """The features of each window of acceleration samples."""
    features = [
        log1p(col("profile")[i]).alias(name) for i, name in enumerate(FEATURE_DECILES)
    ]
    profiles = compute_magnitude_profiles(samples, list(FEATURE_DECILES.values()))
    return profiles.select(*MOTION_WINDOW_KEY, *features)


def fit_intensity_model(features: DataFrame, n_levels: int = 5) -> IntensityModel:
    """Cluster the windows. The same windows give the same levels on any cluster."""
    n_windows = features.count()
    if not n_windows:
        return IntensityModel([])
    # The seeding draws rows by their place in their partition, so the layout is pinned down.
    n_tasks = max(MIN_TASKS, math.ceil(n_windows / WINDOWS_PER_TASK))
    points = (
        features.repartition(n_tasks, *MOTION_WINDOW_KEY)
        .sortWithinPartitions(*MOTION_WINDOW_KEY)
        .select(array_to_vector(array(*FEATURE_DECILES)).alias("features"))
    )
    fitted = KMeans(k=n_levels, seed=SEED, maxIter=MAX_ITERATIONS).fit(points)
    centres = [centre.round(9).tolist() for centre in fitted.clusterCenters()]
    return IntensityModel(sorted(centres, key=sum))
