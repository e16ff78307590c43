"""Tests for nearest-neighbour search correctness and recall, including deep trees and data skew."""

import numpy as np
import pyarrow as pa
import pytest

from motionlake.operators import neighbours
from tests.builders import at


def search(spark, sessions, points, recall=1.0):
    times = [at(10 * n) for n in range(len(points))]
    table = pa.table(
        {"session_id": sessions, "startdate": times, "profile": points.tolist()}
    )
    result = neighbours.similar_windows(
        spark.createDataFrame(table), recall=recall
    ).toArrow()
    result = result.sort_by(
        [("startdate", "ascending"), ("position", "ascending")]
    ).to_pandas()
    assert (result.neighbour_session_id != result.session_id).all()
    assert not result.duplicated(["startdate", "neighbour_startdate"]).any()
    return result.distance.tolist()


def brute_force_knn_distances(sessions, points):
    sessions = np.array(sessions)
    return [
        distance
        for session, point in zip(sessions, points)
        for distance in np.sort(
            np.linalg.norm(points[sessions != session] - point, axis=1)
        )[:3]
    ]


def test_matches_brute_force_with_skewed_sessions_and_profiles(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "WINDOWS_PER_CELL", 40)
    monkeypatch.setattr(neighbours, "SEARCHES_PER_TASK", 200)
    monkeypatch.setattr(neighbours, "LEVELS_PER_STEP", 4)
    rng = np.random.default_rng(5)
    typical_points = np.sort(rng.gamma(2, size=(900, 9)), axis=1)
    long_session_points = 30 + rng.normal(0, 0.01, size=(900, 9))
    identical_points = np.zeros((900, 9))
    points = np.concatenate(
        [
            typical_points,
            long_session_points,
            identical_points,
            np.full((1, 9), 17_000.0),
        ]
    )
    sessions = (
        [f"s{n % 200}" for n in range(900)]
        + ["long"] * 900
        + ["a"] * 897
        + list("bbcd")
    )
    assert search(spark, sessions, points) == pytest.approx(
        brute_force_knn_distances(sessions, points)
    )


@pytest.mark.parametrize(
    "sessions", [["a"] * 400 + ["b", "c"], ["a"] * 300, ["a", "b"]]
)
def test_returns_fewer_than_k_neighbours_only_if_fewer_exist(spark, sessions):
    points = np.random.default_rng(6).normal(size=(len(sessions), 9))
    assert search(spark, sessions, points) == pytest.approx(
        brute_force_knn_distances(sessions, points)
    )


def test_approximate_search_meets_recall_with_bounded_visits_as_data_grows(
    spark, monkeypatch
):
    original_visits = neighbours._KDTree.visits
    visits_per_window = []

    def record_visits(tree, assigned_df, reach):
        visits_df = original_visits(tree, assigned_df, reach)
        if reach < 1:
            visits_per_window.append(1 + visits_df.count() / assigned_df.count())
        return visits_df

    monkeypatch.setattr(neighbours._KDTree, "visits", record_visits)
    for n in (16_000, 128_000):
        points = np.sort(np.random.default_rng(n).gamma(2, size=(n, 9)), axis=1)
        distances = search(
            spark, [f"s{i}" for i in range(n)], points, neighbours.TARGET_RECALL
        )
        sample_indices = range(0, n, n // 400)
        kth_distances = [
            np.partition(np.linalg.norm(points - points[i], axis=1), 3)[3]
            for i in sample_indices
        ]
        assert (
            np.reshape(distances, (n, 3))[sample_indices].T
            <= 1.05 * np.array(kth_distances)
        ).mean() >= 0.9
    assert visits_per_window[1] < min(1.5 * visits_per_window[0], 2.5)
