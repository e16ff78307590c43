"""Geometry for nearest-neighbour search: spatial partitioning into cells and per-cell search."""

import math

import numpy as np

DISTANCE_BATCH_SIZE = 2**20


def assign_cells(points: np.ndarray, sample: np.ndarray, depth: int) -> np.ndarray:
    """Assign each point to a leaf cell of a k-d tree of the given depth, built from ``sample``.

    Each node is split at the median of the axis with the largest interquartile range.
    """
    cell_ids = np.zeros(len(points), np.int64)
    if not len(sample):
        return cell_ids
    # Sort the sample so that every task builds the same tree from it.
    sample = np.unique(sample, axis=0)
    n_used = max(len(sample) >> depth, 1) << depth
    nodes = sample[None, np.arange(n_used) * len(sample) // n_used]
    for _ in range(depth):
        quartiles = np.percentile(nodes, [25, 75], axis=1)
        axes = (quartiles[1] - quartiles[0]).argmax(axis=1)
        coords = np.take_along_axis(nodes, axes[:, None, None], axis=2)
        medians = np.median(coords, axis=(1, 2))
        cell_ids = 2 * cell_ids + (
            points[np.arange(len(points)), axes[cell_ids]] > medians[cell_ids]
        )
        nodes = np.take_along_axis(nodes, coords.argsort(axis=1), axis=1)
        nodes = nodes.reshape(2 * len(nodes), -1, sample.shape[1])
    return cell_ids


def box_distances(
    points: np.ndarray, lower_bounds: np.ndarray, upper_bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum and maximum distance from each point to each bounding box."""
    min_sq_dist, max_sq_dist = np.zeros((2, len(points), len(lower_bounds)))
    for coords, low, high in zip(points.T[:, :, None], lower_bounds.T, upper_bounds.T):
        min_sq_dist += (coords - coords.clip(low, high)) ** 2
        max_sq_dist += np.maximum(coords - low, high - coords) ** 2
    return np.sqrt(min_sq_dist), np.sqrt(max_sq_dist)


def knn_excluding_same_owner(
    points: np.ndarray,
    owners: np.ndarray,
    candidates: np.ndarray,
    candidate_owners: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices and distances of each point's ``k`` nearest candidates from other owners.

    Distances are in ascending order, padded with infinity if fewer than ``k`` candidates qualify.
    """
    indices = np.zeros((len(points), k), np.int64)
    distances = np.full((len(points), k), np.inf)
    if not len(points) or not len(candidates):
        return indices, distances
    # Centring keeps the squared norms small, which limits floating-point cancellation.
    centre = np.median(candidates, axis=0)
    points = points - centre
    candidates = candidates - centre
    half_sq_norms = (candidates * candidates).sum(axis=1) / 2
    n_batches = math.ceil(len(points) * len(candidates) / DISTANCE_BATCH_SIZE)
    for rows in np.array_split(np.arange(len(points)), n_batches):
        scores = half_sq_norms - points[rows] @ candidates.T
        scores[owners[rows, None] == candidate_owners] = np.inf
        for rank in range(k):
            nearest = np.arange(len(rows)), scores.argmin(axis=1)
            exact_distances = np.linalg.norm(
                points[rows] - candidates[nearest[1]], axis=1
            )
            indices[rows, rank] = nearest[1]
            distances[rows, rank] = np.where(
                np.isinf(scores[nearest]), np.inf, exact_distances
            )
            scores[nearest] = np.inf
    return indices, distances
