"""Helpers for groups, runs and ranges in flat NumPy arrays, used on one chunk within a task."""

import numpy as np


def offsets(counts: np.ndarray) -> np.ndarray:
    """Return each group's start offset, the exclusive prefix sum of ``counts``."""
    return np.cumsum(counts) - counts


def ranges(counts: np.ndarray, starts: np.ndarray | int = 0) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each pair of ``starts`` and ``counts``."""
    return np.arange(counts.sum()) + np.repeat(starts - offsets(counts), counts)


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking positions covered by any of the half-open ranges."""
    deltas = np.zeros(size + 1, np.int32)
    np.add.at(deltas, np.minimum(starts, size), np.int32(1))
    np.add.at(deltas, np.minimum(ends, size), np.int32(-1))
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that differ from the previous row in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def run_start_indices(is_start: np.ndarray) -> np.ndarray:
    """Return the index at which each row's run starts."""
    return np.flatnonzero(is_start)[np.cumsum(is_start) - 1]


def find_duplicate_rows(hashes: np.ndarray, *sort_keys: np.ndarray) -> np.ndarray:
    """Return the indices of rows with a duplicate hash, sorted by hash, ``sort_keys`` and index.

    Most hashes are unique. Directly sorting their low bits, packed with the row index, finds the
    duplicates at a fraction of the cost of an argsort.
    """
    index_bits = len(hashes).bit_length()
    packed = np.sort(
        hashes.view(np.uint64) << index_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    indices = (
        packed[_has_equal_neighbour(packed >> index_bits)] & (2**index_bits - 1)
    ).view(np.int64)
    indices = indices[
        np.lexsort([column[indices] for column in (*reversed(sort_keys), hashes)])
    ]
    return indices[_has_equal_neighbour(hashes[indices])]


def _has_equal_neighbour(sorted_values: np.ndarray) -> np.ndarray:
    equals_previous = ~run_starts(sorted_values)
    return equals_previous | np.roll(equals_previous, -1)
