"""Select anchors for a sparse suffix array and scan a bucket of sorted suffixes for repeats."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np

from motionlake.llm.arrays import run_starts
from motionlake.llm.hashing import GOLDEN_GAMMA

_SLICE_SIZE = 2**16


def seed_bytes(min_bytes: int) -> int:
    """Return the seed length: the number of prefix bytes shared by the suffixes in a bucket."""
    return max(min_bytes * 8 // 25, 1)


def find_anchors(text: bytes, min_bytes: int) -> Iterator[np.ndarray]:
    """Yield a text's anchors as arrays with the rows start, size, offset, n_copies and seed.

    Every window of ``min_bytes`` is anchored at its minimizer (smallest seed hash), so identical
    windows have identical anchors regardless of position. The windows sharing an anchor form its
    context: ``size`` bytes from ``start``, with the anchor at ``offset``. Consecutive identical
    contexts in periodic text are collapsed into one anchor and counted in ``n_copies``.
    """
    byte_values = np.frombuffer(text, np.uint8)
    for chunk_start in range(0, len(text) - min_bytes + 1, _SLICE_SIZE):
        chunk = byte_values[chunk_start : chunk_start + _SLICE_SIZE + min_bytes - 1]
        seeds = _sliding_reduce(
            chunk * GOLDEN_GAMMA, seed_bytes(min_bytes), _append_hash
        )
        sort_keys = seeds >> 32 << 32 | np.arange(len(seeds), dtype=np.uint64)
        minimizers = _sliding_reduce(
            sort_keys, min_bytes - seed_bytes(min_bytes) + 1, _combine_min
        )
        starts = np.flatnonzero(run_starts(minimizers))
        positions = (minimizers[starts] & (2**32 - 1)).view(np.int64)
        sizes = np.diff(starts, append=len(minimizers)) + (min_bytes - 1)
        seeds = seeds[positions].view(np.int64)
        anchors = np.array(
            [
                starts + chunk_start,
                sizes,
                positions - starts,
                np.ones_like(starts),
                seeds,
            ]
        )
        yield (
            _collapse_duplicate_anchors(text, anchors)
            if (seeds[1:] == seeds[:-1]).any()
            else anchors
        )


def maximal_repeats(
    suffixes: Sequence[bytes], left_contexts: Sequence[bytes], min_bytes: int
) -> Iterator[tuple[int, int, list[int]]]:
    """Yield (left length, right length, suffix indices) per maximal repeat of ``min_bytes`` or more.

    ``suffixes`` must be sorted, and ``left_contexts`` holds the bytes before each, reversed. An LCP
    interval of the suffixes shares a right-maximal string. A second LCP scan extends all its
    subgroups to the left at once, until their contexts differ. A subgroup that can still be
    extended to the right is reported by a deeper interval instead.
    """
    for right_len, start, stop in lcp_intervals(suffixes):
        candidates = [
            row
            for row in range(start, stop)
            if len(left_contexts[row]) + right_len >= min_bytes
        ]
        candidates.sort(key=left_contexts.__getitem__)
        for left_len, low, high in lcp_intervals(
            [left_contexts[row] for row in candidates]
        ):
            if left_len + right_len >= min_bytes:
                group = candidates[low:high]
                if (
                    common_prefix_length(suffixes[min(group)], suffixes[max(group)])
                    == right_len
                ):
                    yield left_len, right_len, group


def lcp_intervals(sorted_strings: Sequence[bytes]) -> Iterator[tuple[int, int, int]]:
    """Yield the longest common prefix (LCP) intervals as (depth, start, stop), in post-order."""
    stack = [(-1, 0)]
    for stop in range(1, len(sorted_strings) + 1):
        lcp = (
            common_prefix_length(sorted_strings[stop - 1], sorted_strings[stop])
            if stop < len(sorted_strings)
            else -1
        )
        start = stop - 1
        while stack[-1][0] > lcp:
            depth, start = stack.pop()
            yield depth, start, stop
        if stack[-1][0] < lcp:
            stack.append((lcp, start))


def common_prefix_length(a: bytes, b: bytes) -> int:
    """Return the length of the longest common prefix of two byte strings."""
    size = min(len(a), len(b))
    difference = int.from_bytes(a[:size]) ^ int.from_bytes(b[:size])
    return size - (difference.bit_length() + 7) // 8


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered span in each pass."""
    span = 1
    while span < width:
        step = min(span, width - span)
        values = combine(values[:-step], values[step:], step)
        span += step
    return values


def _append_hash(earlier: np.ndarray, later: np.ndarray, step: int) -> np.ndarray:
    return earlier * np.uint64(pow(int(GOLDEN_GAMMA), step, 2**64)) + later


def _combine_min(earlier: np.ndarray, later: np.ndarray, _: int) -> np.ndarray:
    return np.minimum(earlier, later)


def _collapse_duplicate_anchors(text: bytes, anchors: np.ndarray) -> np.ndarray:
    starts, sizes, offsets, _, seeds = anchors
    is_run_start = run_starts(seeds, sizes, offsets)
    for row in np.flatnonzero(~is_run_start):
        context = text[starts[row] : starts[row] + sizes[row]]
        is_run_start[row] = not text.startswith(context, starts[row - 1])
    n_copies = np.diff(np.flatnonzero(is_run_start), append=len(is_run_start))
    return np.array(
        [
            starts[is_run_start],
            sizes[is_run_start],
            offsets[is_run_start],
            n_copies,
            seeds[is_run_start],
        ]
    )
