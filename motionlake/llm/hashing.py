"""Vectorized hashing of words and word windows for a batch of texts within a task."""

import numpy as np

from motionlake.llm.arrays import ranges

# The multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    values = values.view(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of 64-bit word hashes for all texts, and each text's word count."""
    data = b" ".join([b"", *texts, b" " * 8])
    chars = np.frombuffer(data, np.uint8)
    is_whitespace = (chars == 0x20) | ((chars >= 0x09) & (chars <= 0x0D))
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts = boundaries[0::2]
    sizes = boundaries[1::2] - boundaries[0::2]
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    hashes = mix64(uint64_view[starts] & _BYTE_MASKS[np.minimum(sizes, 8)])
    long_words = np.flatnonzero(sizes > 8)
    n_extra_blocks = (sizes[long_words] - 1) // 8
    word_idx = np.repeat(long_words, n_extra_blocks)
    offset = 8 * ranges(n_extra_blocks, 1)
    blocks = (
        uint64_view[starts[word_idx] + offset]
        & _BYTE_MASKS[np.minimum(sizes[word_idx] - offset, 8)]
    )
    np.add.at(hashes, word_idx, mix64(blocks ^ mix64(offset)))

    text_ends = np.cumsum([len(text) + 1 for text in texts], dtype=np.int64)
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    return mix64(hashes + sizes.view(np.uint64)), counts


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return one hash per sliding window of ``width`` consecutive hashes."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)
