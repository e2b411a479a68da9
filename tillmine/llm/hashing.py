"""Deterministic, platform-independent 64-bit hashes of words and sliding word windows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def splitmix64_mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def word_hashes(words: Sequence[bytes]) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of `width` words; the result is empty if there are fewer words."""
    n_windows = max(len(hashes) - width + 1, 0)
    windows = hashes[:n_windows]
    for offset in range(1, width):
        windows = (windows ^ (windows >> 29)) * GOLDEN_RATIO + hashes[
            offset : offset + n_windows
        ]
    return windows
