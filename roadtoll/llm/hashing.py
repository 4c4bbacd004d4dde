"""Hash words and word or character n-grams into NumPy arrays."""

from collections.abc import Sequence

import numpy as np
from xxhash import xxh3_64_intdigest

# 2^64 divided by the golden ratio: an odd multiplier that spreads values over the high bits.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def string_hashes(strings: Sequence[bytes]) -> np.ndarray:
    """Return a 64-bit hash of each word or line, stable across processes."""
    return np.fromiter(map(xxh3_64_intdigest, strings), np.uint64, len(strings))


def ngram_hashes(values: np.ndarray, n: int) -> np.ndarray:
    """Hash each n-gram of a uint64 array. The high bits of each hash are the best distributed."""
    num_ngrams = max(len(values) - n + 1, 0)
    hashes = values[:num_ngrams] * _MULTIPLIER
    for offset in range(1, n):
        hashes ^= values[offset : offset + num_ngrams]
        hashes *= _MULTIPLIER
    return hashes
