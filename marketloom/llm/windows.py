"""Sliding windows of consecutive words (shingles) within a document."""

from collections.abc import Iterator, Sequence
from itertools import accumulate, islice

import numpy as np

# Odd base of the polynomial window hash, whose coefficients are the word hashes. Arithmetic wraps at 64 bits.
_HASH_MULTIPLIER = np.int64(0x2545F4914F6CDD1D)


def iter_shingles(words: Sequence[bytes], length: int) -> Iterator[bytes]:
    """Yield every window of ``length`` words, joined by single spaces."""
    joined = b" ".join(words)
    offsets = list(accumulate([len(word) + 1 for word in words], initial=0))
    return (
        joined[start : end - 1]
        for start, end in zip(offsets, islice(offsets, length, None))
    )


def hash_windows(words: Sequence[bytes], length: int) -> np.ndarray:
    """Compute a fast hash of every window of ``length`` words.

    Hashes are not stable across processes and can collide, so callers must confirm matches by comparing the words.
    """
    if len(words) < length:
        return np.empty(0, np.int64)
    hashes = np.fromiter(map(hash, words), np.int64, len(words))
    return np.correlate(hashes, np.full(length, _HASH_MULTIPLIER).cumprod())
