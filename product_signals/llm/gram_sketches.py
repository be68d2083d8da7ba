"""N-gram count sketches, about 1/8 the size of the text, that rule out most unrelated pairs by bounding edit distance.

An edit removes at most three character trigrams and adds at most three (Ukkonen, 1992). A sketch counts trigrams per
hash bucket, modulo 16. This can underestimate differences but never overestimates them, so there are no false negatives.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from product_signals.llm.edit_distance import hash_ngrams

_NGRAM_SIZE = 3
_MAX_NGRAMS_PER_COUNTER = 6
# Minimum absolute difference between two counts, indexed by their difference modulo 16.
_CIRCULAR_DISTANCES = np.minimum(np.arange(16), 16 - np.arange(16))


def sketch(text: str) -> bytes:
    """Build a sketch with a power-of-two number of 4-bit counters, packed two per byte."""
    num_counters = 2 << (len(text) // (2 * _MAX_NGRAMS_PER_COUNTER)).bit_length()
    counts = np.bincount(
        hash_ngrams(text, _NGRAM_SIZE) & (num_counters - 1), minlength=num_counters
    )
    low_nibbles, high_nibbles = (counts & 15).astype(np.uint8).reshape(2, -1)
    return (low_nibbles | high_nibbles << 4).tobytes()


def may_be_within_limits(
    sketches: Sequence[bytes],
    ones: Sequence[int],
    others: Sequence[int],
    limits: Sequence[int],
) -> np.ndarray:
    """Return whether each pair may be within its edit limit. ``ones`` and ``others`` are indices into ``sketches``."""
    counts = [
        np.concatenate([packed & 15, packed >> 4])
        for packed in (np.frombuffer(s, np.uint8) for s in sketches)
    ]
    ngram_distances = [
        _count_differing_ngrams(counts[i], counts[j]) for i, j in zip(ones, others)
    ]
    return np.asarray(ngram_distances) <= 2 * _NGRAM_SIZE * np.asarray(limits)


def _count_differing_ngrams(left: np.ndarray, right: np.ndarray) -> int:
    if len(left) != len(right):
        right, longer = sorted((left, right), key=len)
        left = longer.reshape(-1, len(right)).sum(axis=0, dtype=np.uint8)
    return _CIRCULAR_DISTANCES.take((left - right) & 15).sum()
