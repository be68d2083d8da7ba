"""Vectorized bounded Levenshtein distance for batches of text pairs, using Ukkonen's diagonal method (1985).

For each edit count, the algorithm tracks the furthest row reached on every diagonal of a pair's dynamic programming
table, so the cost is quadratic in the distance rather than in the text length. All pairs advance in lockstep, and each
is removed from the batch as soon as its result is known.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cache
from itertools import groupby

import numpy as np

from product_signals.llm.words import extend_hashes
from product_signals.llm.workers import to_code_points

# Characters compared at once when extending diagonals, and diagonals processed per pass. Both limit memory usage.
_CELLS_PER_SLIDE = 1 << 18
_DIAGONALS_PER_PASS = 1 << 16
_UNREACHED = -(1 << 40)
_OVER_LIMIT = -1
# Number of buckets in the hash table that marks which character n-grams a text contains.
_NGRAM_HASH_BUCKETS = 1 << 20


def edit_distance(left_text: str, right_text: str, limit: int) -> int | None:
    """Return the Levenshtein distance between two texts, or ``None`` if it exceeds the limit."""
    return edit_distances([left_text, right_text], [0], [1], [limit]).tolist()[0]


def edit_distances(
    texts: Sequence[str],
    ones: Sequence[int],
    others: Sequence[int],
    limits: Sequence[int],
) -> np.ma.MaskedArray:
    """Return the distances between the texts at indices ``ones`` and ``others``, masked where over the pair's limit."""
    ones, others, limits = (
        np.asarray(values, np.int64) for values in (ones, others, limits)
    )
    lengths = np.fromiter(map(len, texts), np.int64)
    ends = np.cumsum(lengths + 1) - 1
    # Use a different sentinel on each side so that matching stops at the end of either text.
    left = to_code_points("\0".join([*texts, ""])).copy()
    right = left.copy()
    left[ends], right[ends] = 1 << 30, 1 << 31

    starts = ends - lengths
    pairs = np.stack(
        [starts[ones], starts[others], lengths[ones], lengths[others], limits]
    )
    candidates = np.flatnonzero(abs(lengths[ones] - lengths[others]) <= limits)
    # Pairs with similar limits finish at about the same step, so sorting by limit keeps every pass full.
    candidates = candidates[np.argsort(limits[candidates])]
    pass_ids = np.cumsum(2 * limits[candidates] + 1) // _DIAGONALS_PER_PASS
    distances = np.full(len(limits), _OVER_LIMIT)
    for batch in np.split(candidates, np.flatnonzero(np.diff(pass_ids)) + 1):
        distances[batch] = _compute_diagonal_distances(left, right, pairs[:, batch])
    return np.ma.masked_equal(distances, _OVER_LIMIT)


def within_limits(
    texts: Sequence[str],
    ones: Sequence[int],
    others: Sequence[int],
    limits: Sequence[int],
) -> np.ndarray:
    """Return whether each pair's edit distance is within its limit. Fastest when pairs are grouped by ``ones``.

    A character n-gram that occurs in only one of two texts must contain an edit (Ukkonen, 1992). Most dissimilar pairs
    have more such non-overlapping n-grams than their limit allows, so they are pruned without computing the distance.
    """

    @cache
    def get_ngram_buckets(text_idx: int, ngram_size: int) -> np.ndarray:
        return (
            hash_ngrams(texts[text_idx], ngram_size) & (_NGRAM_HASH_BUCKETS - 1)
        ).astype(np.int32)

    ones, others, limits = (
        np.asarray(values, np.int64) for values in (ones, others, limits)
    )
    is_within_limit = np.zeros(len(limits), bool)
    ngram_bitmap = np.zeros(_NGRAM_HASH_BUCKETS, bool)
    for left_idx, pair_indices in groupby(range(len(limits)), ones.item):
        # Longer texts contain more n-grams by chance, so they need longer n-grams for the filter to be selective.
        ngram_size = max(3, 2 * len(texts[left_idx]).bit_length() // 5)
        missing_ngram_pattern = re.compile(rb"(?s)\x00.{0,%d}" % (ngram_size - 1))
        ngram_bitmap[get_ngram_buckets(left_idx, ngram_size)] = True
        for pair_idx in pair_indices:
            presence_flags = ngram_bitmap.take(
                get_ngram_buckets(others.item(pair_idx), ngram_size)
            ).tobytes()
            limit = limits.item(pair_idx)
            is_within_limit[pair_idx] = (
                missing_ngram_pattern.subn(b"", presence_flags, limit + 1)[1] <= limit
            )
        ngram_bitmap[get_ngram_buckets(left_idx, ngram_size)] = False
    get_ngram_buckets.cache_clear()
    is_within_limit[is_within_limit] = ~np.ma.getmaskarray(
        edit_distances(
            texts,
            ones[is_within_limit],
            others[is_within_limit],
            limits[is_within_limit],
        )
    )
    return is_within_limit


def hash_ngrams(text: str, ngram_size: int) -> np.ndarray:
    """Return the hash of the character n-gram starting at each position."""
    code_points = to_code_points(text).astype(np.uint64)
    hashes = np.zeros(max(len(code_points) - ngram_size + 1, 0), np.uint64)
    for offset in range(ngram_size):
        hashes *= 1_000_003
        hashes += code_points[offset : offset + len(hashes)]
    return extend_hashes(hashes, np.uint64(ngram_size)).view(np.int64)


def _compute_diagonal_distances(
    left: np.ndarray, right: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Compute the distance for each column of ``pairs``, which holds two start offsets, two lengths and a limit."""
    distances = np.full(pairs.shape[1], _OVER_LIMIT)
    active_pairs = np.arange(len(distances))
    furthest = np.zeros((len(distances), 1), np.int64)
    num_edits = 0
    while len(active_pairs):
        left_start, right_start, left_length, right_length, limit = pairs[
            :, active_pairs, None
        ]
        diagonals = np.arange(-num_edits, num_edits + 1)
        target_offset = abs(right_length - left_length - diagonals)
        furthest = np.minimum(
            furthest, np.minimum(left_length, right_length - diagonals)
        )
        # Each edit moves by at most one diagonal, so skip those that cannot reach the target diagonal within the limit.
        is_feasible = (target_offset <= limit - num_edits) & (
            furthest >= np.maximum(-diagonals, 0)
        )
        left_pos = left_start + furthest
        right_pos = right_start + diagonals + furthest
        furthest[is_feasible] += _compute_match_lengths(
            left, right, left_pos[is_feasible], right_pos[is_feasible]
        )
        is_finished = ((target_offset == 0) & (furthest == left_length)).any(axis=1)
        distances[active_pairs[is_finished]] = num_edits
        is_active = ~is_finished & (num_edits < limit[:, 0])
        prev_furthest = np.full(
            (np.count_nonzero(is_active), len(diagonals) + 4), _UNREACHED
        )
        prev_furthest[:, 2:-2] = furthest[is_active]
        furthest = np.maximum(
            prev_furthest[:, :-2],
            np.maximum(prev_furthest[:, 1:-1], prev_furthest[:, 2:]) + 1,
        )
        active_pairs = active_pairs[is_active]
        num_edits = num_edits + 1
    return distances


def _compute_match_lengths(
    left: np.ndarray, right: np.ndarray, left_pos: np.ndarray, right_pos: np.ndarray
) -> np.ndarray:
    """Return the common prefix length at each pair of positions, comparing windows that grow while they match."""
    match_lengths = (left[left_pos] == right[right_pos]).astype(np.int64)
    active = np.flatnonzero(match_lengths)
    window_size = 4
    while len(active):
        offsets = match_lengths[active, None] + np.arange(window_size)
        left_chars = left.take(left_pos[active, None] + offsets, mode="clip")
        mismatches = left_chars != right.take(
            right_pos[active, None] + offsets, mode="clip"
        )
        has_mismatch = mismatches.any(axis=1)
        match_lengths[active] += np.where(
            has_mismatch, mismatches.argmax(axis=1), window_size
        )
        active = active[~has_mismatch]
        window_size = min(4 * window_size, 1 + _CELLS_PER_SLIDE // max(len(active), 1))
    return match_lengths
