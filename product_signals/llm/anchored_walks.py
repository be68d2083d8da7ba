"""LSH bands from short random walks at content-defined anchors, for near-duplicate detection at any text length.

A walk over a whole text needs about ``k`` squared steps to resynchronize after ``k`` edits, so a long text with many
edits, or one with a new header, loses all its band matches. These walks instead restart at anchors: the character
n-grams with the minimum hashes, which two texts share regardless of position. Each band samples two walks, so a single
shared passage rarely produces a candidate pair. The probability that near-duplicates share a band therefore depends on
their edit rate rather than their length.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from product_signals.llm.edit_embedding import (
    EmbeddingConfig,
    advance_walks,
    concat_symbols,
)
from product_signals.llm.words import extend_hashes, sizes_to_offsets

NUM_ANCHORS = 48
# Each walk is paired with the walk at each of these offsets to form a band.
_PARTNER_OFFSETS = (1, 2)
# An n-gram has eight characters, so hashing it takes three doubling steps.
_DOUBLING_SHIFTS = (1, 2, 4)
# A walk takes about two steps per character, so these steps sample the characters just after the anchor.
_SAMPLED_STEPS = (17, 21, 25)
_NO_ANCHOR = np.iinfo(np.uint64).max
_POSITION_BITS = 32


def compute_anchored_bands(texts: pa.Array) -> pa.ListArray:
    """Compute the band hashes of each text. Texts must be non-null; those too short for all anchors get fewer bands."""
    symbols, starts = concat_symbols(texts)
    symbols_per_text = np.split(symbols, starts)[1:]
    anchors = (
        np.array(
            [_select_anchors(text_symbols[:-1]) for text_symbols in symbols_per_text],
            np.uint64,
        )
        .reshape(-1, NUM_ANCHORS)
        .T
    )
    has_anchor, hashes = anchors != _NO_ANCHOR, anchors >> _POSITION_BITS
    positions = starts + np.where(
        has_anchor, anchors - (hashes << _POSITION_BITS), 0
    ).astype(np.int64)
    for coin_flips in np.split(
        EmbeddingConfig(walks=NUM_ANCHORS).coins(0, _SAMPLED_STEPS[-1]),
        _SAMPLED_STEPS[:-1],
    ):
        advance_walks(symbols, positions, coin_flips)
        hashes = extend_hashes(hashes, symbols[positions])
    bands = np.vstack(
        [
            extend_hashes(hashes, np.roll(hashes, -offset, axis=0))
            for offset in _PARTNER_OFFSETS
        ]
    ).T
    valid_mask = np.vstack(
        [
            has_anchor & np.roll(has_anchor, -offset, axis=0)
            for offset in _PARTNER_OFFSETS
        ]
    ).T
    return pa.ListArray.from_arrays(
        sizes_to_offsets(valid_mask.sum(axis=1)).astype(np.int32),
        bands[valid_mask].view(np.int64),
    )


def _select_anchors(symbols: np.ndarray) -> np.ndarray:
    """Bucket n-grams by hash and return each bucket's minimum hash (high bits) packed with its position (low bits)."""
    ngram_hashes = symbols.astype(np.uint64)
    for width in _DOUBLING_SHIFTS:
        ngram_hashes = extend_hashes(
            extend_hashes(ngram_hashes[:-width], np.uint64(width)), ngram_hashes[width:]
        )
    hashes = ngram_hashes >> _POSITION_BITS
    anchors = np.full(NUM_ANCHORS, _NO_ANCHOR, np.uint64)
    np.minimum.at(
        anchors,
        hashes.view(np.int64) % NUM_ANCHORS,
        hashes << _POSITION_BITS | np.arange(len(ngram_hashes), dtype=np.uint64),
    )
    return anchors
