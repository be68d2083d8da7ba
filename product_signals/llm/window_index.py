"""Hash index of the word n-grams in benchmark items, small enough to broadcast to every task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from product_signals.llm.words import TokenizedTexts, extend_hashes, concat_ranges

# Words are runs of ASCII letters, digits and any non-ASCII characters.
SEPARATORS = r"\x00-\x2F\x3A-\x60\x7B-\x7F"

# At this load factor, most windows of an uncontaminated text hash to an empty slot and skip the binary search.
_SLOTS_PER_WINDOW = 8
_UNKNOWN_WORD = -1


@dataclass(frozen=True)
class _WindowSet:
    """Windows of one width, sorted by hash. Each stores one word position and the range of items that contain it."""

    occupied: np.ndarray
    hashes: np.ndarray
    places: np.ndarray
    item_starts: np.ndarray
    item_stops: np.ndarray

    def candidates(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the query index and window index of every pair with equal hashes."""
        query_indices = np.flatnonzero(
            self.occupied[_hash_to_slots(hashes, len(self.occupied))]
        )
        starts, stops = (
            np.searchsorted(self.hashes, hashes[query_indices], side)
            for side in ("left", "right")
        )
        return np.repeat(query_indices, stops - starts), concat_ranges(starts, stops)


@dataclass(frozen=True)
class WindowMatches:
    """Window matches sorted by start position. Each match's items are a range of ``WindowIndex._items``."""

    starts: np.ndarray
    stops: np.ndarray
    item_starts: np.ndarray
    item_stops: np.ndarray


class WindowIndex:
    """Index of the ``width``-word windows in a set of items. A shorter, non-empty item is indexed as one window."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, width: int) -> None:
        words = TokenizedTexts.of(texts, SEPARATORS)
        encoded_ids = item_ids.dictionary_encode()
        encoded_words = words.values.dictionary_encode()
        self._vocabulary = encoded_words.dictionary
        self._codes = encoded_words.indices.to_numpy()
        self._item_ids = encoded_ids.dictionary
        self._items = np.zeros(0, np.int32)
        self._by_width: dict[int, _WindowSet] = {}

        widths = words.per_word(np.minimum(np.diff(words.bounds), width))
        in_bounds = np.arange(len(words)) + widths <= words.per_word(words.bounds[1:])
        items = words.per_word(encoded_ids.indices.to_numpy())
        for window_width in np.unique(widths).tolist():
            positions = np.flatnonzero(in_bounds & (widths == window_width))
            self._add(window_width, positions, items[positions])

    def find(self, words: TokenizedTexts) -> WindowMatches:
        """Find all indexed windows within each text. Hash matches are verified word by word to rule out collisions."""
        codes = (
            pc.index_in(words.values, self._vocabulary)
            .fill_null(_UNKNOWN_WORD)
            .to_numpy()
        )
        can_extend = np.append(codes != _UNKNOWN_WORD, False)
        starts = np.flatnonzero(can_extend)
        can_extend[words.bounds] = False
        hashes = np.ones(len(starts), np.uint64)
        match_chunks = [np.zeros((4, 0), np.int64)]
        for width in range(1, max(self._by_width, default=0) + 1):
            hashes = extend_hashes(hashes, codes[starts + width - 1])
            if windows := self._by_width.get(width):
                query_indices, candidates = windows.candidates(hashes)
                text_pos, item_pos = starts[query_indices], windows.places[candidates]
                is_match = np.logical_and.reduce(
                    [
                        codes[text_pos + i] == self._codes[item_pos + i]
                        for i in range(width)
                    ]
                )
                text_pos, verified = text_pos[is_match], candidates[is_match]
                match_chunks.append(
                    np.stack(
                        [
                            text_pos,
                            text_pos + width,
                            windows.item_starts[verified],
                            windows.item_stops[verified],
                        ]
                    )
                )
            # Prune n-grams that would cross a text boundary or include an out-of-vocabulary word; they cannot match.
            is_active = can_extend[starts + width]
            starts = starts[is_active]
            hashes = hashes[is_active]
        matches = np.hstack(match_chunks)
        return WindowMatches(*matches[:, np.argsort(matches[0])])

    def item_ids(self, item_starts: np.ndarray, item_stops: np.ndarray) -> list[str]:
        """Return the sorted, distinct item ids for the given matches."""
        starts, first_indices = np.unique(item_starts, return_index=True)
        return sorted(
            self._item_ids.take(
                np.unique(self._items[concat_ranges(starts, item_stops[first_indices])])
            ).to_pylist()
        )

    def _add(self, width: int, positions: np.ndarray, items: np.ndarray) -> None:
        columns = [self._codes[positions + i] for i in range(width)]
        hashes = np.ones(len(positions), np.uint64)
        for column in columns:
            hashes = extend_hashes(hashes, column)
        # Windows with colliding hashes may interleave when sorted. The resulting duplicate entries are harmless.
        order = np.argsort(hashes)
        change_masks = [
            np.diff(column[order], prepend=_UNKNOWN_WORD) != 0 for column in columns
        ]
        group_starts = np.flatnonzero(np.logical_or.reduce(change_masks))
        occupied = np.zeros(
            1 << (_SLOTS_PER_WINDOW * len(group_starts)).bit_length(), bool
        )
        occupied[_hash_to_slots(hashes, len(occupied))] = True
        offsets = (len(self._items) + np.append(group_starts, len(order))).astype(
            np.int32
        )
        distinct = order[group_starts]
        self._by_width[width] = _WindowSet(
            occupied, hashes[distinct], positions[distinct], offsets[:-1], offsets[1:]
        )
        self._items = np.concatenate([self._items, items[order]])


def _hash_to_slots(hashes: np.ndarray, num_slots: int) -> np.ndarray:
    return hashes.view(np.int64) & (num_slots - 1)
