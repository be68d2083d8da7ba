"""Bin packing for one group of lengths: best-fit decreasing, followed by swap-based local search.

The search follows Loh, Golden and Wasil (2008). A swap between two underfull bins is accepted if it increases the sum
of squared loads, which holds whenever the receiver ends up fuller than the donor was. This concentrates free space in
a few bins until they are empty.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Sequence
from itertools import combinations

import numpy as np

Bin = list[int]
SwapCandidate = tuple[int, ...]


def pack_best_fit_decreasing(lengths: Sequence[int], capacity: int) -> list[Bin]:
    """Assign each length, longest first, to the fullest bin with enough remaining capacity."""
    bins: list[Bin] = []
    open_bins: list[tuple[int, int]] = []
    for length in sorted(lengths, reverse=True):
        position = bisect_left(open_bins, (length, 0))
        if position == len(open_bins):
            open_bins.append((capacity, len(bins)))
            bins.append([])
        free_space, bin_index = open_bins.pop(position)
        bins[bin_index].append(length)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_index))
    return bins


def improve_by_swaps(bins: Sequence[Bin], capacity: int) -> list[Bin]:
    """Reduce the number of bins using single-item moves, one-for-one swaps and two-for-one swaps.

    The search stops when no swap increases the sum of squared loads, or when the bin count reaches its lower bound.
    """
    bins = [list(items) for items in bins]
    lower_bound = compute_bin_lower_bound(
        [length for items in bins for length in items], capacity
    )
    while len(bins) > lower_bound:
        underfull_bins = sorted(
            (items for items in bins if sum(items) < capacity), key=sum
        )
        if not _SwapIndex(underfull_bins, capacity).trade():
            break
        bins = [items for items in bins if items]
    return bins


def compute_bin_lower_bound(lengths: Sequence[int], capacity: int) -> int:
    """Compute the Martello-Toth lower bound on the number of bins.

    For any ``k`` up to half the capacity, items longer than ``capacity - k`` cannot share a bin with items of length
    ``k`` or more.
    """
    counts = np.bincount(np.array(lengths, np.int64), minlength=capacity + 1)
    cum_count = np.cumsum(counts)
    cum_volume = np.cumsum(counts * np.arange(capacity + 1))
    k = np.arange(1, (capacity + 1) // 2 + 1)
    dedicated_bins = cum_count[-1] - cum_count[capacity - k]
    shared_bins = -((cum_volume[k - 1] - cum_volume[capacity - k]) // capacity)
    return int(
        max(
            (dedicated_bins + shared_bins).max(),
            cum_count[-1] - cum_count[capacity // 2],
        )
    )


class _SwapIndex:
    """Index of swap candidates for one round of swaps among underfull bins.

    Two lookup tables map each total length to the least-loaded bin that has one item, or two items, with that total.
    A receiver finds its best swap in these tables without scanning the other bins.
    """

    def __init__(self, bins: Sequence[Bin], capacity: int) -> None:
        self._bins, self._capacity = bins, capacity
        # Row 0 holds single-item candidates and row 1 holds pairs. A load equal to the capacity means no candidate.
        self._fills = np.full((2, capacity + 1), capacity)
        self._donors = np.full((2, capacity + 1), -1)
        for bin_index in range(len(bins)):
            self._post(bin_index)

    def trade(self) -> bool:
        """Apply the best swap for each bin and return whether any swap was made."""
        return any(
            [
                self._receive(bin_index)
                for bin_index, items in enumerate(self._bins)
                if items
            ]
        )

    def _receive(self, bin_index: int) -> bool:
        receiver = self._bins[bin_index]
        self._withdraw(bin_index)
        swap = self._best_exchange(receiver)
        if swap:
            outgoing, row, total = swap
            donor_index = int(self._donors[row, total])
            donor = self._bins[donor_index]
            incoming = next(
                candidate
                for candidate in _list_swap_candidates(donor)
                if (len(candidate) - 1, sum(candidate)) == (row, total)
            )
            self._withdraw(donor_index)
            _move_items(outgoing, receiver, donor)
            _move_items(incoming, donor, receiver)
            self._post(donor_index)
        self._post(bin_index)
        return swap is not None

    def _best_exchange(self, receiver: Bin) -> tuple[SwapCandidate, int, int] | None:
        """Return the best swap as (outgoing items, table row, incoming total), or None if no swap is an improvement."""
        load = sum(receiver)
        load_deltas = np.arange(1, self._capacity - load + 1)
        best_swap, best_gain = None, 0
        for outgoing in (
            [(), *_list_swap_candidates(receiver)] if len(load_deltas) else []
        ):
            min_total = sum(outgoing) + 1
            num_rows = 2 if len(outgoing) == 1 else 1
            gains = load_deltas * (
                load
                + load_deltas
                - self._fills[:num_rows, min_total : min_total + len(load_deltas)]
            )
            row, column = divmod(int(gains.argmax()), len(load_deltas))
            if gains[row, column] > best_gain:
                best_swap = (outgoing, row, min_total + column)
                best_gain = gains[row, column]
        return best_swap

    def _post(self, bin_index: int) -> None:
        load = sum(self._bins[bin_index])
        for candidate in _list_swap_candidates(self._bins[bin_index]):
            key = len(candidate) - 1, sum(candidate)
            if load < self._fills[key]:
                self._fills[key], self._donors[key] = load, bin_index

    def _withdraw(self, bin_index: int) -> None:
        for candidate in _list_swap_candidates(self._bins[bin_index]):
            key = len(candidate) - 1, sum(candidate)
            if self._donors[key] == bin_index:
                self._fills[key], self._donors[key] = self._capacity, -1


def _list_swap_candidates(items: Bin) -> list[SwapCandidate]:
    """List the distinct combinations of one or two lengths in a bin."""
    counts = Counter(items)
    equal_pairs = [(length, length) for length, count in counts.items() if count > 1]
    return [*((length,) for length in counts), *combinations(counts, 2), *equal_pairs]


def _move_items(lengths: SwapCandidate, source: Bin, target: Bin) -> None:
    for length in lengths:
        source.remove(length)
        target.append(length)
