"""Bin packing of lengths within a single task: best fit decreasing, then local search.

The search increases the sum of squared bin loads. An underfull bin takes items from an emptier one
by a move, a one-for-one swap or a two-for-one swap in either direction. This concentrates free
space in fewer and fewer bins until they are empty. Equal lengths are interchangeable, so a bin is
a list of lengths, and swap candidates are indexed by the total length they can transfer.
"""

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import combinations

Bin = list[int]
# Lengths that are moved out of a bin together.
ItemCombination = tuple[int, ...]


class _SizeIndex:
    """Index of bin entries keyed by size. An integer bitset tracks the sizes in use."""

    def __init__(self) -> None:
        self._entries, self._in_use = defaultdict(dict), 0

    def add(self, size: int, bin_id: int, items: ItemCombination = ()) -> None:
        if not self._entries[size]:
            self._in_use |= 1 << size
        self._entries[size][bin_id] = items

    def discard(self, size: int, bin_id: int) -> None:
        self._entries[size].pop(bin_id, None)
        if not self._entries[size]:
            self._in_use &= ~(1 << size)

    def newest(self, size: int) -> tuple[int, ItemCombination]:
        bin_id, items = self._entries[size].popitem()
        self._entries[size][bin_id] = items
        return bin_id, items

    def at_most(self, limit: int) -> int:
        """Return the largest indexed size <= ``limit``, or -1 if there is none."""
        return (self._in_use & ((2 << limit) - 1)).bit_length() - 1

    def at_least(self, limit: int) -> int | None:
        """Return the smallest indexed size >= ``limit``, or None if there is none."""
        upper_bits = self._in_use >> limit
        return (
            limit + (upper_bits & -upper_bits).bit_length() - 1 if upper_bits else None
        )


def best_fit_decreasing(lengths: Iterable[int], capacity: int) -> list[Bin]:
    """Assign each length, longest first, to the fullest bin that can fit it."""
    bins, by_free_space = [], _SizeIndex()
    for length in sorted(lengths, reverse=True):
        if free_space := by_free_space.at_least(length):
            bin_id, _ = by_free_space.newest(free_space)
            by_free_space.discard(free_space, bin_id)
        else:
            free_space, bin_id = capacity, len(bins)
            bins.append([])
        bins[bin_id].append(length)
        if free_space > length:
            by_free_space.add(free_space - length, bin_id)
    return bins


def _iter_combinations(contents: Bin) -> Iterator[ItemCombination]:
    """Yield every distinct combination of one or two lengths."""
    counts = Counter(contents)
    yield from zip(counts)
    yield from combinations(counts, 2)
    yield from ((length, length) for length, count in counts.items() if count > 1)


class _SwapPass:
    """One local search pass: each underfull bin, fullest first, takes items from queued bins."""

    def __init__(self, bins: list[Bin], capacity: int):
        self._bins, self._capacity = bins, capacity
        self._offers = {1: _SizeIndex(), 2: _SizeIndex()}
        self._turns = []
        for bin_id in range(len(bins)):
            self._enter(bin_id)

    def _room(self, bin_id: int) -> int:
        return self._capacity - sum(self._bins[bin_id])

    def _enter(self, bin_id: int) -> None:
        if 0 < (free_space := self._room(bin_id)) < self._capacity:
            heapq.heappush(self._turns, (free_space, bin_id))
            for items in _iter_combinations(self._bins[bin_id]):
                self._offers[len(items)].add(sum(items), bin_id, items)

    def _withdraw(self, bin_id: int) -> None:
        for items in _iter_combinations(self._bins[bin_id]):
            self._offers[len(items)].discard(sum(items), bin_id)

    def _best_exchange(
        self, target: int
    ) -> tuple[ItemCombination, int, ItemCombination] | None:
        """Return the (outgoing, source bin, incoming) swap that adds the most load, if any."""
        free_space = self._room(target)
        best_gain = 0
        best_swap = None
        for outgoing in ((), *_iter_combinations(self._bins[target])):
            for candidates in (
                self._offers.values() if len(outgoing) == 1 else [self._offers[1]]
            ):
                size = candidates.at_most(sum(outgoing) + free_space)
                if size - sum(outgoing) > best_gain:
                    best_gain = size - sum(outgoing)
                    best_swap = (outgoing, *candidates.newest(size))
            if best_gain == free_space:
                break
        return best_swap

    def _hand_over(self, items: ItemCombination, source: int, target: int) -> None:
        for length in items:
            self._bins[source].remove(length)
            self._bins[target].append(length)

    def run(self) -> int:
        """Apply the swaps and return how many were made."""
        n_swaps = 0
        while self._turns:
            free_space, target = heapq.heappop(self._turns)
            if free_space != self._room(target):
                # Stale heap entry: the bin has since lost items and is requeued unless empty.
                continue
            self._withdraw(target)
            while swap := self._best_exchange(target):
                outgoing, source, incoming = swap
                self._withdraw(source)
                self._hand_over(incoming, source, target)
                self._hand_over(outgoing, target, source)
                self._enter(source)
                n_swaps += 1
        return n_swaps


def improve_by_swaps(bins: Iterable[Bin], capacity: int) -> list[Bin]:
    """Swap items until no bin can gain load from an emptier one, and return the non-empty bins."""
    bins = underfull = [list(contents) for contents in bins]
    # Between equally full bins, only the earlier takes items from the later, so try both orders.
    while (
        _SwapPass(underfull, capacity).run()
        or _SwapPass(underfull[::-1], capacity).run()
    ):
        underfull = [contents for contents in underfull if 0 < sum(contents) < capacity]
    return [contents for contents in bins if contents]
