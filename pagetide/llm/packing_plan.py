"""Plans sequence packing from a histogram of piece lengths, so cost scales with capacity rather than corpus size.

Each sequence starts with the longest remaining piece, and its free space is looked up in a subset-sum
index of one, two and three available pieces. A pattern that fills a sequence exactly is repeated as
often as the inventory allows. Pieces with no exact fit are packed by best-fit decreasing.
"""

from __future__ import annotations

import bisect
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

# Maximum number of pieces per subset in the subset-sum index.
_MAX_SEARCH_DEPTH = 3


class PackingPattern(NamedTuple):
    """A layout of (length, piece count) pairs shared by ``times`` sequences."""

    contents: tuple[tuple[int, int], ...]
    times: int


class _PieceInventory:
    """Tracks unplaced pieces. ``ways[k, total]`` counts the combinations of ``k`` pieces with that total length."""

    def __init__(self, histogram: Mapping[int, int], capacity: int):
        self.counts = np.zeros(capacity + 1, np.int64)
        self.ways = np.zeros((_MAX_SEARCH_DEPTH + 1, capacity + 1), np.int64)
        self.ways[0, 0] = 1
        for length, count in histogram.items():
            self.add(length, count)

    def add(self, length: int, delta: int) -> None:
        """Adjust the piece count for ``length`` by ``delta`` and update the subset-sum index."""
        old_usable = min(self.counts[length], _MAX_SEARCH_DEPTH)
        self.counts[length] += delta
        new_usable = min(self.counts[length], _MAX_SEARCH_DEPTH)
        if old_usable != new_usable:
            self._update(length, old_usable, range(1, _MAX_SEARCH_DEPTH + 1), -1)
            self._update(length, new_usable, range(_MAX_SEARCH_DEPTH, 0, -1), +1)

    def longest(self, limit: int) -> int:
        """Return the longest available length up to ``limit``, or 0 if there is none."""
        return int(np.flatnonzero(self.counts[: limit + 1]).max(initial=0))

    def take_exactly(self, gap: int, num_pieces: int) -> list[int]:
        """Remove ``num_pieces`` pieces that sum to ``gap`` and return their lengths; ``ways`` must show a solution."""
        if not num_pieces:
            return []
        candidates = np.flatnonzero(
            (self.counts[: gap + 1] > 0) & (self.ways[num_pieces - 1, gap::-1] > 0)
        )
        # Prefer an even split, which saves short pieces for the small gaps that only they can fill.
        for length in candidates[
            np.argsort(np.abs(candidates * num_pieces - gap), kind="stable")
        ].tolist():
            self.add(length, -1)
            if self.ways[num_pieces - 1, gap - length]:
                return [length, *self.take_exactly(gap - length, num_pieces - 1)]
            self.add(length, +1)
        raise ValueError(f"No {num_pieces} pieces add up to {gap}.")

    def _update(self, length: int, max_copies: int, depths: range, sign: int) -> None:
        for depth in depths:
            for copies in range(
                1, min(max_copies, depth, (len(self.counts) - 1) // length) + 1
            ):
                self.ways[depth, copies * length :] += (
                    sign * self.ways[depth - copies, : -copies * length]
                )


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return packing patterns that cover exactly the pieces in ``histogram``, a few per distinct length."""
    if any(not 1 <= length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have from 1 to {capacity} tokens.")
    inventory = _PieceInventory(histogram, capacity)
    exact_patterns = []
    residual = {}
    while max_length := inventory.longest(capacity):
        selected = _fill_gap(inventory, capacity)
        for length, copies in selected.items():
            inventory.add(length, copies)
        if sum(length * copies for length, copies in selected.items()) == capacity:
            num_sequences = min(
                int(inventory.counts[length]) // copies
                for length, copies in selected.items()
            )
            exact_patterns.append(
                PackingPattern(tuple(selected.items()), num_sequences)
            )
            for length, copies in selected.items():
                inventory.add(length, -copies * num_sequences)
        else:
            residual[max_length] = int(inventory.counts[max_length])
            inventory.add(max_length, -residual[max_length])
    return exact_patterns + best_fit(residual, capacity)


def best_fit(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Pack pieces by best-fit decreasing, grouping sequences with identical contents into one pattern."""
    patterns_by_gap: list[tuple[int, PackingPattern]] = []
    for length, count in sorted(histogram.items(), reverse=True):
        while count:
            index = bisect.bisect_left(
                patterns_by_gap, length, key=lambda entry: entry[0]
            )
            fits_existing = index < len(patterns_by_gap)
            gap, (contents, num_sequences) = (
                patterns_by_gap.pop(index)
                if fits_existing
                else (capacity, PackingPattern((), count))
            )
            copies = min(gap // length, count)
            num_used = min(num_sequences, count // copies)
            count -= num_used * copies
            bisect.insort(
                patterns_by_gap,
                (
                    gap - copies * length,
                    PackingPattern((*contents, (length, copies)), num_used),
                ),
            )
            if fits_existing and num_used < num_sequences:
                bisect.insort(
                    patterns_by_gap,
                    (gap, PackingPattern(contents, num_sequences - num_used)),
                )
    return [pattern for _, pattern in patterns_by_gap]


def _fill_gap(inventory: _PieceInventory, gap: int) -> Counter:
    """Greedily take the longest pieces that fit, until an indexed subset fills the gap exactly or nothing fits."""
    selected = Counter()
    while length := inventory.longest(gap):
        # Take copies in bulk: no exact fit is possible while the gap exceeds every indexed sum.
        copies = min(
            max(gap // length - _MAX_SEARCH_DEPTH, 1), int(inventory.counts[length])
        )
        inventory.add(length, -copies)
        selected[length] += copies
        gap -= length * copies
        if len(subset_sizes := np.flatnonzero(inventory.ways[:, gap])):
            selected.update(inventory.take_exactly(gap, int(subset_sizes[0])))
            break
    return selected
