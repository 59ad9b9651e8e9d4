"""Finds 64-bit fingerprints within a small Hamming distance, using the pigeonring principle (Qin and Xiao, 2018).

The bits are split into a ring of ``max_distance + 1`` segments. If two fingerprints match, there is a
start segment from which every chain of consecutive segments stays within its proportional share of
the distance: no differing bits in the first segment, at most one in the first two, and so on.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from pagetide.llm.words import concat_ranges

FINGERPRINT_BITS = 64

# Approximate number of candidate pairs filtered per block.
_BLOCK_PAIRS = 1 << 18


@dataclass(frozen=True)
class Ring:
    """Segment layout for matching fingerprints within a Hamming distance of ``max_distance``."""

    max_distance: int

    def __post_init__(self):
        if not 0 <= self.max_distance < FINGERPRINT_BITS // 2:
            raise ValueError(
                f"The distance must be from 0 to {FINGERPRINT_BITS // 2 - 1} bits."
            )

    @property
    def segments(self) -> int:
        """The number of segments."""
        return self.max_distance + 1

    def budget(self, length: int) -> int:
        """Return the number of differing bits allowed in a chain of ``length`` segments."""
        return length * self.max_distance // self.segments

    def halves(self, start: int, length: int) -> list[int]:
        """Return the half-segment bit masks of a chain, two per segment."""
        boundaries = [
            1 << FINGERPRINT_BITS * half // (2 * self.segments)
            for half in range(2 * self.segments + 1)
        ]
        indices = (
            half % (2 * self.segments)
            for half in range(2 * start, 2 * (start + length))
        )
        return [boundaries[i + 1] - boundaries[i] for i in indices]

    def keys(self, length: int) -> list[tuple[int, int]]:
        """Return (start, bit mask) blocking keys. Fingerprints within budget over ``length`` segments share at least one.

        Each differing bit affects at most one half segment. There is one mask for each way to exclude
        the affected halves, so a longer chain produces more, but smaller, buckets.
        """
        keys = []
        for excluded_halves in combinations(range(2 * length), self.budget(length)):
            if all(
                count <= self.budget(half // 2 + 1)
                for count, half in enumerate(excluded_halves, 1)
            ):
                for start in range(self.segments):
                    half_masks = self.halves(start, length)
                    keys.append(
                        (
                            start,
                            sum(half_masks)
                            - sum(half_masks[half] for half in excluded_halves),
                        )
                    )
        return keys

    def key_length(self, num_fingerprints: int, bucket_size: int) -> int:
        """Return the shortest chain length that puts at most about ``bucket_size`` unrelated fingerprints in a bucket."""
        for length in range(1, self.segments):
            if (
                num_fingerprints
                >> min(mask.bit_count() for _, mask in self.keys(length))
                <= bucket_size
            ):
                return length
        return self.segments

    def within_budgets(self, diff_bits: np.ndarray, start: int) -> np.ndarray:
        """Return the indices of ``diff_bits`` within budget for every chain from ``start``, excluding the full ring."""
        indices = np.arange(len(diff_bits))
        for length in range(1, self.segments):
            chain_mask = np.uint64(sum(self.halves(start, length)))
            indices = indices[
                np.bitwise_count(diff_bits[indices] & chain_mask) <= self.budget(length)
            ]
        return indices

    def link(
        self, fingerprints: np.ndarray, bucket_ends: np.ndarray, start: int
    ) -> np.ndarray:
        """Return the lowest index in each fingerprint's connected component, matching on chains from ``start``.

        Only fingerprints in the same bucket are compared. Buckets are contiguous, and ``bucket_ends``
        holds the end index of each fingerprint's bucket. Matches are merged block by block, so the
        pairs of a large cluster are never all held in memory.
        """
        indices = np.arange(len(fingerprints))
        roots = np.arange(len(fingerprints))
        pair_counts = bucket_ends - indices - 1
        for block in np.split(
            indices, np.flatnonzero(np.diff(np.cumsum(pair_counts) // _BLOCK_PAIRS)) + 1
        ):
            left = np.repeat(block, pair_counts[block])
            right = concat_ranges(block + 1, pair_counts[block])
            diff_bits = fingerprints[left] ^ fingerprints[right]
            candidates = self.within_budgets(diff_bits, start)
            matches = candidates[
                np.bitwise_count(diff_bits[candidates]) <= self.max_distance
            ]
            roots = _union_components(roots, left[matches], right[matches])
        return roots


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each pair under the smaller root (vectorised union-find)."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
