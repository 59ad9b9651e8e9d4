"""A Roaring bitmap of text offsets that supports selecting the k-th member (Lemire et al., 2016).

Offsets that differ only in their low 16 bits share a container, which uses the smallest of three
encodings: a sorted array for sparse offsets, run-length encoding for consecutive offsets, or a bitmap.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import accumulate

import numpy as np

CHUNK_SIZE = 1 << 16


class ArrayContainer:
    """Stores members as a sorted array."""

    def __init__(self, is_member: np.ndarray):
        self.members = np.flatnonzero(is_member).astype(np.uint16)

    def select(self, rank: int) -> int:
        """Return the member with the given zero-based ``rank``."""
        return int(self.members[rank])


class RunContainer:
    """Stores the start of each run of consecutive members and the number of members before it."""

    def __init__(self, is_member: np.ndarray):
        edges = np.flatnonzero(np.diff(is_member, prepend=False, append=False))
        lengths = edges[1::2] - edges[::2]
        self.starts = edges[::2].astype(np.uint16)
        self.before = (np.cumsum(lengths) - lengths).astype(np.uint16)

    def select(self, rank: int) -> int:
        """Return the member with the given zero-based ``rank``."""
        run_index = np.searchsorted(self.before, rank, "right") - 1
        return int(self.starts[run_index]) + rank - int(self.before[run_index])


class BitmapContainer:
    """Stores one bit per offset in the chunk, packed into 64-bit words."""

    def __init__(self, is_member: np.ndarray):
        self.words = np.packbits(
            np.pad(is_member, (0, CHUNK_SIZE - len(is_member))), bitorder="little"
        ).view("<u8")

    def select(self, rank: int) -> int:
        """Return the member with the given zero-based ``rank``: locate its word by popcount, then clear the lower set bits."""
        cumulative_counts = np.cumsum(np.bitwise_count(self.words), dtype=np.int64)
        word_index = int(np.searchsorted(cumulative_counts, rank, "right"))
        word = int(self.words[word_index])
        for _ in range(rank - int(cumulative_counts[word_index]) + word.bit_count()):
            word &= word - 1
        return 64 * word_index + (word & -word).bit_length() - 1


class BoundarySet:
    """The set of offsets where ``is_member`` is true. Empty chunks are not stored."""

    def __init__(self, is_member: np.ndarray):
        self.origins = []
        self.containers = []
        cardinalities = []
        for chunk_start in range(0, len(is_member), CHUNK_SIZE):
            chunk = is_member[chunk_start : chunk_start + CHUNK_SIZE]
            if cardinality := int(np.count_nonzero(chunk)):
                num_runs = int(chunk[0]) + np.count_nonzero(chunk[1:] > chunk[:-1])
                encoded_sizes = {
                    ArrayContainer: 2 * cardinality,
                    RunContainer: 4 * num_runs,
                    BitmapContainer: CHUNK_SIZE // 8,
                }
                self.origins.append(chunk_start)
                self.containers.append(min(encoded_sizes, key=encoded_sizes.get)(chunk))
                cardinalities.append(cardinality)
        # Number of members before each container. The last entry is the total.
        self.before = [0, *accumulate(cardinalities)]

    def __len__(self) -> int:
        return self.before[-1]

    def select(self, rank: int) -> int:
        """Return the member with the given zero-based ``rank``."""
        if not 0 <= rank < len(self):
            raise IndexError(f"A set of {len(self)} offsets has none of rank {rank}.")
        index = bisect_right(self.before, rank) - 1
        return self.origins[index] + self.containers[index].select(
            rank - self.before[index]
        )
