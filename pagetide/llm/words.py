"""Vectorised word tokenization for batches of texts, so that Python code processes each distinct word only once."""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_byte_mask(members: bytes, negated: bool = False) -> bytes:
    """Build a 256-byte lookup table with 1 for bytes in ``members`` and 0 otherwise, inverted if ``negated``."""
    return bytes((byte in members) != negated for byte in range(256))


NON_WHITESPACE_BYTES = build_byte_mask(b" \t\n\v\f\r", negated=True)
_TERM_BYTES = build_byte_mask(
    (string.ascii_lowercase + string.digits).encode() + bytes(range(128, 256))
)


@dataclass(frozen=True)
class TokenizedBatch:
    """The dictionary-encoded words of a batch. Text ``i`` consists of ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return offsets_to_group_ids(self.bounds)

    def sum_per_text(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, which has one entry per distinct word, over the words of each text."""
        return segment_sum(word_values[self.codes], self.bounds)

    def join_per_text(
        self, word_values: list[bytes] | pa.Array, dtype: type
    ) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate packed ``word_values`` (one entry per distinct word) in text order, with per-text offsets."""
        data, offsets = to_byte_buffer(
            pa.array(word_values, pa.large_binary()).take(self.codes)
        )
        return data.view(dtype), offsets[self.bounds] // np.dtype(dtype).itemsize


class BoundedCache(dict):
    """Memoises ``compute`` for short keys. When full, evicts all but the first ``retained`` entries."""

    def __init__(
        self,
        compute: Callable,
        capacity: int = 600_000,
        longest: int = 48,
        retained: int = 0,
    ):
        super().__init__()
        self._compute = compute
        self._capacity = capacity
        self._longest = longest
        self._retained = retained

    def __missing__(self, key):
        return self._remember(key, self._compute(key))

    def each(
        self, keys: pa.Array, compute_batch: Callable[[list[bytes]], list] | None = None
    ) -> list:
        """Return the value for each key, looked up as bytes. ``compute_batch`` computes any cache misses in bulk."""
        keys = as_bytes(keys)
        if compute_batch is None:
            return list(map(self.__getitem__, keys))
        values = list(map(self.get, keys))
        miss_indices = [index for index, value in enumerate(values) if value is None]
        for index, value in zip(
            miss_indices,
            compute_batch([keys[index] for index in miss_indices]),
            strict=True,
        ):
            values[index] = self._remember(keys[index], value)
        return values

    def _remember(self, key, value):
        if len(key) <= self._longest:
            if len(self) >= self._capacity:
                retained_items = list(islice(self.items(), self._retained))
                self.clear()
                self.update(retained_items)
            self[key] = value
        return value


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as one contiguous byte buffer, along with their offsets into it."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_string_array(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType = pa.large_string()
) -> pa.Array:
    """Build an Arrow array from a byte buffer and offsets. The inverse of ``to_byte_buffer``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data.view(np.uint8)),
    ]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per pair of adjacent offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def as_bytes(strings: pa.Array) -> list[bytes]:
    """Convert an Arrow string array to a list of Python bytes."""
    return strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def match_byte_class(data: np.ndarray, byte_mask: bytes) -> np.ndarray:
    """Return whether each byte is set in ``byte_mask``, a lookup table from ``build_byte_mask``."""
    return np.frombuffer(data.tobytes().translate(byte_mask), bool)


def find_byte_runs(
    is_match: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end offsets of the maximal runs of matching bytes within each text."""
    continues_run = np.zeros(len(is_match) + 1, bool)
    continues_run[1:-1] = is_match[1:] & is_match[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(is_match & ~continues_run[:-1]),
        np.flatnonzero(is_match & ~continues_run[1:]) + 1,
    )


def split_words(
    texts: pa.Array, byte_mask: bytes = NON_WHITESPACE_BYTES
) -> TokenizedBatch:
    """Split texts into runs of bytes that match ``byte_mask``. Splits on ASCII whitespace by default."""
    data, offsets = to_byte_buffer(texts)
    is_match = match_byte_class(data, byte_mask)
    starts, ends = find_byte_runs(is_match, offsets)
    return _dictionary_encode(
        to_string_array(data[is_match], counts_to_offsets(ends - starts)),
        np.searchsorted(starts, offsets),
    )


def split_terms(texts: pa.Array) -> TokenizedBatch:
    """Split texts into lowercase runs of Unicode letters, marks and digits."""
    cleaned = pc.replace_substring_regex(texts, r"[^\pL\pM\pN\x00-\x7f]+", " ")
    return split_words(pc.utf8_lower(cleaned), _TERM_BYTES)


def split_at_boundaries(
    data: np.ndarray, offsets: np.ndarray, is_boundary: np.ndarray
) -> TokenizedBatch:
    """Split texts before each marked byte, which must start a UTF-8 character. No bytes are dropped."""
    is_word_offset = np.append(is_boundary, True)
    is_word_offset[offsets] = True
    word_offsets = np.flatnonzero(is_word_offset)
    return _dictionary_encode(
        to_string_array(data, word_offsets), np.searchsorted(word_offsets, offsets)
    )


def hash_strings(strings: pa.Array, seed: int = 0) -> np.ndarray:
    """Return a 64-bit hash of each string that is stable across machines."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_bytes(strings), repeat(seed)),
        np.uint64,
        len(strings),
    )


def mix_hash64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixing function that distributes integers uniformly over 64 bits."""
    values = values.astype(np.uint64)
    for shift in (32, 29):
        values += _ODD_MULTIPLIER
        values ^= values >> np.uint64(shift)
        values *= _ODD_MULTIPLIER
    return values ^ (values >> np.uint64(32))


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash each sliding window of ``ngram_size`` hashes. Results are indexed by window start."""
    n_ngrams = max(len(hashes) - ngram_size + 1, 0)
    combined = hashes[:n_ngrams].copy()
    for offset in range(1, ngram_size):
        combined *= _ODD_MULTIPLIER
        combined ^= combined >> np.uint64(31)
        combined += hashes[offset : offset + n_ngrams]
    return combined


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_group_ids(offsets: np.ndarray) -> np.ndarray:
    """Expand group offsets into the group index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every ``i``."""
    ends = np.cumsum(counts)
    return np.repeat(starts - ends + counts, counts) + np.arange(
        ends[-1] if len(ends) else 0
    )


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integers in each segment defined by ``offsets``. Empty segments sum to 0."""
    return np.diff(counts_to_offsets(values)[offsets])


def _dictionary_encode(words: pa.Array, offsets: np.ndarray) -> TokenizedBatch:
    encoded = pc.dictionary_encode(words)
    return TokenizedBatch(encoded.dictionary, encoded.indices.to_numpy(), offsets)
