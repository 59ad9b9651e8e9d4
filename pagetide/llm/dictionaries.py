"""Train two zstandard dictionaries that discriminate between two classes of text.

The zstandard trainer keeps the most frequent segments in its samples. For two classes of prose these
are the same common phrases, so the resulting dictionaries differ mostly by chance. It is therefore used
only to train a shared base on ordinary text. Each dictionary then adds segments from its own class that
the other class lacks, using the same greedy cover of byte n-grams (Liao et al., 2016). Parts of a segment
that also occur in the other class go into the base, so matching only those gives neither dictionary an advantage.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import zstandard

from pagetide.llm.words import find_byte_runs

BASE_BYTES, OWN_BYTES = 2048, 16384

# The n-gram length is also the minimum match length, as shorter matches are mostly noise. Segments grow from one n-gram.
_GRAM_BYTES, _LONGEST_SEGMENT = 6, 40

# Minimum frequency ratio against the other class, and minimum log-likelihood ratio, for a discriminative n-gram.
_MIN_RATIO, _MIN_EVIDENCE = 4.0, 9.0

# Extend a segment by one byte if at least this fraction of its occurrences agree on that byte.
_MIN_AGREEMENT = 0.8

_TABLE_BITS = 23
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PADDING = b"\n" * (_LONGEST_SEGMENT + 8)


def train_dictionaries(
    ordinary_texts: Sequence[bytes], special_texts: Sequence[bytes]
) -> tuple[bytes, bytes]:
    """Return the raw dictionary contents for the ordinary and the special texts, in that order."""
    doc_freqs = np.zeros((2, 1 << _TABLE_BITS), np.int32)
    for table, texts in zip(doc_freqs, (ordinary_texts, special_texts)):
        for text in texts:
            table[_cells(text)] += 1
    buckets = np.flatnonzero(doc_freqs.max(axis=0) > 2)
    counts = doc_freqs[:, buckets]
    totals = doc_freqs.sum(axis=1, keepdims=True) + 1
    expected = counts.sum(axis=0) * totals / totals.sum()
    llr_scores = (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=0)
    rates = (counts + 0.5) / totals
    base = _train_base_dictionary(ordinary_texts)
    class_segments = []
    for texts, is_overrepresented in zip(
        (ordinary_texts, special_texts), rates >= _MIN_RATIO * rates[::-1]
    ):
        is_discriminative = is_overrepresented & (llr_scores >= _MIN_EVIDENCE)
        class_segments.append(
            _select_covering_segments(
                texts, buckets[is_discriminative], llr_scores[is_discriminative]
            )
        )
        base = (
            _extract_covered_spans(class_segments[-1], buckets[~is_overrepresented])
            + base
        )
    # Put the base last so that a match in it has the same distance, and therefore the same cost, in both dictionaries.
    return class_segments[0] + base, class_segments[1] + base


def compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Create a compressor for short text windows that uses ``content`` as its dictionary."""
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        window_log=16,
        hash_log=15,
        chain_log=15,
        search_log=5,
        min_match=_GRAM_BYTES,
    )
    dictionary = zstandard.ZstdCompressionDict(
        _PADDING + content + _PADDING, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _train_base_dictionary(texts: Sequence[bytes]) -> bytes:
    try:
        return zstandard.train_dictionary(
            BASE_BYTES, list(texts), k=32, d=6, f=20, split_point=1.0
        ).as_bytes()
    except zstandard.ZstdError:
        # Training fails on just a few short texts, which have no common phrases to learn anyway.
        return b""


def _cells(text: bytes) -> np.ndarray:
    """Hash each n-gram of the text to its bucket in the count table."""
    ngrams = np.ndarray(
        max(len(text) - _GRAM_BYTES + 1, 0), "<u8", text + bytes(8), strides=(1,)
    )
    return (
        (ngrams << np.uint64(64 - 8 * _GRAM_BYTES)) * _HASH_MULTIPLIER
        >> np.uint64(64 - _TABLE_BITS)
    ).view(np.int64)


def _select_covering_segments(
    texts: Sequence[bytes], buckets: np.ndarray, llr_scores: np.ndarray
) -> bytes:
    """Greedily select a segment per bucket, highest score first, skipping buckets whose occurrences are mostly covered."""
    if not len(buckets):
        return b""
    data = np.frombuffer(_PADDING.join([b"", *texts, b""]), np.uint8)
    occurrences = _find_occurrences(texts, buckets)
    covered, content = np.zeros(len(data), bool), b""
    for index in np.argsort(-llr_scores, kind="stable"):
        positions = occurrences[index]
        if (
            len(content) < OWN_BYTES
            and (covered[positions] | covered[positions + _GRAM_BYTES - 1]).mean()
            <= 0.5
        ):
            offsets = _find_consensus_offsets(data, positions)
            covered[positions[:, None] + offsets] = True
            if (
                llr_scores[index] * _distinct_context_ratio(data, positions, offsets)
                >= _MIN_EVIDENCE
            ):
                content += (
                    bytes(
                        np.bincount(data[positions + offset]).argmax()
                        for offset in offsets
                    )
                    + b"\n"
                )
    return content


def _distinct_context_ratio(
    data: np.ndarray, positions: np.ndarray, offsets: np.ndarray
) -> float:
    """Return the lower of the left and right distinct-context ratios, so that duplicated passages count only once."""
    contexts = (
        data[positions[:, None] + np.arange(start, start + 8)]
        for start in (offsets[0] - 8, offsets[-1] + 1)
    )
    return min(len(np.unique(context.view("<u8"))) for context in contexts) / len(
        positions
    )


def _extract_covered_spans(content: bytes, buckets: np.ndarray) -> bytes:
    """Return the spans of ``content`` whose n-grams all hash to ``buckets``."""
    starts, ends = find_byte_runs(
        np.isin(_cells(content), buckets), np.zeros(1, np.int64)
    )
    return b"".join(
        content[start : end + _GRAM_BYTES - 1] + b"\n"
        for start, end in zip(starts, ends)
    )


def _find_occurrences(texts: Sequence[bytes], buckets: np.ndarray) -> list[np.ndarray]:
    """Return each bucket's n-gram start positions in the concatenated texts, with ``_PADDING`` before each text."""
    index_by_bucket = np.full(1 << _TABLE_BITS, -1, np.int32)
    index_by_bucket[buckets] = np.arange(len(buckets))
    matches, text_start = [], len(_PADDING)
    for text in texts:
        text_bucket_indices = index_by_bucket[_cells(text)]
        positions = np.flatnonzero(text_bucket_indices >= 0)
        matches.append(
            np.array([text_bucket_indices[positions], positions + text_start])
        )
        text_start += len(text) + len(_PADDING)
    bucket_indices, positions = np.hstack(matches)
    return np.split(
        positions[np.argsort(bucket_indices, kind="stable")],
        np.cumsum(np.bincount(bucket_indices))[:-1],
    )


def _find_consensus_offsets(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Return the offsets, relative to the start of an n-gram, at which most of its occurrences have the same byte."""

    def can_extend(offset: int) -> bool:
        return end - start < _LONGEST_SEGMENT and np.bincount(
            data[positions + offset]
        ).max() >= _MIN_AGREEMENT * len(positions)

    start, end = 0, _GRAM_BYTES
    while can_extend(start - 1):
        start -= 1
    while can_extend(end):
        end += 1
    return np.arange(start, end)
