"""A single-shard inverted index, searched with vectorised block-max WAND (Ding and Suel, 2011).

Documents with similar vocabulary and length are grouped into bands, which are split into blocks. Each
posting list that is long within a band stores its maximum score per block and per band. A search never
scans a long list. It computes an upper bound for each document from its scores in the short lists plus
the block maxima of the long ones, and skips the blocks of bands that overlap little with the query. A
document whose upper bound reaches the threshold (the k-th best score so far) is a pivot. Only pivots
are fully scored, and each batch of them raises the threshold. All other documents are pruned, which
cannot change the result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

from pagetide.llm.words import counts_to_offsets, concat_ranges

# Document length boundaries between bands, and the block size of each resulting band.
# Long documents score close to the threshold, so they need tighter bounds.
_BAND_LENGTHS = (150, 450)
_BLOCK_DOCS = (4, 2, 1)

# Documents are clustered into this many topics (e.g. languages) using the shard's most frequent terms.
_TOPICS, _TOPIC_TERMS = 4, 128

# Maximum number of queries and of matrix cells per batch when summing block maxima in one matrix product.
_QUERY_GROUP, _GROUP_CELLS = 256, 1 << 22

# A list is long in a band if it has at least one posting per _LONG_LIST blocks and _LEAST_POSTINGS in total.
_LONG_LIST, _LEAST_POSTINGS = 8, 16

# Band-level maxima replace the block maxima if they sum to less than this fraction of the threshold.
_MINOR_SHARE = 0.5

# Lists are stored in chunks of this many entries.
_RUN_LENGTH = 4

# Scores are rounded to this many decimals so that floating-point summation order cannot break a tie.
SCORE_DECIMALS = 6
_TOLERANCE = 10.0**-SCORE_DECIMALS


class Hits(NamedTuple):
    """Search results sorted by descending score, with ties broken by ascending document id."""

    doc_ids: np.ndarray = np.zeros(0, np.int64)
    scores: np.ndarray = np.zeros(0)

    def threshold(self, k: int) -> float:
        """Return the minimum score a document needs to be a candidate for the top ``k``."""
        return max(self.scores[-1] - _TOLERANCE, 0.0) if len(self.scores) == k else 0.0

    def merged(self, doc_ids: np.ndarray, scores: np.ndarray, k: int) -> Hits:
        """Merge the given documents with these hits and return the top ``k``."""
        above_threshold = scores > self.threshold(k)
        if not above_threshold.any():
            return self
        doc_ids = np.concatenate([self.doc_ids, doc_ids[above_threshold]])
        scores = np.concatenate(
            [self.scores, scores[above_threshold].round(SCORE_DECIMALS)]
        )
        top_k = np.lexsort((doc_ids, -scores))[:k]
        return Hits(doc_ids[top_k], scores[top_k])


class ScoredPostingLists(NamedTuple):
    """Posting lists for some documents. ``terms[i]`` has the next ``sizes[i]`` entries of ``docs`` and ``scores``."""

    doc_ids: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    sizes: np.ndarray
    docs: np.ndarray
    scores: np.ndarray


class _PackedLists:
    """Contiguous lists of ids and scores, zero-padded to whole chunks so they can be copied a chunk at a time."""

    def __init__(self, ids: np.ndarray, scores: np.ndarray, lengths: np.ndarray):
        chunk_counts = -(-lengths // _RUN_LENGTH)
        self._bounds = counts_to_offsets(chunk_counts)
        positions = concat_ranges(_RUN_LENGTH * self._bounds[:-1], lengths)
        self._numbers, self._scores = (
            np.zeros((chunk_counts.sum(), _RUN_LENGTH), array.dtype)
            for array in (ids, scores)
        )
        self._numbers.ravel()[positions], self._scores.ravel()[positions] = ids, scores

    def joined(self, list_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the concatenated ids and scores of the given lists, and each list's padded length."""
        starts = self._bounds.take(list_ids)
        chunk_counts = self._bounds.take(list_ids + 1) - starts
        chunk_ids = concat_ranges(starts, chunk_counts)
        return (
            self._numbers.take(chunk_ids, axis=0).ravel(),
            self._scores.take(chunk_ids, axis=0).ravel(),
            _RUN_LENGTH * chunk_counts,
        )


class _Band(NamedTuple):
    """A slice of document positions (``places``), with the block and band maxima of its long lists (``rows``)."""

    places: slice
    rows: np.ndarray
    block_max: np.ndarray
    band_max: np.ndarray


class ShardIndex:
    """An index of the merged posting lists in ``parts``, for term ids below ``n_terms``. Empties ``parts`` in place.

    Within a band, documents are assigned to blocks in length order, which keeps the block maxima tight.
    """

    def __init__(self, parts: list[ScoredPostingLists], n_terms: int):
        doc_ids, lengths = (
            np.concatenate(arrays) for arrays in zip(*(part[:2] for part in parts))
        )
        terms, docs, scores = _merged(parts, n_terms)
        doc_freqs = np.bincount(terms, minlength=n_terms)
        band_ids = _assign_topics(docs, doc_freqs, len(doc_ids)) * len(
            _BLOCK_DOCS
        ) + np.digitize(lengths, _BAND_LENGTHS)
        block_sizes = np.tile(_BLOCK_DOCS, _TOPICS)
        block_counts = -(
            -np.bincount(band_ids, minlength=len(block_sizes)) // block_sizes
        )
        band_offsets = counts_to_offsets(block_counts * block_sizes)
        positions = _assign_positions(band_ids, lengths, block_counts, block_sizes)
        self._size = int(band_offsets[-1])
        self._doc_ids = np.zeros(band_offsets[-1], np.int64)
        self._doc_ids[positions] = doc_ids

        is_frequent = doc_freqs >= _LEAST_POSTINGS
        flat_indices = (
            np.where(is_frequent, np.cumsum(is_frequent), 0).astype(np.int32)[terms]
            * len(block_counts)
            + band_ids[docs]
        )
        posting_counts = np.bincount(
            flat_indices, minlength=(is_frequent.sum() + 1) * len(block_counts)
        ).reshape(-1, len(block_counts))
        is_long_in_band = posting_counts >= np.maximum(
            block_counts / _LONG_LIST, _LEAST_POSTINGS
        )
        is_long_in_band[0] = False
        is_long, docs = (
            is_long_in_band.ravel()[flat_indices],
            positions.astype(np.min_scalar_type(self._size))[docs],
        )
        long_terms, is_long_in_band = (
            np.flatnonzero(is_frequent)[is_long_in_band[1:].any(axis=1)],
            is_long_in_band[is_long_in_band.any(axis=1)],
        )
        self._long_row = np.full(n_terms, -1, np.int32)
        self._n_long = len(long_terms)
        self._long_row[long_terms] = np.arange(self._n_long)

        self._short = _PackedLists(
            docs[~is_long],
            scores[~is_long],
            np.bincount(terms[~is_long], minlength=n_terms),
        )
        doc_order = np.flatnonzero(is_long)[np.argsort(docs[is_long], kind="stable")]
        rows = self._long_row[terms[doc_order]].astype(np.min_scalar_type(self._n_long))
        docs, scores = docs[doc_order], scores[doc_order]
        self._long = _PackedLists(rows, scores, np.bincount(docs, minlength=self._size))
        posting_offsets = np.searchsorted(docs, band_offsets)
        self._bands = [
            _build_band(
                slice(*band_offsets[i : i + 2]),
                block_counts[i],
                is_long_in_band[:, i],
                rows[span],
                docs[span],
                scores[span],
            )
            for i, span in enumerate(map(slice, posting_offsets, posting_offsets[1:]))
            if span.start < span.stop
        ]
        self.evaluated = 0

    def search(self, terms: np.ndarray, k: int, best: Hits = Hits()) -> Hits:
        """Return the top ``k`` hits for any of the distinct ``terms``, merged with ``best`` from earlier shards."""
        return self.search_all([terms], k, [best])[0]

    def search_all(
        self, queries: Sequence[np.ndarray], k: int, best: Sequence[Hits]
    ) -> list[Hits]:
        """Run ``search`` for a batch of queries, which is faster than running them one at a time."""
        query_inputs = zip(
            queries,
            self._long_bounds(queries, [hits.threshold(k) for hits in best]),
            best,
            strict=True,
        )
        return [
            self._prune(terms, term_mask, long_bounds, k, hits)
            for terms, (term_mask, long_bounds), hits in query_inputs
        ]

    def _long_bounds(
        self, queries: Sequence[np.ndarray], thresholds: list[float]
    ) -> Iterator[tuple]:
        """Yield, for each query, a 0/1 mask of its long lists and a per-document upper bound on their total score."""
        batch_size = min(
            max(_GROUP_CELLS // max(self._size, self._n_long), 1), _QUERY_GROUP
        )
        buffer = np.zeros((batch_size, self._size), np.float32)
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            cutoffs = _MINOR_SHARE * np.array(thresholds[start : start + batch_size])
            # Terms without a long list have index -1, so they map to the unused last column.
            term_masks = np.zeros((len(batch), self._n_long + 1), np.float32)
            upper_bounds = buffer[: len(batch)]
            term_masks[
                np.repeat(np.arange(len(batch)), list(map(len, batch))),
                self._long_row[np.concatenate(batch)],
            ] = 1
            for positions, rows, block_max, band_max in self._bands:
                band_masks = term_masks.take(rows, axis=1)
                block_bounds = upper_bounds[:, positions].reshape(
                    len(batch), -1, block_max.shape[1]
                )
                band_bounds = band_masks @ band_max
                above_cutoff = band_bounds > cutoffs
                block_bounds[~above_cutoff] = band_bounds[~above_cutoff, None, None]
                block_bounds[above_cutoff] = (band_masks[above_cutoff] @ block_max)[
                    :, None
                ]
            yield from zip(term_masks, upper_bounds)

    def _prune(
        self,
        terms: np.ndarray,
        term_mask: np.ndarray,
        long_bounds: np.ndarray,
        k: int,
        best: Hits,
    ) -> Hits:
        docs, scores, _ = self._short.joined(terms)
        short_scores = np.bincount(docs, scores, self._size)
        upper_bounds = short_scores + long_bounds
        pivots = np.flatnonzero(upper_bounds > best.threshold(k))
        batch_size = 4 * k
        while len(pivots):
            if len(pivots) > batch_size:
                pivots = pivots[np.argpartition(-upper_bounds[pivots], batch_size)]
            batch = pivots[:batch_size]
            pivots = pivots[batch_size:]
            rows, scores, lengths = self._long.joined(batch)
            long_scores = np.bincount(
                np.arange(len(batch)).repeat(lengths),
                term_mask.take(rows) * scores,
                len(batch),
            )
            best = best.merged(
                self._doc_ids[batch], short_scores[batch] + long_scores, k
            )
            pivots = pivots[upper_bounds[pivots] > best.threshold(k)]
            batch_size = 4 * batch_size
            self.evaluated += len(batch)
        return best


def _merged(
    parts: list[ScoredPostingLists], n_terms: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge ``parts`` into term, document and score arrays sorted by term. Empties ``parts`` in place."""
    doc_freqs = np.zeros(n_terms, np.int64)
    for part in parts:
        doc_freqs[part.terms] += part.sizes
    write_offsets = counts_to_offsets(doc_freqs)
    doc_offset = 0
    docs = np.empty(write_offsets[-1], np.int32)
    scores = np.empty(write_offsets[-1])
    while parts:
        part = parts.pop(0)
        positions = concat_ranges(
            write_offsets[part.terms], part.sizes.astype(np.int64)
        )
        docs[positions], scores[positions] = (
            part.docs.astype(np.int32) + doc_offset,
            part.scores,
        )
        write_offsets[part.terms] += part.sizes
        doc_offset += len(part.doc_ids)
    return np.repeat(np.arange(n_terms, dtype=np.int32), doc_freqs), docs, scores


def _assign_topics(docs: np.ndarray, doc_freqs: np.ndarray, n_docs: int) -> np.ndarray:
    """Cluster documents into topics. The clustering never changes the hits, but a good one lets queries skip bands.

    Each topic is seeded with the most frequent term of the unassigned documents, then refined by k-means.
    """
    top_terms = np.argsort(-doc_freqs, kind="stable")[:_TOPIC_TERMS]
    docs = docs[
        concat_ranges(counts_to_offsets(doc_freqs)[top_terms], doc_freqs[top_terms])
    ].astype(np.intp)
    terms = np.repeat(np.arange(len(top_terms)), doc_freqs[top_terms])
    topics = np.full(n_docs, _TOPICS - 1)
    for topic in range(_TOPICS - 1):
        is_unassigned = topics[docs] > topic
        topics[
            docs[
                is_unassigned
                & (terms == np.bincount(terms[is_unassigned], minlength=1).argmax())
            ]
        ] = topic
    for _ in range(2):
        centroids = np.bincount(
            topics[docs] * len(top_terms) + terms, minlength=_TOPICS * len(top_terms)
        ).reshape(_TOPICS, -1)
        centroids = centroids / np.linalg.norm(centroids, axis=1, keepdims=True).clip(
            min=1
        )
        topics = np.argmax(
            [np.bincount(docs, centroid[terms], n_docs) for centroid in centroids],
            axis=0,
        )
    return topics.astype(np.int32)


def _assign_positions(
    band_ids: np.ndarray,
    lengths: np.ndarray,
    block_counts: np.ndarray,
    block_sizes: np.ndarray,
) -> np.ndarray:
    """Return each document's position. A band stores the first document of every block, then the second, and so on."""
    rank = (
        np.argsort(np.lexsort((lengths, band_ids)))
        - counts_to_offsets(np.bincount(band_ids))[band_ids]
    )
    block, slot = np.divmod(rank, block_sizes[band_ids])
    return (
        counts_to_offsets(block_counts * block_sizes)[band_ids]
        + slot * block_counts[band_ids]
        + block
    )


def _build_band(
    positions: slice,
    n_blocks: int,
    is_long: np.ndarray,
    rows: np.ndarray,
    docs: np.ndarray,
    scores: np.ndarray,
) -> _Band:
    """Compute a band's maxima, inflated so that their sum remains an upper bound despite float32 rounding error."""
    block_max = np.zeros((is_long.sum(), n_blocks), np.float32)
    inflated_scores = (scores * (1 + (len(block_max) + 2) * 2.0**-23)).astype(
        np.float32
    )
    flat_indices = (np.cumsum(is_long) - 1)[rows] * n_blocks + (
        docs.astype(np.int64) - positions.start
    ) % n_blocks
    np.maximum.at(block_max.ravel(), flat_indices, inflated_scores)
    return _Band(positions, np.flatnonzero(is_long), block_max, block_max.max(axis=1))
