"""Scores text quality with a k-nearest-neighbours classifier in a latent semantic space.

Each text is a bag of hashed terms: words, word shapes ("Aa,", "A!!") and shape bigrams. A truncated
SVD of the labelled texts defines the space. Their vectors are broadcast, and every document is
compared with all of them in blocks, so the neighbour search is exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pagetide.llm.batches import map_texts
from pagetide.llm.labelled import draw_sample
from pagetide.llm.words import hash_strings, hash_ngrams, mix_hash64, split_words

# Number of hashed features for each of the three term types.
_NUM_HASH_FEATURES = 512

_SHAPE_RULES = (
    (r"\p{Lu}+", "A"),
    (r"[\p{Ll}\p{Lo}\p{Lm}\p{Lt}\pM]+", "a"),
    (r"\pN+", "9"),
)
_BLOCK_ROWS = 256


@dataclass(frozen=True)
class QualityModel:
    """The projection from term counts to the latent space, plus the labelled unit vectors and their vote weights."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    prior: float

    def embed(self, texts: pa.Array) -> np.ndarray:
        """Return a unit vector for each text, or a zero vector for a text without words."""
        return _normalize_rows(_build_term_matrix(texts) @ self.projection)

    def score(self, texts: pa.Array, neighbours: int) -> np.ndarray:
        """Return the weighted fraction of positive votes among each text's nearest neighbours."""
        scores = np.full(len(texts), self.prior)
        if not len(self.labels):
            return scores
        embeddings = self.embed(texts)
        kth = -min(neighbours, len(self.labels))
        for start in range(0, len(texts), _BLOCK_ROWS):
            # Round so that ties do not depend on floating-point error from how the product is blocked.
            similarities = np.round(
                embeddings[start : start + _BLOCK_ROWS] @ self.vectors.T, 9
            )
            threshold = np.maximum(np.partition(similarities, kth, axis=1)[:, [kth]], 0)
            similarities[similarities < threshold] = 0
            pos_votes = similarities @ (self.weights * self.labels)
            neg_votes = similarities @ (self.weights * (1 - self.labels))
            np.divide(
                pos_votes,
                pos_votes + neg_votes,
                out=scores[start : start + _BLOCK_ROWS],
                where=pos_votes + neg_votes > 0,
            )
        return np.round(scores, 9)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    dimensions: int = 64,
    max_per_label: int = 2500,
    max_bytes: int = 32 << 20,
) -> QualityModel:
    """Fit a model on a sample of ``labels`` (``doc_id``, ``label``), limited by ``max_per_label`` and ``max_bytes``.

    The model holds at most ``2 * max_per_label`` vectors. If the sample lacks either class, the model
    predicts the positive-class prior for every text.
    """
    sample = draw_sample(docs, labels, max_per_label, max_bytes)
    if not sample.has_both_labels:
        return QualityModel(
            np.zeros((3 * _NUM_HASH_FEATURES, 0)),
            np.zeros((0, 0)),
            np.zeros(0),
            np.zeros(0),
            sample.prior,
        )
    term_matrix = np.concatenate(
        [_build_term_matrix(texts).astype(np.float32) for texts in sample.batches()]
    )
    idf = 1 + np.log(
        (1 + len(term_matrix)) / (1 + np.count_nonzero(term_matrix, axis=0))
    )
    term_matrix *= idf
    term_matrix /= np.maximum(
        np.sqrt(np.einsum("ij,ij->i", term_matrix, term_matrix)), 1e-12
    )[:, None]
    components = _randomized_svd(term_matrix, dimensions)
    vectors = _normalize_rows((term_matrix @ components).astype(np.float64))
    return QualityModel(
        idf[:, None] * components, vectors, sample.labels, sample.weights, sample.prior
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    neighbours: int = 15,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Compute a ``score`` from 0 to 1 for each document, using only its text and without a shuffle.

    Votes are weighted by cosine similarity, and all neighbours tied with the k-th are included. A null
    or empty text, or one similar to no training example, gets the positive-class prior.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return map_texts(
        docs,
        lambda texts: [broadcast_model.value.score(texts, neighbours)],
        "score double",
        keep,
    )


def _build_term_matrix(texts: pa.Array) -> np.ndarray:
    """Return the document-term matrix of square-rooted counts of hashed terms."""
    words = split_words(texts)
    shapes = words.distinct
    for pattern, replacement in _SHAPE_RULES:
        shapes = pc.replace_substring_regex(shapes, pattern, replacement)
    shapes = pc.dictionary_encode(shapes)
    shape_hashes = hash_strings(shapes.dictionary)[shapes.indices.to_numpy()][
        words.codes
    ]
    word_hashes = hash_strings(pc.utf8_lower(words.distinct))[words.codes]
    text_indices = words.owners
    # A word repeated consecutively hashes to a separate bigram feature.
    bigram_hashes = mix_hash64(
        hash_ngrams(shape_hashes, 2) + (word_hashes[1:] == word_hashes[:-1])
    )
    is_same_text = text_indices[1:] == text_indices[:-1]

    def count_terms(row_indices: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        flat_indices = row_indices * _NUM_HASH_FEATURES + (
            hashes % np.uint64(_NUM_HASH_FEATURES)
        ).astype(np.int64)
        return np.bincount(
            flat_indices, minlength=len(texts) * _NUM_HASH_FEATURES
        ).reshape(-1, _NUM_HASH_FEATURES)

    return np.sqrt(
        np.hstack(
            [
                count_terms(text_indices, word_hashes),
                count_terms(text_indices, shape_hashes),
                count_terms(
                    text_indices[1:][is_same_text], bigram_hashes[is_same_text]
                ),
            ]
        )
    )


def _randomized_svd(matrix: np.ndarray, num_components: int) -> np.ndarray:
    """Return the top right singular vectors, using randomised subspace iteration (Halko, Martinsson and Tropp, 2011)."""
    basis = np.random.default_rng(0).standard_normal(
        (matrix.shape[1], num_components + 16), matrix.dtype
    )
    for _ in range(4):
        basis, _ = np.linalg.qr(matrix.T @ (matrix @ basis))
    _, _, vt = np.linalg.svd(matrix @ basis, full_matrices=False)
    return basis @ vt[:num_components].T


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)
