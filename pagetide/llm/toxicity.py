"""Compression-based toxicity scoring: toxic text compresses better with a zstandard dictionary trained on toxic text.

Each text is split into windows, which are compressed with both a toxic and a non-toxic dictionary.
Windows are short because a few words can make a text toxic, and random matches would mask that
signal in a long window. A threshold and a logistic regression convert the bytes saved by the toxic
dictionary into a probability. Both are calibrated on texts held out from dictionary training.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pagetide.llm import dictionaries
from pagetide.llm.batches import iter_bounded_slices, map_texts
from pagetide.llm.labelled import LabelledSample, draw_sample
from pagetide.llm.words import (
    as_bytes,
    to_list_array,
    counts_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    split_terms,
    segment_sum,
)

WINDOW_WORDS = 2

# Words are capitalised and joined with this separator, so a match at the start of a word saves more than one mid-word.
WORD_SEPARATOR = "  "

# zstandard stores a window uncompressed unless it can save a few bytes. This prefix guarantees that it can.
WINDOW_PREFIX = "\0" * 24

_NUM_FOLDS = 4
_THRESHOLDS = range(10)
_RIDGE_PENALTY = 0.05


@dataclass(frozen=True)
class CompressionDictionaries:
    """The contents of the non-toxic (``ordinary``) and toxic zstandard dictionaries."""

    ordinary: bytes
    toxic: bytes

    def savings(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the bytes saved per window by the toxic over the ordinary dictionary, and each text's window count."""
        windows, window_counts = _split_into_windows(texts, WINDOW_WORDS, WINDOW_PREFIX)
        windows = pc.dictionary_encode(windows)
        distinct_windows = as_bytes(windows.dictionary)
        ordinary_sizes, toxic_sizes = (
            np.fromiter(
                map(
                    len,
                    map(dictionaries.compressor(content).compress, distinct_windows),
                ),
                np.int32,
                len(distinct_windows),
            )
            for content in (self.ordinary, self.toxic)
        )
        return (ordinary_sizes - toxic_sizes)[windows.indices.to_numpy()], window_counts


@dataclass(frozen=True)
class ToxicityModel:
    """The dictionaries, the noise threshold for per-window savings, and the logistic regression coefficients."""

    dictionaries: CompressionDictionaries
    threshold: int
    coefficients: np.ndarray

    def score(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's toxicity probability, window count and number of windows above the threshold."""
        savings, window_counts = self.dictionaries.savings(texts)
        flagged_counts = segment_sum(
            savings > self.threshold, counts_to_offsets(window_counts)
        )
        return [
            np.round(
                _sigmoid(
                    _build_features(flagged_counts, window_counts) @ self.coefficients
                ),
                9,
            ),
            window_counts,
            flagged_counts,
        ]


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_per_label: int = 3000,
    max_bytes: int = 24 << 20,
) -> ToxicityModel:
    """Fit a model on a sample of ``labels`` (``doc_id``, ``label``), capped by ``max_per_label`` and ``max_bytes``.

    If either class has no examples, the model predicts the prior of label 1 for every text.
    """
    return fit_on_sample(draw_sample(docs, labels, max_per_label, max_bytes))


def fit_on_sample(sample: LabelledSample) -> ToxicityModel:
    """Calibrate by cross-validation, then train the dictionaries on the full sample."""
    if not sample.has_both_labels:
        return ToxicityModel(
            CompressionDictionaries(b"", b""),
            0,
            np.array([np.log(sample.prior / (1 - sample.prior)), 0, 0]),
        )
    normalized_texts = [
        text
        for texts in sample.batches()
        for text in as_bytes(_split_into_windows(texts)[0])
    ]

    def train_on_subset(train_mask: np.ndarray) -> CompressionDictionaries:
        texts_by_label = (
            list(compress(normalized_texts, train_mask & (sample.labels == label)))
            for label in (0, 1)
        )
        return CompressionDictionaries(
            *dictionaries.train_dictionaries(*texts_by_label)
        )

    folds = np.arange(len(normalized_texts)) % _NUM_FOLDS
    holdout_results = []
    for fold in np.unique(folds):
        fold_dictionaries = train_on_subset(folds != fold)
        holdout_texts = sample.texts.filter(folds == fold)
        holdout_results += map(
            fold_dictionaries.savings,
            iter_bounded_slices(holdout_texts, pc.binary_length(holdout_texts)),
        )
    savings, window_counts = map(np.concatenate, zip(*holdout_results))
    fold_order = np.argsort(folds, kind="stable")
    fits = []
    for threshold in _THRESHOLDS:
        features = _build_features(
            segment_sum(savings > threshold, counts_to_offsets(window_counts)),
            window_counts,
        )
        fits.append(
            (
                *_fit_logistic(
                    features, sample.labels[fold_order], sample.weights[fold_order]
                ),
                threshold,
            )
        )
    _, coefficients, threshold = min(fits, key=lambda fit: fit[0])
    return ToxicityModel(train_on_subset(folds >= 0), threshold, coefficients)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compute each document's ``score`` (0 to 1), ``n_windows`` and ``n_toxic_windows`` without a shuffle.

    The score depends only on the text, which is not truncated. A null or empty text has no windows
    and scores like any other text with no evidence of toxicity.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "score double, n_windows long, n_toxic_windows long"
    return map_texts(
        docs, lambda texts: broadcast_model.value.score(texts), schema, keep
    )


def _split_into_windows(
    texts: pa.Array, window_size: int | None = None, prefix: str = ""
) -> tuple[pa.Array, np.ndarray]:
    """Strip punctuation and return windows of ``window_size`` words, along with each text's window count.

    Without a ``window_size``, each text becomes a single window.
    """
    words = split_terms(texts)
    window_counts = (
        -(-words.counts // window_size)
        if window_size
        else np.ones(len(texts), np.int64)
    )
    starts = words.bounds[offsets_to_group_ids(counts_to_offsets(window_counts))] + (
        window_size or 0
    ) * concat_ranges(np.zeros_like(window_counts), window_counts)
    window_words = to_list_array(
        pc.utf8_capitalize(words.distinct).take(words.codes),
        np.append(starts, words.bounds[-1]),
    )
    prefix, separator, empty = pa.array([prefix, WORD_SEPARATOR, ""], pa.large_string())
    return (
        pc.binary_join_element_wise(
            prefix, pc.binary_join(window_words, separator), empty, separator
        ),
        window_counts,
    )


def _build_features(
    flagged_counts: np.ndarray, window_counts: np.ndarray
) -> np.ndarray:
    """Build per-text features: intercept, log flagged windows, and log total windows to control for random matches."""
    return np.column_stack(
        [np.ones(len(window_counts)), np.log1p(flagged_counts), np.log1p(window_counts)]
    )


def _fit_logistic(
    features: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit a ridge logistic regression with Newton's method and return the loss and coefficients."""
    coefficients = np.zeros(features.shape[1])
    for _ in range(30):
        probs = _sigmoid(features @ coefficients)
        gradient = (
            features.T @ (weights * (probs - labels)) + _RIDGE_PENALTY * coefficients
        )
        hessian = (
            features.T * weights * probs * (1 - probs)
        ) @ features + _RIDGE_PENALTY * np.eye(len(coefficients))
        coefficients -= np.linalg.solve(hessian, gradient)
    margins = (2 * labels - 1) * (features @ coefficients)
    return float(weights @ np.logaddexp(0, -margins)), coefficients


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
