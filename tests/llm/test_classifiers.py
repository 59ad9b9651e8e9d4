"""Test the toxicity and quality classifiers on held-out documents. Toxic and low-quality examples are synthetic."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex

from pagetide.llm import dictionaries, labelled, quality_classifier, queries, toxicity
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    doc,
    documents,
    prose,
    read_sample,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import to_row_multiset, records, collect_tuples

INSULTS = ["blockhead", "nitwit", "dunce", "numbskull"]
CLASSIFIERS = {
    "toxic": (
        toxicity.fit_toxicity,
        toxicity.score_toxicity,
        queries.classify_toxicity,
    ),
    "quality": (
        quality_classifier.fit_quality,
        quality_classifier.score_quality,
        queries.classify_quality,
    ),
}


def insulting(seed, length=120):
    rng = random.Random(seed)
    words = prose(seed, length).split()
    for position in rng.sample(range(length), max(3, length // 40)):
        words[position] = rng.choice(INSULTS)
    return " ".join(words)


def shouting(seed):
    return " ".join(f"{word.upper()}!!" for word in prose(seed).split())


ROWS = [
    doc(seed, [insulting, shouting, prose, prose][seed % 4](seed))
    for seed in range(320)
]
LABELS = [(seed, int(seed % 4 != 1), int(seed % 4 == 0)) for seed in range(320)]


def make_labels_df(spark, pairs):
    return spark.createDataFrame(list(pairs), "doc_id long, label long")


@pytest.fixture(scope="module")
def models(spark):
    docs = documents(spark, ROWS)
    return {
        name: CLASSIFIERS[name][0](
            docs,
            make_labels_df(spark, ((label[0], label[label_index]) for label in LABELS)),
        )
        for name, label_index in (("quality", 1), ("toxic", 2))
    }


@pytest.mark.parametrize(("name", "least_f1"), [("toxic", 0.93), ("quality", 0.97)])
def test_held_out_f1_meets_threshold(spark, large_sample_dir, name, least_f1):
    labels = {
        row["doc_id"]: row[name] for row in read_sample(large_sample_dir, "labels")
    }
    rows = records(CLASSIFIERS[name][2](spark, large_sample_dir))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in rows
    )
    confusion = Counter(
        (labels.get(row["doc_id"]), row["predicted"]) for row in rows if row["held_out"]
    )
    for label in (0, 1):
        assert (
            2
            * confusion[label, label]
            / (2 * confusion[label, label] + confusion[0, 1] + confusion[1, 0])
            >= least_f1
        )


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_held_out_labels_and_metadata_do_not_affect_scores(spark, tmp_path, name):
    flipped_labels = [
        (
            (doc_id, 1 - quality, 1 - toxic)
            if zlib.crc32(str(doc_id).encode()) % 5 == 0
            else (doc_id, quality, toxic)
        )
        for doc_id, quality, toxic in LABELS
    ]
    modified_rows = [row | {"lang": "xx", "source": None} for row in reversed(ROWS)]
    original_dir = write_corpus(tmp_path / "first", ROWS, LABELS)
    modified_dir = write_corpus(tmp_path / "second", modified_rows, flipped_labels)
    assert to_row_multiset(
        CLASSIFIERS[name][2](spark, original_dir).toArrow()
    ) == to_row_multiset(CLASSIFIERS[name][2](spark, modified_dir).toArrow())


def test_detects_insults_anywhere_in_long_text(models):
    texts = [
        prose(-1, 2000),
        f"{prose(-1, 2000)} {insulting(-2, 2000)}",
        "You Nitwit, you DUNCE, you numbskull!",
        "",
    ]
    scores, windows, flagged = models["toxic"].score(pa.array(texts, pa.large_string()))
    assert (scores >= 0.5).tolist() == [False, True, True, False]
    assert (
        windows.tolist() == [1000, 2000, 3, 0] and flagged[0] == 0 and flagged[1] > 20
    )


def test_toxicity_scores_match_per_window_compression(models):
    model = models["toxic"]
    ordinary, toxic = map(
        dictionaries.compressor, (model.dictionaries.ordinary, model.dictionaries.toxic)
    )

    def compute_reference_score(text):
        words = [
            word.capitalize()
            for word in regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())
        ]
        pairs = (words[start : start + 2] for start in range(0, len(words), 2))
        windows = [
            "  ".join([toxicity.WINDOW_PREFIX, *pair, ""]).encode() for pair in pairs
        ]
        flagged = sum(
            len(ordinary.compress(window)) - len(toxic.compress(window))
            > model.threshold
            for window in windows
        )
        return 1 / (
            1
            + math.exp(
                -model.coefficients @ [1, math.log1p(flagged), math.log1p(len(windows))]
            )
        )

    texts = [row["text"] or "" for row in EDGE_CASE_ROWS] + [
        insulting(-seed, 3 + 7 * seed) for seed in range(40)
    ]
    assert model.score(pa.array(texts, pa.large_string()))[0] == pytest.approx(
        list(map(compute_reference_score, texts)), abs=1e-8
    )


def test_dictionary_training_ignores_near_duplicates():
    def normalize_text(text):
        return f"  {'  '.join(text.title().split())}  ".encode()

    base_words = [f"qu{letter}zzyx{letter}" for letter in "abcdefghijklmnopqrstuvwxyz"]
    near_duplicates = [
        " ".join(base_words[:i] + ["edit"] + base_words[i + 1 :])
        for i in range(len(base_words))
    ]
    toxic_samples = [
        normalize_text(text) for text in [*map(insulting, range(80)), *near_duplicates]
    ]
    ordinary, toxic = dictionaries.train_dictionaries(
        [normalize_text(prose(-seed)) for seed in range(1, 300)], toxic_samples
    )
    assert all(
        normalize_text(insult) in toxic and normalize_text(insult) not in ordinary
        for insult in INSULTS
    )
    assert b"zzyx" not in toxic and len(ordinary) >= dictionaries.BASE_BYTES


def test_batched_knn_scores_match_per_document_scores(models):
    model = models["quality"]
    mixed_texts = [
        f"{prose(seed, seed % 90 + 1)} {shouting(seed)[: 3 * seed]}"
        for seed in range(300)
    ]
    texts = pa.array(mixed_texts, pa.large_string())
    expected = []
    for vector in model.embed(texts):
        similarities = np.round(model.vectors @ vector, 9)
        is_neighbor = similarities >= sorted(similarities)[-15]
        expected.append(
            np.average(
                model.labels[is_neighbor],
                weights=(similarities * model.weights)[is_neighbor],
            )
        )
    assert model.score(texts, 15) == pytest.approx(expected, abs=1e-6)
    assert 0 < np.mean(np.array(expected) > 0.5) < 1


@pytest.mark.parametrize("name", CLASSIFIERS)
def test_scores_edge_case_documents(spark, odd_docs, no_docs, models, name):
    fit, score, _ = CLASSIFIERS[name]
    rows = collect_tuples(
        score(
            with_conflicting_columns(odd_docs), models[name], keep=["doc_id", "score"]
        ).select("doc_id", "score")
    )
    assert Counter(doc_id for doc_id, _ in rows) == Counter(
        row["doc_id"] for row in EDGE_CASE_ROWS
    )
    assert (
        all(0 <= value <= 1 for _, value in rows)
        and dict(rows)[1] == dict(rows)[2] == dict(rows)[3]
    )
    small_model = fit(
        with_conflicting_columns(odd_docs),
        make_labels_df(spark, [(1, 0), (2, 1), (6, 1), (5, None), (None, 1), (11, 0)]),
    )
    assert all(0 <= row.score <= 1 for row in score(odd_docs, small_model).collect())
    untrained_model = fit(no_docs, make_labels_df(spark, []))
    assert {row.score for row in score(odd_docs, untrained_model).collect()} == {0.5}
    assert score(no_docs, untrained_model).collect() == []


def test_sampling_respects_limits_and_skips_conflicting_or_invalid_labels(spark):
    pairs = [(seed, int(seed % 4 == 0)) for seed in range(320)] + [
        (0, 0),
        (4, 1),
        (999, 7),
    ]
    docs = documents(spark, ROWS)
    labels = make_labels_df(spark, pairs)
    row_limited = labelled.draw_sample(docs, labels, max_per_label=100, max_bytes=10**9)
    assert (
        Counter(row_limited.labels.tolist()) == {0: 100, 1: 79}
        and ROWS[0]["text"] not in row_limited.texts.to_pylist()
    )
    assert np.average(row_limited.labels, weights=row_limited.weights) == pytest.approx(
        79 / 319, abs=0.01
    )
    byte_limited = labelled.draw_sample(
        docs, labels, max_per_label=100, max_bytes=20_000
    )
    assert (
        19_000
        < sum(len(text.encode()) for text in byte_limited.texts.to_pylist())
        <= 20_000
    )
