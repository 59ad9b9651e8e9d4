"""Test similarity join components against a brute-force all-pairs comparison."""

import random
import string
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from pagetide.llm import queries, similarity_join
from pagetide.llm.similarity_join import (
    SimilarityConfig,
    drop_near_duplicates,
    find_components,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    doc,
    documents,
    prose,
    read_sample,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_row_multiset, collect_tuples

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_similarity_join(rows, similarity):
    shingle_sets = []
    for row in rows:
        words = split_words((row["text"] or "").translate(_LOWER))
        starts = range(max(len(words) - similarity.words + 1, bool(words)))
        shingle_sets.append(
            {tuple(words[start : start + similarity.words]) for start in starts}
        )
    components = [{index} for index in range(len(rows))]
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        if (
            min(len(left), len(right))
            >= float(similarity.threshold) * max(len(left), len(right), 1) - 1e-9
        ):
            if (overlap := len(left & right)) and overlap >= similarity.threshold * (
                len(left) + len(right) - overlap
            ):
                for index in (merged := components[i] | components[j]):
                    components[index] = merged
    component_ids = [
        min({rows[member]["doc_id"] for member in component} - {None}, default=None)
        for component in components
    ]
    return Counter(
        zip((row["doc_id"] for row in rows), map(len, shingle_sets), component_ids)
    )


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"w{rng.randrange(12)}"
        ] * rng.randint(len(words) < 2, 1)
    return words


def generate_near_duplicates(seed):
    """Generate star- and chain-shaped clusters of edited documents near the similarity threshold.

    The documents use a small vocabulary, and some clusters share a common passage.
    """
    rng, texts = random.Random(seed), []
    for cluster in range(14):
        words = prose(seed * 100 + cluster, rng.choice([3, 8, 20, 45, 90])).split()
        words += prose(0, 25).split() * (cluster % 2)
        for _ in range(rng.choice([2, 8, 60])):
            texts.append(apply_random_edits(rng, words, rng.randint(0, 4)))
            words = texts[-1] if cluster % 3 == 0 else words
    rng.shuffle(texts)
    return [doc(doc_id, " ".join(words)) for doc_id, words in enumerate(texts)]


@pytest.mark.parametrize(
    ("seed", "similarity"),
    [
        (1, SimilarityConfig()),
        (2, SimilarityConfig(2, 0.85)),
        (3, SimilarityConfig(1, Fraction(3, 5))),
    ],
)
def test_components_match_brute_force(spark, many_partitions, seed, similarity):
    rows = generate_near_duplicates(seed)
    assert Counter(
        collect_tuples(find_components(documents(spark, rows), similarity))
    ) == brute_force_similarity_join(rows, similarity)


def test_sliced_arrow_array_yields_same_shingles():
    texts = [prose(seed).title() for seed in range(9)]
    sliced_texts = pa.array(texts).slice(5).cast(pa.large_string())
    expected = [
        shingles.tolist()
        for shingles in similarity_join.compute_shingle_sets(pa.array(texts[5:]), 4)
    ]
    assert [
        shingles.tolist()
        for shingles in similarity_join.compute_shingle_sets(sliced_texts, 4)
    ] == expected


def test_handles_edge_case_documents_and_threshold_boundary(spark, no_docs):
    words = [f"w{i}" for i in range(23)]
    rows = [
        *EDGE_CASE_ROWS,
        doc(20, "ONE"),
        doc(21, "É"),
        doc(22, "é"),
        doc(None, prose(5)),
    ]
    rows += [
        doc(30, " ".join(words)),
        doc(31, " ".join(words[:20])),
        doc(32, " ".join(words[4:])),
    ]
    actual = Counter(
        collect_tuples(
            find_components(
                with_conflicting_columns(documents(spark, rows)),
                queries.NEAR_DUPLICATE_SIMILARITY,
            )
        )
    )
    assert actual == brute_force_similarity_join(
        rows, queries.NEAR_DUPLICATE_SIMILARITY
    )
    assert {
        (31, 17, 30),
        (32, 16, 32),
        (20, 1, 4),
        (22, 1, 22),
        (2, 0, 2),
        (None, 117, 5),
    } <= set(actual)
    assert find_components(no_docs).collect() == []


def test_deduplication_keeps_one_row_per_component(spark):
    rows = [
        *EDGE_CASE_ROWS,
        doc(20, prose(5) + " more"),
        doc(None, prose(5)),
        doc(30, prose(30)),
        doc(30, prose(30)),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    )
    expected = [
        row for row in EDGE_CASE_ROWS if (row["doc_id"], row["text"]) != (6, prose(6))
    ] + [doc(30, prose(30))]
    assert to_row_multiset(deduplicated_df.toArrow()) == to_row_multiset(
        with_conflicting_columns(documents(spark, expected)).toArrow()
    )


@pytest.fixture
def verified(monkeypatch):
    """Record the number of candidate pairs passed to each ``_verify`` call."""
    pair_counts = []
    original_verify = similarity_join._verify

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(similarity_join, "_verify", count_and_verify)
    return pair_counts


def fill_template(seed, num_slots):
    """Return a 200-word text in which ``num_slots`` words each get one of two suffixes at random."""
    rng = random.Random(seed)
    words = [f"w{position}" for position in range(200)]
    for position in range(5, 11 * num_slots, 11):
        words[position] += rng.choice("ab")
    return " ".join(words)


def test_templated_documents_produce_few_candidate_pairs(spark, monkeypatch, verified):
    monkeypatch.setattr(similarity_join, "_CELL_POSTINGS", 64)
    rows = [doc(seed, fill_template(seed, 15)) for seed in range(500)]
    components_df = find_components(
        documents(spark, rows), queries.NEAR_DUPLICATE_SIMILARITY
    )
    assert Counter(collect_tuples(components_df)) == brute_force_similarity_join(
        rows, queries.NEAR_DUPLICATE_SIMILARITY
    )
    assert sum(verified) < 30 * len(rows)


def test_large_near_duplicate_cluster_avoids_pair_explosion(spark, verified):
    words = prose(1, 200).split()
    rows = [
        doc(
            seed,
            " ".join([*words[: seed % 200], f"own{seed}", *words[seed % 200 + 1 :]]),
        )
        for seed in range(1500)
    ]
    assert collect_tuples(
        find_components(documents(spark, rows)).select("component_id").distinct()
    ) == [(0,)]
    assert sum(verified) < 4 * len(rows)


def test_prefix_is_extended_only_while_shingles_are_rare(spark):
    common_shingles = list(range(100, 116))
    shingle_sets = [
        (1, [1, 2, 3, 4, *common_shingles]),
        (2, [1, 2, 3, 4, *common_shingles]),
        (3, list(range(20, 40))),
        (4, list(range(20, 40))),
    ]
    shingle_sets += [
        (10 + i, [*common_shingles, *range(1000 + 4 * i, 1004 + 4 * i)])
        for i in range(200)
    ]
    shingle_sets = spark.createDataFrame(
        shingle_sets, "set_id long, shingles array<long>"
    ).withColumn("size", lit(20).cast("long"))
    matches = dict(
        collect_tuples(
            similarity_join._choose_prefixes(
                shingle_sets, SimilarityConfig(1, 0.85)
            ).select("set_id", "matches")
        )
    )
    assert matches[1] == 1 and matches[3] > 1 and 10 not in matches


def test_sample_matches_brute_force(spark, sample_dir):
    expected = brute_force_similarity_join(
        read_sample(sample_dir), queries.NEAR_DUPLICATE_SIMILARITY
    )
    assert (
        Counter(collect_tuples(queries.link_close_copies(spark, sample_dir)))
        == expected
    )
