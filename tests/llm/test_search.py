"""Compare sharded search with WAND pruning against brute-force BM25 scoring."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
import regex
from pyspark.sql.functions import col

from pagetide.llm import queries, search
from pagetide.llm.wand import Hits, ScoredPostingLists, ShardIndex
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    doc,
    documents,
    prose,
    read_sample,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_tuples


def count_terms(text):
    return Counter(regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower()))


def brute_force_search(query_rows, rows, k):
    doc_term_counts = [count_terms(row["text"]) for row in rows]
    postings = defaultdict(list)
    lengths = [term_counts.total() for term_counts in doc_term_counts]
    avg_length = sum(lengths) / len(rows)
    for doc_index, term_counts in enumerate(doc_term_counts):
        for term, count in term_counts.items():
            postings[term].append(
                (
                    doc_index,
                    2.2
                    * count
                    / (count + 1.2 * (0.25 + 0.75 * lengths[doc_index] / avg_length)),
                )
            )
    for query in query_rows:
        scores = Counter()
        for posting_list in map(postings.__getitem__, count_terms(query["text"])):
            for doc_index, weight in posting_list:
                scores[doc_index] += weight * math.log(
                    1
                    + (len(rows) - len(posting_list) + 0.5) / (len(posting_list) + 0.5)
                )
        hits = [
            (round(score, 6), rows[doc_index]["doc_id"])
            for doc_index, score in scores.items()
        ]
        hits.sort(key=lambda hit: (-hit[0], math.inf if hit[1] is None else hit[1]))
        yield from (
            (query["doc_id"], rank, doc_id, score)
            for rank, (score, doc_id) in enumerate(hits[:k], 1)
        )


def assert_same_hits(actual, expected):
    actual, expected = (
        sorted(hits, key=lambda hit: (str(hit[:3]), hit[3]))
        for hits in (collect_tuples(actual), list(expected))
    )
    assert [hit[:3] for hit in actual] == [hit[:3] for hit in expected]
    assert [hit[3] for hit in actual] == pytest.approx(
        [hit[3] for hit in expected], abs=2e-6
    )


def as_queries(docs):
    return docs.withColumn("query_id", col("doc_id"))


def test_matches_brute_force_with_small_shards_blocks_and_ties(spark):
    rows = [doc(seed, prose(seed % 700, 3 + seed % 50)) for seed in range(900)]
    rows += [doc(1000 + i, prose(20, 23)) for i in range(60)]
    query_rows = [*rows[:900:20], doc(-1, "ka"), doc(-2, "nothing known")]
    size_options = {"shard_postings": 2000, "block_terms": 500}
    hits_df = search.search_top_k(
        as_queries(documents(spark, query_rows)),
        documents(spark, rows),
        7,
        **size_options
    )
    assert_same_hits(hits_df, brute_force_search(query_rows, rows, 7))


def test_deduplicates_queries_with_same_terms(spark, monkeypatch):
    rows = [doc(seed, prose(seed, 30)) for seed in range(40)]
    query_rows = [
        doc(query_id, "ka lo mi" if query_id % 2 else "Mi, lo KA ka")
        for query_id in range(200)
    ] + rows[:1]
    executed_queries = []
    original_cells = search.SearchIndex._cells

    def cells_spy(index, distinct_queries, groups):
        executed_queries.extend(distinct_queries.collect())
        return original_cells(index, distinct_queries, groups)

    monkeypatch.setattr(search.SearchIndex, "_cells", cells_spy)
    hits_df = search.search_top_k(
        as_queries(documents(spark, query_rows)), documents(spark, rows), 3
    )
    assert_same_hits(hits_df, brute_force_search(query_rows, rows, 3))
    assert len(executed_queries) == 2


def test_corpus_is_read_once_across_blocks_and_searches(spark, tmp_path):
    rows = [doc(seed, prose(seed, 30)) for seed in range(60)]
    index = search.SearchIndex(
        queries.read_documents(spark, write_corpus(tmp_path, rows))
    )
    # Corrupt the source file so that any further read fails.
    (tmp_path / "documents.parquet").write_text("no longer Parquet")
    for query_rows in (rows[:9], rows[-2:]):
        hits_df = index.search(
            as_queries(documents(spark, query_rows)), 3, block_terms=80
        )
        assert_same_hits(hits_df, brute_force_search(query_rows, rows, 3))


def test_handles_edge_case_documents_and_empty_input(odd_docs, no_docs):
    docs = with_conflicting_columns(odd_docs)
    assert_same_hits(
        search.search_top_k(as_queries(docs), docs, 20),
        brute_force_search(EDGE_CASE_ROWS, EDGE_CASE_ROWS, 20),
    )
    assert search.search_top_k(as_queries(odd_docs), no_docs).collect() == []
    assert search.search_top_k(as_queries(no_docs), odd_docs).collect() == []


def test_pruning_skips_most_documents():
    rng = np.random.default_rng(0)
    has_term = rng.random((4000, 300)) < 1 / np.arange(1, 301) ** 0.9
    score_matrix = has_term * rng.random((4000, 300)) * np.log(np.arange(2, 302))
    terms, docs = np.nonzero(score_matrix.T)
    postings = ScoredPostingLists(
        np.arange(4000),
        np.ones(4000),
        *np.unique_counts(terms),
        docs,
        score_matrix[docs, terms]
    )
    index = ShardIndex([postings], 300)
    query = np.arange(0, 300, 7)
    assert (
        index.search(query, 5).doc_ids.tolist()
        == np.argsort(-score_matrix[:, query].sum(axis=1))[:5].tolist()
    )
    assert index.evaluated < 400


def test_pruning_is_effective_for_long_queries_with_mixed_languages_and_lengths():
    rng = np.random.default_rng(0)
    lengths = rng.choice([50, 300, 2000], 3001)
    language = rng.integers(0, 3, 3001)
    is_same_language = np.arange(600) % 3 == language[:, None]
    has_term = is_same_language & (
        rng.random((3001, 600)) < lengths[:, None] / 8 / np.arange(1, 601)
    )
    score_matrix = has_term * (1 + rng.random((3001, 600)))
    terms, docs = np.nonzero(score_matrix.T)
    postings = ScoredPostingLists(
        np.arange(3001),
        lengths,
        *np.unique_counts(terms),
        docs,
        score_matrix[docs, terms]
    )
    index = ShardIndex([postings], 600)
    long_queries = [np.flatnonzero(row) for row in has_term[lengths == 2000][:50]]
    for query, hits in zip(
        long_queries, index.search_all(long_queries, 5, [Hits()] * 50), strict=True
    ):
        scores = score_matrix[:, query].sum(axis=1)
        assert hits.doc_ids.tolist() == np.argsort(-scores)[:5].tolist()
        assert hits.scores == pytest.approx(scores[hits.doc_ids], abs=1e-6)
    assert index.evaluated < 50 * 25


def test_float32_bounds_do_not_prune_ties():
    # In float32, these scores would be rounded down by more than the tie tolerance.
    scores = np.full(100, 1000.00002)
    docs = np.arange(100)
    index = ShardIndex(
        [
            ScoredPostingLists(
                docs, np.ones(100), np.array([0]), np.array([100]), docs, scores
            )
        ],
        1,
    )
    previous_hits = Hits(np.array([500, 501]), scores[:2])
    assert index.search(np.array([0]), 2, previous_hits).doc_ids.tolist() == [0, 1]


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    rows = read_sample(sample_dir)
    expected = brute_force_search(
        [row for row in rows if row["doc_id"] % 20 == 0], rows, 10
    )
    assert_same_hits(queries.search_similar_documents(spark, sample_dir), expected)
