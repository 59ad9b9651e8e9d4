"""Compare token alignments and scores with a reference that tokenizes full texts and enumerates every link."""

import hashlib
from collections import Counter, defaultdict
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pagetide.llm import alignment, queries
from pagetide.llm.tokenizer_pair import TokenizerPair
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXT,
    doc,
    documents,
    read_sample,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import collect_tuples


@pytest.fixture(scope="module")
def files(tokenizer_dir):
    return f"{tokenizer_dir}/byte_bpe_50k.json", f"{tokenizer_dir}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def aligner(files):
    return alignment.Aligner(
        TokenizerPair(*(Path(file).read_bytes() for file in files))
    )


@pytest.fixture(scope="module")
def plain_groups(files):
    """Return a two-pointer reference aligner that always advances the token list with the smaller byte offset."""
    bpe = Tokenizer.from_file(files[0])
    sp_model = SentencePieceProcessor(model_file=files[1])
    bpe.encode_special_tokens = True

    def get_piece_bytes(token_id):
        piece = sp_model.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if sp_model.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )

    def align_text(text):
        if (
            not text
            or b"".join(map(get_piece_bytes, b := sp_model.encode(text)))
            != f" {text}".encode()
        ):
            return []
        a = bpe.encode(f" {text}", add_special_tokens=False).ids[::-1]
        b = b[::-1]
        groups = []
        offset_diff = 0
        while a or b:
            if offset_diff == 0:
                groups.append(([], []))
            if offset_diff <= 0:
                offset_diff += len(bpe.id_to_token(a[-1]))
                groups[-1][0].append(a.pop())
            else:
                offset_diff -= len(get_piece_bytes(b[-1]))
                groups[-1][1].append(b.pop())
        return groups

    return align_text


def format_groups(groups):
    return ";".join(
        "|".join(",".join(map(str, side)) for side in group) for group in groups
    )


def reference_alignment(rows, align_text):
    groups_per_doc = [align_text(row["text"]) for row in rows]
    links_per_doc = [
        Counter(link for a, b in groups for link in product(a, b))
        for groups in groups_per_doc
    ]
    doc_freqs = Counter(link for link_counts in links_per_doc for link in link_counts)
    max_doc_freqs = defaultdict(int)
    for (a, _), count in doc_freqs.items():
        max_doc_freqs[a] = max(max_doc_freqs[a], count)
    results = []
    for row, groups, link_counts in zip(rows, groups_per_doc, links_per_doc):
        serialized = format_groups(groups)
        sizes = (
            *(sum(len(group[side]) for group in groups) for side in (0, 1)),
            len(groups),
            link_counts.total(),
        )
        best_links = sum(
            occurrences
            for link, occurrences in link_counts.items()
            if doc_freqs[link] == max_doc_freqs[link[0]]
        )
        count_sum = sum(
            occurrences * doc_freqs[link] for link, occurrences in link_counts.items()
        )
        results.append(
            (
                row["doc_id"],
                *sizes,
                best_links,
                count_sum,
                serialized and hashlib.sha256(serialized.encode()).hexdigest(),
            )
        )
    return sorted(results, key=repr)


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(texts=st.lists(EDGE_CASE_TEXT, min_size=1, max_size=6))
def test_per_word_alignment_matches_full_text_alignment(aligner, plain_groups, texts):
    groups = aligner.align(pa.array(texts, pa.large_string()))[0]
    assert groups.to_pylist() == [format_groups(plain_groups(text)) for text in texts]


def test_find_common_boundaries_returns_split_indices_for_both_lists():
    assert alignment.find_common_boundaries([2, 1, 3, 1], [3, 1, 2, 1]) == (
        [2, 3, 4],
        [1, 3, 4],
    )
    assert alignment.find_common_boundaries([], []) == ([], [])


@pytest.mark.parametrize("broadcast_pairs", [alignment.BROADCAST_PAIRS, 0])
def test_edge_cases_match_reference_with_and_without_broadcast(
    spark, tmp_path, monkeypatch, plain_groups, broadcast_pairs
):
    monkeypatch.setattr(alignment, "BROADCAST_PAIRS", broadcast_pairs)
    rows = [
        *EDGE_CASE_ROWS,
        doc(20, "a ▁mark is lost"),
        doc(21, " "),
        doc(22, "a" + "=" * 999),
        doc(23, "𓀀 \x00  b "),
    ]
    actual = collect_tuples(
        queries.align_tokenizers(spark, write_corpus(tmp_path, rows))
    )
    assert sorted(actual, key=repr) == reference_alignment(rows, plain_groups)
    assert {row[0] for row in actual if row[1:] == (0, 0, 0, 0, 0, 0, "")} == {1, 2, 20}


def test_million_token_group_is_scored_without_exploding_links(spark):
    tokens = 4 * np.array([7] * 500_000 + [1] + [2] * 499_999, "<i4")
    tokens[[499_999, -1]] += 1, 2
    aligned_df = spark.createDataFrame(
        [(1, tokens.tobytes())] * 2, "doc_id long, packed binary"
    )
    assert set(collect_tuples(alignment.score_links(aligned_df).drop("doc_id"))) == {
        (500_000**2, 500_000**2, 2 * 500_000**2)
    }
    assert sorted(collect_tuples(alignment.count_pairs(aligned_df))) == [
        (7, 1, 2, True),
        (7, 2, 2, True),
    ]


def test_parses_groups_and_handles_conflicting_columns_and_empty_input(
    spark, no_docs, files, plain_groups
):
    aligned_df = alignment.align(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS[:9])),
        *files,
        keep=CONFLICTING_COLUMNS,
    )
    scored_df = alignment.score_links(aligned_df, keep=[*CONFLICTING_COLUMNS, "groups"])
    assert scored_df.columns == [
        *CONFLICTING_COLUMNS,
        "groups",
        *alignment.SCORE_COLUMNS,
    ]
    groups = [
        list(map(tuple, row[0]))
        for row in scored_df.select(
            alignment.parse_groups(scored_df["groups"])
        ).collect()
    ]
    assert sorted(groups) == sorted(
        plain_groups(row["text"]) for row in EDGE_CASE_ROWS[:9]
    )
    assert [(row["doc"], row["count"]) for row in scored_df.collect()] == [
        ("own doc", "own count")
    ] * 9
    no_tokens_df = alignment.score_links(
        alignment.align(documents(spark, EDGE_CASE_ROWS[:2]), *files)
    )
    assert sorted(collect_tuples(no_tokens_df)) == [(1, 0, 0, 0), (2, 0, 0, 0)]
    assert alignment.score_links(alignment.align(no_docs, *files)).collect() == []


def test_sample_corpus_matches_reference(spark, sample_dir, plain_groups):
    actual = collect_tuples(queries.align_tokenizers(spark, sample_dir))
    assert sorted(actual, key=repr) == reference_alignment(
        read_sample(sample_dir), plain_groups
    )
