"""Test token counts and SentencePiece IDs against the reference tokenizer libraries."""

import json
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2
from tokenizers import Tokenizer

from pagetide.llm import batches, queries, sentence_pieces, token_counts
from pagetide.llm.words import BoundedCache
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXT,
    read_sample,
    with_conflicting_columns,
)
from tests.support import get_query_plan, records, collect_tuples


def to_string_array(texts):
    return pa.array(texts, pa.large_string())


@pytest.fixture(scope="module")
def bpe_file(tokenizer_dir):
    return f"{tokenizer_dir}/byte_bpe_50k.json"


@pytest.fixture(scope="module")
def piece_file(tokenizer_dir):
    return f"{tokenizer_dir}/piece_bpe_32k.model"


@pytest.fixture(scope="module")
def counters(bpe_file):
    reference = Tokenizer.from_file(bpe_file)
    counter = token_counts.TokenCounter(json.loads(Path(bpe_file).read_bytes()))
    return counter, lambda text: len(
        reference.encode(text or "", add_special_tokens=False)
    )


@pytest.fixture(scope="module")
def encoders(piece_file):
    model = sentencepiece_model_pb2.ModelProto.FromString(Path(piece_file).read_bytes())
    return sentence_pieces.Transducer(model), SentencePieceProcessor(
        model_file=piece_file
    )


@settings(max_examples=400, deadline=None, derandomize=True)
@given(texts=st.lists(EDGE_CASE_TEXT, min_size=1, max_size=4))
def test_token_counts_match_reference(counters, texts):
    counter, reference_count = counters
    assert counter.count(to_string_array(texts))[1].tolist() == list(
        map(reference_count, texts)
    )


def test_token_counts_match_reference_across_unicode_planes(counters):
    counter, reference_count = counters
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 17),
        *range(0xE000, 0x34000, 13),
        *range(0x34000, 0x110000, 997),
    ]
    texts = [
        f"{chr(code_point)}'s 1{chr(code_point)}\n\n{chr(code_point)}"
        for code_point in [*code_points, 0x33479]
    ]
    assert counter.count(to_string_array(texts))[1].tolist() == list(
        map(reference_count, texts)
    )


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert (
        token_counts.count_merges(
            b"abc", {(b"b", b"c"): 0, (b"a", b"b"): 1, (b"ab", b"c"): 2}
        )
        == 1
    )
    assert token_counts.count_merges(b"aaab", {(b"a", b"a"): 0, (b"a", b"b"): 1}) == 2


def test_counts_tokens_in_edge_case_documents(odd_docs, no_docs, bpe_file, counters):
    counts_df = token_counts.count_tokens(
        with_conflicting_columns(odd_docs), bpe_file, keep=["doc_id", "N_TOKENS", "a.b"]
    )
    texts = [(row["doc_id"], row["text"] or "") for row in EDGE_CASE_ROWS]
    expected = [
        (doc_id, "own a.b", len(text.encode()), counters[1](text))
        for doc_id, text in texts
    ]
    assert Counter(collect_tuples(counts_df)) == Counter(expected)
    assert token_counts.count_tokens(no_docs, bpe_file).collect() == []


def test_counts_sample_tokens_without_shuffle(spark, sample_dir, counters):
    counts_df = queries.count_document_tokens(spark, sample_dir)
    expected = {
        row["doc_id"]: counters[1](row["text"]) for row in read_sample(sample_dir)
    }
    assert {
        row["doc_id"]: (row["n_tokens"], row["over_limit"])
        for row in records(counts_df)
    } == {doc_id: (count, count > 1024) for doc_id, count in expected.items()}
    assert "Exchange" not in get_query_plan(
        counts_df
    ) and "struct<doc_id:bigint,text:string>" in get_query_plan(counts_df)


def test_rejects_non_byte_level_tokenizer(odd_docs, tokenizer_dir):
    with pytest.raises(ValueError, match="byte-level"):
        token_counts.count_tokens(odd_docs, f"{tokenizer_dir}/word_bpe_49k.json")


@settings(max_examples=400, deadline=None, derandomize=True)
@given(
    texts=st.lists(
        EDGE_CASE_TEXT | st.text(" ae=-", max_size=40), min_size=1, max_size=4
    )
)
def test_shortest_path_encoding_matches_reference(encoders, texts):
    transducer, reference = encoders
    ids = transducer.encode(to_string_array(texts))
    assert ids.to_pylist() == reference.encode(texts)
    assert transducer.decode(ids).to_pylist() == [
        text.replace("▁", " ") for text in texts
    ]


@settings(max_examples=300, deadline=None, derandomize=True)
@given(ids=st.lists(st.integers(0, 300) | st.integers(0, 31_999), max_size=8))
def test_decoding_arbitrary_ids_matches_reference(encoders, ids):
    transducer, reference = encoders
    assert transducer.decode(pa.array([ids], pa.list_(pa.int32()))).to_pylist() == [
        reference.decode(ids)
    ]


def test_unigram_model_selects_highest_scoring_path(piece_file):
    # Reuse the public model's vocabulary as a unigram model with synthetic scores.
    model = sentencepiece_model_pb2.ModelProto.FromString(Path(piece_file).read_bytes())
    model.trainer_spec.model_type = sentencepiece_model_pb2.TrainerSpec.UNIGRAM
    for piece_id, piece in enumerate(model.pieces):
        piece.score = -1 - piece_id * 7919 % 1009 / 128
    texts = ["Unbelievably long words, shortened.", "naïve 😀 encoders\n  differ"]
    reference = SentencePieceProcessor(model_proto=model.SerializeToString())
    assert sentence_pieces.Transducer(model).encode(
        to_string_array(texts)
    ).to_pylist() == reference.encode(texts)


def test_edge_case_documents_round_trip(odd_docs, no_docs, piece_file, encoders):
    encoded_df = sentence_pieces.encode(
        with_conflicting_columns(odd_docs), piece_file, keep=["doc_id", "ids"]
    )
    texts = [(row["doc_id"], row["text"] or "") for row in EDGE_CASE_ROWS]
    assert Counter(
        (doc_id, *ids) for doc_id, ids in collect_tuples(encoded_df)
    ) == Counter((doc_id, *encoders[1].encode(text)) for doc_id, text in texts)
    assert Counter(
        collect_tuples(sentence_pieces.decode(encoded_df, piece_file))
    ) == Counter(texts)
    assert (
        sentence_pieces.decode(
            sentence_pieces.encode(no_docs, piece_file), piece_file
        ).collect()
        == []
    )


def test_decode_handles_null_and_unknown_ids(spark, piece_file):
    ids_df = spark.createDataFrame(
        [(1, None), (2, [1, None, 99_999, 2])], "doc_id long, ids array<int>"
    )
    assert sorted(collect_tuples(sentence_pieces.decode(ids_df, piece_file))) == [
        (1, ""),
        (2, " ⁇  ⁇ "),
    ]


def test_sample_encoding_matches_reference(spark, sample_dir, encoders):
    rows = records(queries.encode_sentence_pieces(spark, sample_dir))
    actual = {row["doc_id"]: (row["ids"], row["round_trips"]) for row in rows}
    assert actual == {
        row["doc_id"]: (encoders[1].encode(row["text"]), True)
        for row in read_sample(sample_dir)
    }


def test_batches_and_cache_respect_size_limits(monkeypatch):
    monkeypatch.setattr(batches, "BATCH_BYTES", 10)
    sizes = pa.array([4, None, 6, 1, 50, 2])
    assert [
        batch.to_pylist() for batch in batches.iter_bounded_slices(sizes, sizes)
    ] == [[4, None, 6], [1], [50], [2]]
    cache = BoundedCache(len, capacity=2, longest=3)
    assert cache.each(to_string_array(["a", "bb", "ccc", "long"])) == [1, 2, 3, 4]
    assert len(cache) <= 2 and b"long" not in cache
