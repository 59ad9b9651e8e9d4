"""Check packing plans against their bounds and packed sequences against the reference tokenizer."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from pagetide.llm import packing, packing_plan, queries
from pagetide.llm.words import BoundedCache
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXT,
    read_sample,
    with_conflicting_columns,
)
from tests.support import to_row_multiset, records

HISTOGRAMS = st.dictionaries(
    st.integers(1, 30), st.integers(1, 6) | st.just(10**9), max_size=8
)

# Synthetic words that change byte length under normalization or resemble the tokenizer's special tokens and markers.
NORMALIZATION_EDGE_CASES = [
    "İ",
    "e\u0301",
    "\u212a",
    "ẞ",
    "Ⱥ",
    "\u0958",
    "\u2003",
    "<|ENDOFTEXT|>",
    "<|endoftext|>\u0338",
    "</w>",
]


def count_sequences(patterns):
    return sum(pattern.times for pattern in patterns)


def assert_no_gaps(rows, capacity):
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row["offset"]):
        assert row["offset"] == sequence_lengths[row["sequence_id"]]
        sequence_lengths[row["sequence_id"]] += row["length"]
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return len(sequence_lengths)


def expected_pieces(rows, tokenizer_file, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    for row in rows:
        ids = np.array(
            [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 1],
            "<u4",
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece = ids[start : start + capacity]
            yield row["doc_id"], piece_index, start, len(piece), piece.tobytes()


@settings(max_examples=200, deadline=None, derandomize=True)
@given(
    histogram=HISTOGRAMS,
    planner=st.sampled_from([packing_plan.plan_sequences, packing_plan.best_fit]),
)
def test_plan_assigns_each_piece_once_within_capacity(histogram, planner):
    assigned_counts = Counter()
    for contents, num_sequences in planner(histogram, 30):
        assert (
            num_sequences > 0
            and 0 < sum(length * count for length, count in contents) <= 30
        )
        for length, count in contents:
            assigned_counts[length] += count * num_sequences
    assert assigned_counts == histogram


@settings(max_examples=100, deadline=None, derandomize=True)
@given(lengths=st.lists(st.integers(1, 12), min_size=2, max_size=9))
def test_inventory_subset_sum_counts_match_brute_force(lengths):
    inventory = packing_plan._PieceInventory(Counter(lengths), 20)
    inventory.add(lengths.pop(), -1)
    for num_pieces in (1, 2, 3):
        sum_counts = Counter(map(sum, set(combinations(sorted(lengths), num_pieces))))
        assert inventory.ways[num_pieces].tolist() == [
            sum_counts[total] for total in range(21)
        ]


def test_exact_fit_uses_fewer_sequences_than_best_fit():
    histogram = {4: 1000, 3: 2000}
    assert count_sequences(packing_plan.plan_sequences(histogram, 10)) == 1000
    assert count_sequences(packing_plan.best_fit(histogram, 10)) == 1167


def test_large_corpus_has_negligible_padding():
    rng = random.Random(0)
    histogram = Counter(
        min(int(rng.lognormvariate(6.3, 1)) + 1, 4096) for _ in range(200_000)
    )
    patterns = packing_plan.plan_sequences(
        {length: count * 10**6 for length, count in histogram.items()}, 4096
    )
    assert count_sequences(patterns) * 4096 <= 1.002 * sum(
        length * count * 10**6 for length, count in histogram.items()
    )
    assert len(patterns) < 3 * 4096


def test_rejects_piece_exceeding_capacity():
    with pytest.raises(ValueError, match="from 1 to 10"):
        packing_plan.plan_sequences({11: 1}, 10)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packs_edge_case_documents_without_token_loss(
    odd_docs, tokenizer_dir, many_partitions, name
):
    tokenizer_file = f"{tokenizer_dir}/{name}"
    pieces_df = packing.tokenize_and_chunk(
        with_conflicting_columns(odd_docs),
        tokenizer_file,
        1,
        128,
        keep=["doc_id", "length", "offset"],
    )
    packed_df = packing.pack(pieces_df, 128)
    rows = records(packed_df)
    assert Counter(tuple(row.values())[:5] for row in rows) == Counter(
        expected_pieces(EDGE_CASE_ROWS, tokenizer_file, 128)
    )
    assert_no_gaps(rows, 128)
    sequences = {
        row["sequence_id"]: row["ids"]
        for row in records(packing.assemble_sequences(packed_df))
    }
    assert all(
        sequences[row["sequence_id"]][4 * row["offset"] :].startswith(row["ids"])
        for row in rows
    )


def assert_matches_reference_tokenizer(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.large_string()))
    expected = [
        encoder._tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    texts=st.lists(
        st.lists(
            EDGE_CASE_TEXT | st.sampled_from([*NORMALIZATION_EDGE_CASES, " "]),
            max_size=5,
        ).map("".join),
        min_size=1,
    )
)
def test_batched_tokenization_preserves_word_boundaries(tokenizer_dir, texts):
    assert_matches_reference_tokenizer(
        packing._get_encoder(Path(tokenizer_dir, "word_bpe_49k.json").read_bytes()),
        texts,
    )


def test_unicode_code_points_match_reference_tokenizer(tokenizer_dir):
    encoder = packing._get_encoder(
        Path(tokenizer_dir, "word_bpe_49k.json").read_bytes()
    )
    assert encoder._token_bytes is not None
    code_points = [*range(0xD800), *range(0xE000, 0x20000), *range(0x2F800, 0x2FA1E)]
    assert_matches_reference_tokenizer(
        encoder, [f"A{chr(code_point)}" for code_point in code_points]
    )


def test_non_byte_level_tokenizer_falls_back_to_per_word_encoding():
    tokenizer = Tokenizer(
        models.WordPiece({"[UNK]": 0, "ka": 1, "##lo": 2}, unk_token="[UNK]")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    encoder = packing._Encoder(tokenizer.to_str().encode())
    assert encoder._token_bytes is None
    assert_matches_reference_tokenizer(encoder, ["kalo ren ka", "", "kalolo é"])


def test_cache_eviction_retains_earliest_entries():
    cache = BoundedCache(len, capacity=4, retained=2)
    assert [cache[word] for word in ("a", "bb", "c", "dd", "eee")] == [1, 2, 1, 2, 3]
    assert list(cache) == ["a", "bb", "eee"]


def test_empty_input_produces_no_sequences(no_docs, tokenizer_dir):
    assert (
        packing.pack(queries.build_training_chunks(no_docs, tokenizer_dir)).collect()
        == []
    )


def test_sample_corpus_packing_is_near_optimal_and_deterministic(
    spark, sample_dir, tokenizer_dir, setting
):
    packed_table = queries.pack_documents(spark, sample_dir).toArrow()
    rows = packed_table.to_pylist()
    expected = expected_pieces(
        read_sample(sample_dir), f"{tokenizer_dir}/word_bpe_49k.json", 4096
    )
    assert Counter(tuple(row.values())[:5] for row in rows) == Counter(
        (*metadata, zlib.crc32(ids)) for *metadata, ids in expected
    )
    assert assert_no_gaps(rows, 4096) <= sum(row["length"] for row in rows) // 4096 + 2
    setting("spark.sql.shuffle.partitions", "3")
    assert to_row_multiset(
        queries.pack_documents(spark, sample_dir).toArrow()
    ) == to_row_multiset(packed_table)
