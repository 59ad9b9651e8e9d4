"""Test pattern matching against reference regexes, and learned formats against unseen credentials.

All credentials here are fake and generated from random characters.
"""

import hashlib
import random
import re
import string
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagetide.llm import automata, queries, secret_scan
from pagetide.llm.words import to_byte_buffer
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    doc,
    documents,
    prose,
    read_sample,
    with_conflicting_columns,
)
from tests.support import to_row_multiset, records, collect_tuples

NO_FORMATS = secret_scan.SecretFormats({}, [])
RULES = [
    (
        "assign",
        r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        re.I,
        6,
    ),
    ("access", "(AKIA[A-Z0-9]+)", 0, 20),
    ("hex", "([0-9a-f]+)", 0, 24),
]
FRAGMENTS = [
    "token",
    "Api_Key",
    "ſecret",
    "=",
    ": ",
    '"',
    " ",
    "é😀",
    "AKIA",
    "Z9" * 8,
    "0a" * 6,
    "x.",
    "PASSWD='",
]


def base_spans(text):
    matches = [
        (match.start(1), rule_index, kind, match.end(1))
        for rule_index, (kind, pattern, flags, min_length) in enumerate(RULES)
        for match in re.finditer(pattern, text or "", flags | re.ASCII)
        if len(match[1]) >= min_length
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def make_fake_api_key(seed):
    return "tk_live_" + "".join(
        random.Random(seed).choices(string.ascii_letters + string.digits, k=24)
    )


def log_likelihoods(automaton, *tokens):
    data, offsets = to_byte_buffer(pa.array(tokens))
    return automaton.log_likelihood(data, offsets[:-1], offsets[1:])


@pytest.fixture(scope="module")
def formats(spark):
    rows = [
        doc(
            seed,
            f"{prose(seed)} api_key = {make_fake_api_key(seed)} {'kalomirentu' * 2}",
        )
        for seed in range(120)
    ]
    return secret_scan.learn_formats(secret_scan.label_examples(documents(spark, rows)))


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=3,
    )
)
def test_spans_match_reference_regexes(texts):
    spans_per_text = secret_scan._scan(
        pa.array(texts, pa.large_string()), NO_FORMATS, 0
    )
    assert [[span[:3] for span in spans] for spans in spans_per_text] == list(
        map(base_spans, texts)
    )


def test_automaton_keeps_prefix_states_and_merges_random_suffix_into_loop():
    automaton = automata.infer_automaton(
        make_fake_api_key(seed).encode() for seed in range(300)
    )
    assert len(automaton.bits) < 60
    assert np.allclose(np.exp2(automaton.bits).sum(axis=1), 1)
    unseen_score, wrong_prefix_score = log_likelihoods(
        automaton,
        make_fake_api_key(-1),
        make_fake_api_key(-1).replace("tk_live", "zz_test"),
    )
    assert unseen_score > wrong_prefix_score + 30 and unseen_score > -6.5 * 24


def test_detects_learned_format_without_keyword(spark, formats):
    non_secrets = "4111111111111111 kalomirentushovin INTERNATIONALISATION 2024-01-01/2024-02-01 some_long_file-name"
    rows = [
        doc(seed, f"é {make_fake_api_key(1000 + seed)}. {non_secrets}")
        for seed in range(30)
    ]
    spans_per_doc = [
        row["spans"]
        for row in records(secret_scan.find_secrets(documents(spark, rows), formats))
    ]
    assert [
        [tuple(span.values())[:4] for span in spans] for spans in spans_per_doc
    ] == [[("learned", 2, 34, "assign")]] * 30


def learn_formats_from_values(spark, values):
    examples = [("own", value) for value in values] + [
        (secret_scan.ORDINARY, word) for word in prose(0, 900).split()
    ]
    return secret_scan.learn_formats(
        spark.createDataFrame(examples, "kind string, value string")
    )


def find_secret_values(text, formats):
    (spans,) = secret_scan._scan(pa.array([text], pa.large_string()), formats, 24)
    return [text[start:end] for _, start, end, *_ in spans]


def test_learns_eight_character_format(spark):
    formats = learn_formats_from_values(
        spark,
        (f"Qz_{random.Random(seed).randrange(10_000):04}X" for seed in range(300)),
    )
    assert find_secret_values(
        f"{prose(1)} Qz_0815X, 20240101 or PIN-CODE", formats
    ) == ["Qz_0815X"]


def test_detects_whole_dotted_tokens_and_embedded_secrets(spark, formats):
    def make_signed_token(seed):
        return f"ey{make_fake_api_key(seed)[8:]}.{make_fake_api_key(-seed)[8:]}=="

    dotted_formats = learn_formats_from_values(
        spark, map(make_signed_token, range(200))
    )
    assert find_secret_values(
        f"It is...{make_signed_token(999)}. See www.example.org.", dotted_formats
    ) == [make_signed_token(999)]
    padded_text = (
        f"{'kalomirentu.' * 40}key={make_fake_api_key(999)}.{'kalomirentu.' * 40}"
    )
    assert find_secret_values(padded_text, formats) == [make_fake_api_key(999)]


def test_log_likelihoods_match_sequential_reference(formats):
    def reference_log_likelihood(automaton, token):
        state, total = 0, 0.0
        for byte in token.encode():
            state, total = (
                automaton.following[state, byte],
                total + automaton.bits[state, byte],
            )
        return total + automaton.bits[state, 0]

    # This automaton's state depends on the entire input, so a chunk's end state cannot be inferred from its suffix.
    counting_automaton = automata.Automaton(
        -np.random.default_rng(0).random((5, 256)),
        np.add.outer(range(5), range(256)) % 5,
    )
    lengths = (0, 1, 24, 255, 256, 257, 512, 513, 3000)
    tokens = [
        "".join(random.Random(length).choices(automata.ALPHABET.decode(), k=length))
        for length in lengths
    ]
    for automaton in (
        counting_automaton,
        *formats.credentials.values(),
        *formats.ordinary,
    ):
        assert log_likelihoods(automaton, *tokens) == pytest.approx(
            [reference_log_likelihood(automaton, token) for token in tokens]
        )


def test_scores_entire_five_megabyte_token_within_time_limit(formats):
    token = make_fake_api_key(0) + "".join(
        random.Random(0).choices(string.ascii_letters + string.digits, k=5 << 20)
    )
    start_time = time.process_time()
    assert find_secret_values(f"An image: {token} ends", formats) == [token]
    assert time.process_time() - start_time < 30


def test_redaction_masks_overlapping_secrets_once(spark, formats):
    rows = [
        doc(1, f"é token='{'a1' * 20}' {make_fake_api_key(-5)}"),
        doc(2, f"{'0f' * 12} and secret=abc"),
    ]
    redacted_df = (
        secret_scan.redact(documents(spark, rows), formats)
        .orderBy("doc_id")
        .select("text")
    )
    assert collect_tuples(redacted_df) == [
        ("é token='[SECRET]' [SECRET]",),
        ("[SECRET] and secret=abc",),
    ]


def test_edge_case_documents_pass_through_unchanged(odd_docs, no_docs, formats):
    docs_df = with_conflicting_columns(odd_docs)
    assert to_row_multiset(
        secret_scan.redact(docs_df, formats).toArrow()
    ) == to_row_multiset(docs_df.toArrow())
    secrets_df = secret_scan.find_secrets(
        docs_df, secret_scan.learn_formats(secret_scan.label_examples(docs_df))
    )
    assert Counter(
        (doc_id, *spans) for doc_id, spans in collect_tuples(secrets_df)
    ) == Counter((row["doc_id"],) for row in EDGE_CASE_ROWS)
    assert (
        secret_scan.redact(
            no_docs, secret_scan.learn_formats(secret_scan.label_examples(no_docs))
        ).collect()
        == []
    )


def test_sample_matches_base_spans_without_false_positives(spark, sample_dir):
    def build_expected_row(row):
        spans = base_spans(row["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        kind_counts = Counter(kind for kind, *_ in spans)
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        return (
            row["doc_id"],
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
            digest,
            serialized_spans,
            0,
        )

    assert Counter(collect_tuples(queries.scan_secrets(spark, sample_dir))) == Counter(
        map(build_expected_row, read_sample(sample_dir))
    )
