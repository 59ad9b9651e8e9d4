"""Detect credentials using three fixed regex patterns and formats learned from examples.

The patterns recognise a secret by its prefix, its length or the preceding keyword. Their matches can
serve as labelled examples, from which one automaton is inferred per kind. Every token at least as long
as the shortest labelled credential is then scored, which detects the same formats where no pattern
matches. A token containing dots or equals signs is scored whole first, then by part if it is not flagged.
"""

from __future__ import annotations

import random
import re
import string
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    concat,
    greatest,
    length,
    lit,
    struct,
    substr,
    when,
)

from pagetide.llm import automata
from pagetide.llm.batches import nest_columns, map_texts, unnest_columns
from pagetide.llm.words import (
    as_bytes,
    to_string_array,
    build_byte_mask,
    hash_strings,
    match_byte_class,
    find_byte_runs,
    to_byte_buffer,
)
from pagetide.session import materialize_iteration

# Maps each kind to a regex whose last capture group is the secret, and the minimum length of that group.
PATTERNS = {
    "assign": (
        rb"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (rb"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (rb"([0-9a-f]{24,})", 24),
}
LEARNED = "learned"
KINDS = (*PATTERNS, LEARNED)
MASK = "[SECRET]"

# Label for negative examples (tokens that are not credentials).
ORDINARY = "ordinary"

# A token is a run of letters, digits and "+/_-.=". Leading, trailing and consecutive dots count as punctuation.
_TOKEN_BYTES = build_byte_mask(automata.ALPHABET)
_PART_BYTES = build_byte_mask(automata.ALPHABET.translate(None, b".="))

_SPANS_SCHEMA = "spans array<struct<kind: string, start: long, end: long, format: string, bits: double>>"

# Treat numbers, dates, addresses, uppercase words and paths as ordinary in any corpus, even if the examples lack them.
_ORDINARY_ALPHABETS = (
    string.digits,
    string.digits + "-/.",
    string.ascii_uppercase,
    string.ascii_lowercase + "-_/.=",
)


@dataclass(frozen=True)
class SecretFormats:
    """Learned formats: one automaton per credential kind, automata for ordinary tokens, and the minimum credential length."""

    credentials: dict[str, automata.Automaton]
    ordinary: list[automata.Automaton]
    shortest: int = 1

    def spans(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, min_bits: float
    ) -> list[tuple]:
        """Return the span, most likely format and log-likelihood ratio of each token detected as a credential.

        A token is detected if that format outscores every ordinary format by at least ``min_bits``.
        """
        starts, ends = (
            bounds[ends - starts >= self.shortest] for bounds in (starts, ends)
        )
        tokens = pc.dictionary_encode(_extract_substrings(data, starts, ends))
        token_data, offsets = to_byte_buffer(tokens.dictionary)
        scores, ordinary_scores = (
            np.array(
                [
                    format_.log_likelihood(token_data, offsets[:-1], offsets[1:])
                    for format_ in formats
                ]
            )
            for formats in (self.credentials.values(), self.ordinary)
        )
        names = list(self.credentials)
        codes = tokens.indices.to_numpy()
        bits = (scores.max(axis=0) - ordinary_scores.max(axis=0))[codes]
        match_indices = np.flatnonzero(bits >= min_bits)
        return [
            (starts[i], ends[i], LEARNED, names[scores[:, codes[i]].argmax()], bits[i])
            for i in match_indices
        ]


def label_examples(docs: DataFrame, max_examples: int = 1000) -> DataFrame:
    """Extract labelled examples (``kind``, ``value``) from a corpus: regex matches, and other tokens as ``ORDINARY``.

    Each batch emits only the ``max_examples`` ordinary tokens with the smallest hashes. This retains
    every token that ``learn_formats`` would sample from the full corpus.
    """

    def extract_examples(texts: pa.Array) -> list:
        data, offsets = to_byte_buffer(texts)
        matches = list(_match_patterns(texts, data, offsets))
        tokens = pc.unique(
            _extract_substrings(
                data, *_find_unmatched_tokens(data, offsets, _TOKEN_BYTES, matches)
            )
        )
        tokens = tokens.take(
            np.argsort(hash_strings(tokens))[:max_examples]
        ).to_pylist()
        values = [data[start:end].tobytes().decode() for start, end, _ in matches]
        return [
            [kind for *_, kind in matches] + [ORDINARY] * len(tokens),
            values + tokens,
        ]

    return map_texts(docs, extract_examples, "kind string, value string", keep=())


def learn_formats(
    examples: DataFrame, max_examples: int = 1000, max_length: int = 256
) -> SecretFormats:
    """Infer the automata from labelled strings (``kind``, ``value``), ignoring nulls.

    Training uses up to ``max_examples`` distinct values per kind, sampled by hash from those with at
    most ``max_length`` characters. This length limit does not apply when scoring candidates.
    """
    valid_examples = examples.filter(
        col("kind").isNotNull() & (length("value") <= max_length)
    )
    distinct = valid_examples.select("kind", col("value").alias("text")).distinct()
    hashed = map_texts(
        distinct,
        lambda values: [hash_strings(values) >> np.uint64(1)],
        "hash long",
        ["kind", "text"],
    )
    texts_by_kind = defaultdict(list)
    for kind, _, text in sorted(
        _sample_by_hash(materialize_iteration(hashed), max_examples).collect()
    ):
        texts_by_kind[kind].append(text)
    tokens_by_kind = {}
    for kind, texts in texts_by_kind.items():
        data, offsets = to_byte_buffer(pa.array(texts[:max_examples]))
        tokens_by_kind[kind] = as_bytes(
            _extract_substrings(
                data, *_find_unmatched_tokens(data, offsets, _TOKEN_BYTES, [])
            )
        )
    ordinary = [
        automata.infer_automaton(tokens)
        for tokens in (tokens_by_kind.pop(ORDINARY, []), *_generate_ordinary_tokens())
        if tokens
    ]
    min_length = min(
        (len(token) for tokens in tokens_by_kind.values() for token in tokens),
        default=1,
    )
    return SecretFormats(
        {
            kind: automata.infer_automaton(tokens)
            for kind, tokens in tokens_by_kind.items()
            if tokens
        },
        ordinary,
        min_length,
    )


def find_secrets(
    docs: DataFrame,
    formats: SecretFormats,
    min_bits: float = 24.0,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each document's secrets as ``spans``, sorted by ``start`` and then by the order of ``KINDS``.

    ``start`` and the exclusive ``end`` are code point offsets. Matches of different patterns can overlap.
    A candidate that overlaps no match becomes a ``LEARNED`` span if its log-likelihood under some ``format``
    is at least ``min_bits`` higher than under the ordinary formats. Null and empty texts have no spans.
    """
    broadcast_formats = docs.sparkSession.sparkContext.broadcast(formats)
    return map_texts(
        docs,
        lambda texts: [_scan(texts, broadcast_formats.value, min_bits)],
        _SPANS_SCHEMA,
        keep,
    )


def redact(
    docs: DataFrame, formats: SecretFormats, min_bits: float = 24.0, mask: str = MASK
) -> DataFrame:
    """Replace each secret, or group of overlapping secrets, in ``docs`` with ``mask``. Null texts stay null."""
    text = col("text")

    def mask_span(acc, span):
        prefix = substr(text, acc["done"] + 1, span["start"] - acc["done"])
        appended = when(
            span["start"] >= acc["done"], concat(acc["text"], prefix, lit(mask))
        )
        cursor = greatest(acc["done"], span["end"])
        return struct(
            coalesce(appended, acc["text"]).alias("text"), cursor.alias("done")
        )

    initial = struct(lit("").alias("text"), lit(0).cast("long").alias("done"))
    masked = aggregate(
        "spans",
        initial,
        mask_span,
        lambda acc: concat(acc["text"], substr(text, acc["done"] + 1)),
    )
    scanned = find_secrets(
        nest_columns(docs), formats, min_bits, keep=["text", "others"]
    )
    return unnest_columns(
        scanned.withColumn("text", when(F.size("spans") > 0, masked).otherwise(text)),
        docs.columns,
    )


def _sample_by_hash(hashed: DataFrame, sample_size: int) -> DataFrame:
    """For each kind, keep the rows whose hash is below the smallest power of two that yields ``sample_size`` rows or more.

    This returns at most about twice ``sample_size`` rows per kind. Only counts are shuffled, so no
    single task receives all rows of a kind.
    """
    bucketed = hashed.withColumn("bits", length(F.bin("hash")))
    preceding = F.sum("count").over(Window.partitionBy("kind").orderBy("bits")) - col(
        "count"
    )
    buckets = (
        bucketed.groupBy("kind", "bits")
        .count()
        .withColumn("smaller", preceding)
        .filter(col("smaller") < sample_size)
    )
    return bucketed.join(broadcast(buckets), ["kind", "bits"]).select(
        "kind", "hash", "text"
    )


def _generate_ordinary_tokens() -> list[list[bytes]]:
    rng = random.Random(0)
    lengths = [*range(1, 40)] * 4
    return [
        ["".join(rng.choices(alphabet, k=size)).encode() for size in lengths]
        for alphabet in _ORDINARY_ALPHABETS
    ]


def _match_patterns(
    texts: pa.Array, data: np.ndarray, offsets: np.ndarray
) -> Iterator[tuple[int, int, str]]:
    """Yield the byte range and kind of each match, prefiltering the texts with Arrow's faster regex engine."""
    for kind, (pattern, min_length) in PATTERNS.items():
        has_match = pc.match_substring_regex(texts, pattern.decode()).to_numpy(
            zero_copy_only=False
        )
        for row in np.flatnonzero(has_match):
            for match in re.compile(pattern).finditer(
                data.data, offsets[row], offsets[row + 1]
            ):
                if len(match[1]) >= min_length:
                    yield *match.span(1), kind


def _find_unmatched_tokens(
    data: np.ndarray, offsets: np.ndarray, byte_mask: bytes, matches: list[tuple]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte ranges of the runs of ``byte_mask`` characters that do not overlap any of ``matches``."""
    in_class = match_byte_class(data, byte_mask)
    is_dot = data == ord(".")
    is_non_dot = in_class & ~is_dot
    is_enclosed = np.zeros(len(data) + 1, bool)
    is_enclosed[1:-2] = is_non_dot[:-2] & is_non_dot[2:]
    is_enclosed[offsets] = is_enclosed[offsets - 1] = False
    starts, ends = find_byte_runs(is_non_dot | (in_class & is_enclosed[:-1]), offsets)
    is_unmatched = np.ones(len(starts), bool)
    for start, end, *_ in matches:
        is_unmatched[
            np.searchsorted(ends, start, "right") : np.searchsorted(starts, end)
        ] = False
    return starts[is_unmatched], ends[is_unmatched]


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Extract byte ranges as strings. The ranges must be sorted and non-overlapping."""
    offsets = np.append(np.column_stack([starts, ends]).ravel(), len(data))
    return to_string_array(data, offsets).take(2 * np.arange(len(starts)))


def _scan(
    texts: pa.Array, formats: SecretFormats, min_bits: float
) -> list[list[tuple]]:
    data, offsets = to_byte_buffer(texts)
    matches = [
        (start, end, kind, None, None)
        for start, end, kind in _match_patterns(texts, data, offsets)
    ]
    if formats.credentials:
        matches += formats.spans(
            data,
            *_find_unmatched_tokens(data, offsets, _TOKEN_BYTES, matches),
            min_bits,
        )
        starts, ends = _find_unmatched_tokens(data, offsets, _PART_BYTES, matches)
        is_in_token = np.append(match_byte_class(data, _TOKEN_BYTES), False)
        is_part = is_in_token[starts - 1] | is_in_token[ends]
        matches += formats.spans(data, starts[is_part], ends[is_part], min_bits)
    continuations = np.flatnonzero(data & 0xC0 == 0x80)
    spans: list[list[tuple]] = [[] for _ in range(len(texts))]
    for start, end, kind, format_name, score in sorted(
        matches, key=lambda span: (span[0], KINDS.index(span[2]))
    ):
        row = np.searchsorted(offsets, start, "right") - 1
        text_start, span_start = np.array([offsets[row], start]) - np.searchsorted(
            continuations, [offsets[row], start]
        )
        spans[row].append(
            (
                kind,
                int(span_start - text_start),
                int(span_start - text_start + end - start),
                format_name,
                score,
            )
        )
    return spans
