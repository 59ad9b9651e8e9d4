"""Align the tokens of two tokenizers so that labels, losses or embeddings can be transferred between them.

For each tokenizer, a dict maps the end byte offset of each token to the cumulative token count.
The sorted common offsets split both id lists into groups that decode to the same bytes. Every A token
in a group is linked to every B token in that group. Across a corpus, the number of documents that
link two ids indicates which B id usually corresponds to an A id.

Between steps, a document's groups are stored in ``packed`` as little-endian 32-bit integers: each
group's A ids followed by its B ids, each shifted left by two bits, plus 1 for the last A id and 2 for the last B id.
"""

from __future__ import annotations

import functools
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    lit,
    monotonically_increasing_id,
    shiftleft,
    split,
    struct,
    substring_index,
    transform,
)

from pagetide.llm.batches import (
    broadcast_file,
    map_columns,
    map_texts,
    named,
    exclude_column_names,
)
from pagetide.llm.tokenizer_pair import (
    TokenizerPair,
    TokenizedWords,
    split_space_prefixed_words,
)
from pagetide.llm.words import (
    BoundedCache,
    as_bytes,
    to_string_array,
    counts_to_offsets,
    offsets_to_group_ids,
    concat_ranges,
    segment_sum,
    to_byte_buffer,
)
from pagetide.operators.joins import salted_left_join
from pagetide.session import materialize_iteration

SIZE_COLUMNS = ("n_a", "n_b", "n_groups")
SCORE_COLUMNS = ("n_links", "n_best", "count_sum")

# Maximum number of id pairs (17 bytes each) to broadcast. Larger tables fall back to a join.
BROADCAST_PAIRS = 3_000_000

# Separator that follows an id in the string format, indexed by the low two bits of the packed token.
_SEPARATORS = (",", "|", ";", "")
_LAST_A, _LAST_B = 1, 2
_PACKED_DTYPE = np.dtype("<i4")

# An (A id, B id) or (side index, id) pair is packed into one integer, with the second element in the low bits.
_ID_BITS = 24
_ID_MASK = (1 << _ID_BITS) - 1

# The groups are eight times the size of the input text, so use smaller batches than the default.
_BATCH_BYTES = 1 << 20
_WORDS_PER_CALL = 1024


def align(
    docs: DataFrame, bpe_file: str, piece_file: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each document's ``groups`` (formatted as ``a1,a2|b1;a3|b2,b3``), their ``packed`` form and ``SIZE_COLUMNS``.

    A is the byte-level BPE applied to the text with a leading space. B is the SentencePiece model, which
    adds that space itself. No special tokens are added or recognised. A text that is null, empty or does
    not round-trip through tokenization has no tokens. Requires no shuffle.
    """
    tokenizer_broadcasts = [
        broadcast_file(docs.sparkSession, path) for path in (bpe_file, piece_file)
    ]
    schema = "groups string, packed binary, " + ", ".join(
        f"{name} long" for name in SIZE_COLUMNS
    )

    def align_batch(texts: pa.Array) -> list:
        return _get_aligner(
            *(broadcast.value for broadcast in tokenizer_broadcasts)
        ).align(texts)

    return map_texts(docs, align_batch, schema, keep, _BATCH_BYTES)


def parse_groups(groups: Column) -> Column:
    """Parse a ``groups`` string into an array of structs with id arrays ``a`` and ``b``."""

    def parse_group(group: Column) -> Column:
        a_ids, b_ids = (
            split(substring_index(group, "|", side), ",").cast("array<int>")
            for side in (1, -1)
        )
        return struct(a_ids.alias("a"), b_ids.alias("b"))

    return transform(array_remove(split(groups, ";"), ""), parse_group)


def count_pairs(aligned: DataFrame) -> DataFrame:
    """Return the ``count`` of documents that link each (``a_id``, ``b_id``) pair.

    ``is_best`` flags the highest count for each A id, including ties. Counts are pre-aggregated before the shuffle.
    """

    def count_batch(packed: pa.Array) -> list[np.ndarray]:
        links = _LinkBatch.of(packed)
        distinct_pair_docs = np.unique_counts(
            links.pairs * len(packed) + offsets_to_group_ids(links.bounds)
        ).values
        pairs, counts = np.unique_counts(distinct_pair_docs // len(packed))
        return [pairs >> _ID_BITS, pairs & _ID_MASK, counts]

    partial_counts = map_columns(
        aligned, ["packed"], count_batch, "a_id int, b_id int, count long", keep=()
    )
    counts = materialize_iteration(
        partial_counts.groupBy("a_id", "b_id").agg(F.sum("count").alias("count"))
    )
    # Safe to broadcast: at most one row per id in the A vocabulary.
    max_counts = F.broadcast(
        counts.groupBy("a_id").agg(F.max("count").alias("highest"))
    )
    return counts.join(max_counts, "a_id").select(
        *counts.columns, (col("count") == col("highest")).alias("is_best")
    )


def score_links(aligned: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return each aligned document's ``n_links``, how many are best for their A id (``n_best``), and their ``count_sum``.

    Counts come from ``count_pairs`` over all rows, so duplicate rows are counted again. A document
    with no tokens gets zeros. Alignments are materialized first so that texts are tokenized only once.
    """
    doc = struct(*map(named, exclude_column_names(keep, SCORE_COLUMNS))).alias("doc")
    rows = materialize_iteration(
        aligned.select(doc, "packed", monotonically_increasing_id().alias("row"))
    )
    pair_key = shiftleft(col("a_id").cast("long"), _ID_BITS) + col("b_id")
    counts = count_pairs(rows).select(pair_key.alias("pair"), "count", "is_best")
    score_fn = (
        _score_by_broadcast if counts.count() <= BROADCAST_PAIRS else _score_by_join
    )
    return score_fn(rows, counts).select("doc.*", *SCORE_COLUMNS)


def find_common_boundaries(
    a_lengths: Sequence[int], b_lengths: Sequence[int]
) -> tuple[list[int], list[int]]:
    """Return the cumulative token counts of both sequences at each byte offset where both have a token boundary."""
    a_ends, b_ends = (
        dict(zip(accumulate(lengths), count(1))) for lengths in (a_lengths, b_lengths)
    )
    common_offsets = sorted(a_ends.keys() & b_ends.keys())
    return list(map(a_ends.get, common_offsets)), list(map(b_ends.get, common_offsets))


class Aligner:
    """Aligns texts for one tokenizer pair. Both tokenizers split before every word, so groups are cached per word."""

    def __init__(self, tokenizers: TokenizerPair):
        self._tokenizers = tokenizers
        self._known = BoundedCache(lambda word: self._align_words([word])[0])

    def align(self, texts: pa.Array) -> list:
        """Compute the output columns of the module-level ``align`` for a batch of texts."""
        words = split_space_prefixed_words(texts)
        packed_words = pa.array(
            self._known.each(words.distinct, self._align_words), pa.large_binary()
        )
        tokens, word_offsets = _unpack_groups(packed_words)
        is_b = _get_side_indices(tokens) % 2
        is_group_end = tokens & 3 == _LAST_B
        is_aligned = (words.sum_per_text(np.diff(word_offsets) == 0) == 0) & (
            pc.binary_length(texts).to_numpy() > 0
        )
        sizes = [
            words.sum_per_text(segment_sum(mask, word_offsets)) * is_aligned
            for mask in (1 - is_b, is_b, is_group_end)
        ]
        data, byte_offsets = to_byte_buffer(
            _build_token_strings(int(tokens.max(initial=0)).bit_length()).take(tokens)
        )
        groups = to_string_array(
            *words.join_per_text(
                to_string_array(data, byte_offsets[word_offsets], pa.large_binary()),
                np.uint8,
            )
        )
        packed = to_string_array(
            *words.join_per_text(packed_words, np.uint8), pa.large_binary()
        )
        return [
            pc.if_else(is_aligned, pc.ascii_rtrim(groups, ";"), ""),
            pc.if_else(is_aligned, packed, b""),
            *sizes,
        ]

    def _align_words(self, words: list[bytes]) -> list[bytes]:
        packed = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            packed += _pack_groups(
                *self._tokenizers.encode(
                    list(map(bytes.decode, words[start : start + _WORDS_PER_CALL]))
                )
            )
        return packed


@dataclass(frozen=True)
class _LinkBatch:
    """Token links for a batch. Text ``i`` has ``pairs[bounds[i]:bounds[i + 1]]``, with multiplicities in ``times``."""

    pairs: np.ndarray
    times: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, packed: pa.Array) -> _LinkBatch:
        """Build links from each group's distinct ids, so the cross product stays small for long runs with no common boundary."""
        tokens, text_offsets = _unpack_groups(packed)
        side_indices = _get_side_indices(np.append(tokens, 0))
        keys, counts = np.unique_counts(side_indices[:-1] << _ID_BITS | tokens >> 2)
        ids = keys & _ID_MASK
        side_offsets = counts_to_offsets(np.bincount(keys >> _ID_BITS))
        a_indices = np.flatnonzero(keys >> _ID_BITS & 1 == 0)
        b_sides = (keys[a_indices] >> _ID_BITS) + 1
        b_sizes = np.diff(side_offsets)[b_sides]
        a_indices = np.repeat(a_indices, b_sizes)
        b_indices = concat_ranges(side_offsets[b_sides], b_sizes)
        pairs = ids[a_indices] << _ID_BITS | ids[b_indices]
        return cls(
            pairs,
            counts[a_indices] * counts[b_indices],
            np.searchsorted(a_indices, side_offsets[side_indices[text_offsets]]),
        )


def _pack_groups(a: TokenizedWords, b: TokenizedWords) -> list[bytes]:
    """Return the packed groups for each word."""
    a_boundaries, b_boundaries = np.array(
        find_common_boundaries(a.lengths.tolist(), b.lengths.tolist()), np.int64
    )
    a_sizes = np.diff(a_boundaries, prepend=0)
    b_sizes = np.diff(b_boundaries, prepend=0)
    tokens = np.empty(len(a.ids) + len(b.ids), _PACKED_DTYPE)
    ends = a_boundaries + b_boundaries
    (
        tokens[concat_ranges(ends - b_sizes - a_sizes, a_sizes)],
        tokens[concat_ranges(ends - b_sizes, b_sizes)],
    ) = (a.ids << 2, b.ids << 2)
    tokens[ends - b_sizes - 1] |= _LAST_A
    tokens[ends - 1] |= _LAST_B
    return as_bytes(
        to_string_array(
            tokens, (a.bounds + b.bounds) * _PACKED_DTYPE.itemsize, pa.large_binary()
        )
    )


def _unpack_groups(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_byte_buffer(packed)
    return data.view(_PACKED_DTYPE), offsets // _PACKED_DTYPE.itemsize


def _get_side_indices(tokens: np.ndarray) -> np.ndarray:
    """Return the index of the group side that each token belongs to: even for A tokens, odd for B tokens."""
    return counts_to_offsets(tokens & 3 != 0)[:-1]


def _score_by_broadcast(rows: DataFrame, counts: DataFrame) -> DataFrame:
    table = counts.toArrow().sort_by("pair")
    counts_broadcast = rows.sparkSession.sparkContext.broadcast(
        [column.to_numpy() for column in table.columns]
    )

    def score_batch(packed: pa.Array) -> list[np.ndarray]:
        links, (pairs, pair_counts, is_best) = (
            _LinkBatch.of(packed),
            counts_broadcast.value,
        )
        encoded_pairs = pc.dictionary_encode(links.pairs)
        pair_indices = np.searchsorted(pairs, encoded_pairs.dictionary.to_numpy())[
            encoded_pairs.indices.to_numpy()
        ]
        return [
            segment_sum(links.times * weight, links.bounds)
            for weight in (1, is_best[pair_indices], pair_counts[pair_indices])
        ]

    return map_columns(
        rows,
        ["packed"],
        score_batch,
        ", ".join(f"{name} long" for name in SCORE_COLUMNS),
        keep=["doc"],
    )


def _score_by_join(rows: DataFrame, counts: DataFrame) -> DataFrame:
    def explode_links(packed: pa.Array, row_ids: pa.Array) -> list[pa.Array]:
        links = _LinkBatch.of(packed)
        table = pa.table(
            {
                "row": row_ids.take(offsets_to_group_ids(links.bounds)),
                "pair": links.pairs,
                "times": links.times,
            }
        )
        aggregated = table.group_by(["row", "pair"], use_threads=False).aggregate(
            [("times", "sum")]
        )
        return [
            aggregated[name].combine_chunks() for name in ("row", "pair", "times_sum")
        ]

    links = materialize_iteration(
        map_columns(
            rows,
            ["packed", "row"],
            explode_links,
            "row long, pair long, times long",
            keep=(),
        )
    )
    weights = lit(1), col("is_best").cast("int"), col("count")
    aggregations = (
        F.sum(col("times") * weight).alias(name)
        for name, weight in zip(SCORE_COLUMNS, weights)
    )
    scores = (
        salted_left_join(links, counts, "pair", col("row"))
        .groupBy("row")
        .agg(*aggregations)
    )
    return (
        rows.select("doc", "row")
        .join(scores, "row", "left")
        .fillna(0, list(SCORE_COLUMNS))
    )


@functools.cache
def _build_token_strings(bits: int) -> pa.Array:
    """Build a lookup table with the string form of every packed token that fits in ``bits`` bits."""
    return pa.array(
        (f"{token >> 2}{_SEPARATORS[token & 3]}" for token in range(1 << bits)),
        pa.large_string(),
    )


@functools.lru_cache(maxsize=1)
def _get_aligner(bpe_definition: bytes, piece_model: bytes) -> Aligner:
    return Aligner(TokenizerPair(bpe_definition, piece_model))
