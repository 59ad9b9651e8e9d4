"""Packs tokenised documents into fixed-capacity training sequences, splitting only those that are too long.

A single plan is computed for the whole corpus from the length histogram (``packing_plan``). Pieces
are then indexed within each length, and the index maps each piece to its slot in the plan.
"""

from __future__ import annotations

import functools
import os
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    concat,
    lit,
    octet_length,
    pmod,
    posexplode,
    row_number,
    split,
    struct,
    xxhash64,
)
from tokenizers import Tokenizer

from pagetide.llm.batches import broadcast_file, map_texts, named, exclude_column_names
from pagetide.llm.packing_plan import PackingPattern, plan_sequences
from pagetide.llm.words import (
    BoundedCache,
    to_list_array,
    to_string_array,
    counts_to_offsets,
    concat_ranges,
    split_words,
)
from pagetide.operators.ordered import collect_ordered_list
from pagetide.session import materialize_iteration

SEQUENCE_LENGTH = 4096

_TOKEN_ID_DTYPE = np.dtype("<u4")
_WORDS_PER_CALL = 256

# Words whose token ids each worker caches. A smaller cache trades speed for memory and does not affect results.
WORD_CACHE_SIZE = 600_000

# Approximate cap on the salt buckets used to index pieces, which bounds the broadcast table of bucket counts.
_MAX_BUCKETS = 1 << 18
_MIN_BUCKET_PIECES = 64


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    eos_token_id: int,
    capacity: int = SEQUENCE_LENGTH,
    keep: Sequence[str] = ("doc_id",),
    memo_words: int = WORD_CACHE_SIZE,
) -> DataFrame:
    """Tokenise each document, append ``eos_token_id``, and split it into pieces of at most ``capacity`` tokens.

    Each row has the ``piece`` index, its ``start`` in the document, its ``length`` and its ``ids`` as
    little-endian uint32 values. A null or empty text yields one piece containing only ``eos_token_id``.
    """
    definition = broadcast_file(docs.sparkSession, tokenizer_file)

    def chunk_batch(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = _get_encoder(definition.value, memo_words).encode(texts)
        ids = np.insert(ids, offsets[1:], eos_token_id)
        offsets = offsets + np.arange(len(offsets))
        piece_counts = -(-np.diff(offsets) // capacity)
        starts = np.repeat(offsets[:-1], piece_counts) + capacity * concat_ranges(
            np.zeros_like(piece_counts), piece_counts
        )
        pieces = to_string_array(
            ids,
            np.append(starts, len(ids)) * _TOKEN_ID_DTYPE.itemsize,
            pa.large_binary(),
        )
        return [to_list_array(pieces, counts_to_offsets(piece_counts))]

    passthrough_cols = exclude_column_names(keep, ["piece", "start", "length", "ids"])
    exploded_df = map_texts(
        docs, chunk_batch, "ids array<binary>", passthrough_cols
    ).select(*map(named, passthrough_cols), posexplode("ids").alias("piece", "ids"))
    start = col("piece").cast("long") * capacity
    length = (octet_length("ids") / _TOKEN_ID_DTYPE.itemsize).cast("long")
    return exploded_df.select(
        *map(named, passthrough_cols),
        "piece",
        start.alias("start"),
        length.alias("length"),
        "ids",
    )


def pack(pieces: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` within it to rows with ``doc_id``, ``piece`` and ``length``.

    Sequences are numbered from 0 and filled contiguously. Pieces of equal length are placed in an order
    determined by ``doc_id`` and ``piece``; duplicate rows each get a slot. All rows are shuffled once.
    """
    columns = exclude_column_names(pieces.columns, ["sequence_id", "offset"])
    df = materialize_iteration(
        pieces.select(
            struct(*map(named, columns)).alias("row"), "doc_id", "piece", "length"
        )
    )
    histogram = dict(df.groupBy("length").count().collect())
    # Safe to broadcast: the plan has a few rows per distinct length, regardless of the number of pieces.
    placements_df = broadcast(
        df.sparkSession.createDataFrame(
            _build_placement_table(plan_sequences(histogram, capacity))
        )
    )
    relative_index = col("number") - col("first_number")
    return (
        _index_within_length(df, histogram)
        .join(placements_df, "length")
        .filter((relative_index >= 0) & (relative_index < col("pieces")))
        .select(
            "row.*",
            (
                col("first_sequence")
                + call_function("div", relative_index, col("copies"))
            ).alias("sequence_id"),
            (
                col("first_offset") + relative_index % col("copies") * col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    ordered_pieces = collect_ordered_list("offset", struct("doc_id", "offset", "ids"))
    grouped_df = packed_df.groupBy("sequence_id").agg(ordered_pieces.alias("parts"))
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    return grouped_df.select(
        "sequence_id",
        ids.alias("ids"),
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def _index_within_length(df: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Index the pieces of each length from 0. Frequent lengths are salted across buckets to avoid skew."""
    bucket_size = max(sum(histogram.values()) // _MAX_BUCKETS, _MIN_BUCKET_PIECES)
    buckets_by_length = [
        histogram.get(length, 0) // bucket_size + 1
        for length in range(max(histogram, default=0) + 1)
    ]
    num_buckets = split(lit(",".join(map(str, buckets_by_length))), ",").cast(
        "array<long>"
    )[col("length")]
    salted_df = df.withColumn("bucket", pmod(xxhash64("doc_id", "piece"), num_buckets))
    bucket_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("bucket")
    ) - col("count")
    offsets_df = (
        salted_df.groupBy("length", "bucket")
        .count()
        .select("length", "bucket", bucket_offset.alias("earlier"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")
    )
    return (
        salted_df.withColumn("in_bucket", rank_in_bucket)
        .join(broadcast(offsets_df), ["length", "bucket"])
        .select(
            "row", "length", (col("earlier") + col("in_bucket") - 1).alias("number")
        )
    )


def _build_placement_table(patterns: list[PackingPattern]) -> pa.Table:
    """Build one row per pattern and length, mapping a range of piece indices to its first sequence and offset."""
    placements = []
    next_index = Counter()
    sequence_id = 0
    for contents, num_sequences in patterns:
        offset = 0
        for length, copies in contents:
            placements.append(
                (
                    length,
                    next_index[length],
                    copies * num_sequences,
                    copies,
                    sequence_id,
                    offset,
                )
            )
            next_index[length] += copies * num_sequences
            offset += copies * length
        sequence_id += num_sequences
    columns = [
        "length",
        "first_number",
        "pieces",
        "copies",
        "first_sequence",
        "first_offset",
    ]
    return pa.table(
        list(np.array(placements, np.int64).reshape(-1, len(columns)).T), names=columns
    )


class _Encoder:
    """Wraps a ``tokenizers`` tokenizer. If it discards whitespace, token ids are cached per distinct word."""

    def __init__(self, definition: bytes, memo_words: int = WORD_CACHE_SIZE):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._normalizer = self._tokenizer.normalizer
        probe = b" It's \t of\n\nthe 12 3,\v-\fend.\r"
        self._drops_space = self._packed(probe) == b"".join(
            map(self._packed, probe.split())
        )
        # The first words seen tend to be the most frequent, so they are not evicted when the cache fills up.
        self._known = BoundedCache(
            self._packed, memo_words, retained=memo_words * 2 // 3
        )
        self._token_bytes = self._measure_tokens()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._drops_space:
            words = split_words(texts)
            return words.join_per_text(
                self._known.each(words.distinct, self._packed_together), _TOKEN_ID_DTYPE
            )
        encoded = self._known.each(texts)
        return np.frombuffer(b"".join(encoded), _TOKEN_ID_DTYPE), counts_to_offsets(
            [len(ids) // _TOKEN_ID_DTYPE.itemsize for ids in encoded]
        )

    def _packed_together(self, words: list[bytes]) -> list[bytes]:
        """Tokenise many words as one text, which is much faster, then split the ids using token byte lengths."""
        if self._token_bytes is None:
            return list(map(self._packed, words))
        encoded = []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL]
            ids = self._packed(b" ".join(batch))
            token_lengths = self._token_bytes[np.frombuffer(ids, _TOKEN_ID_DTYPE)]
            token_ends = counts_to_offsets(token_lengths)
            word_ends = counts_to_offsets(
                [
                    len(word) if word.isascii() else self._normal_bytes(word)
                    for word in batch
                ]
            )
            split_points = np.searchsorted(token_ends, word_ends)
            if (
                token_lengths.all()
                and token_ends[-1] == word_ends[-1]
                and (token_ends[split_points] == word_ends).all()
            ):
                encoded += [
                    ids[begin:end]
                    for begin, end in pairwise(
                        (_TOKEN_ID_DTYPE.itemsize * split_points).tolist()
                    )
                ]
            else:
                encoded += map(self._packed, batch)
        return encoded

    def _measure_tokens(self) -> np.ndarray | None:
        """Return the byte length of each token by id (0 for added tokens), or None if the tokenizer is not byte-level."""
        word_suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ""
        vocabulary = self._tokenizer.get_vocab()
        token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        token_lengths[list(vocabulary.values())] = [
            len(token.removesuffix(word_suffix)) for token in vocabulary
        ]
        token_lengths[list(self._tokenizer.get_added_tokens_decoder())] = 0
        probes = [*bytes(range(128)).split(), "日本😀".encode()]
        lengths_match = (
            token_lengths[np.frombuffer(self._packed(probe), _TOKEN_ID_DTYPE)].sum()
            == len(probe)
            for probe in probes
        )
        return token_lengths if all(lengths_match) else None

    def _normal_bytes(self, word: bytes) -> int:
        normalized = (
            self._normalizer.normalize_str(word.decode()).encode()
            if self._normalizer is not None
            else word
        )
        return len(normalized) - normalized.count(b" ")

    def _packed(self, text: bytes) -> bytes:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, _TOKEN_ID_DTYPE).tobytes()


@functools.lru_cache(maxsize=1)
def _get_encoder(definition: bytes, memo_words: int = WORD_CACHE_SIZE) -> _Encoder:
    return _Encoder(definition, memo_words)
