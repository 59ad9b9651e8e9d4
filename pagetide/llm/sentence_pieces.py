"""SentencePiece encoding as the shortest path through a weighted finite-state transducer.

The model is compiled into three parts: the normaliser, a trie of arcs that consume a piece's characters
and emit its id, and byte-fallback arcs for any other character. Composing the transducer with a text
produces a lattice, whose shortest path in the tropical (min, +) semiring is the encoding.

In a unigram model, an arc's cost is the negative score of its piece. BPE scores are merge ranks, which
are not additive along a path. For BPE, the state therefore tracks the previous piece, and an arc has
infinite cost if merging would not have left the two pieces adjacent. Exactly one path has finite cost,
and it is the BPE segmentation (Berglund and van der Merwe, 2023).
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import sentencepiece_model_pb2

from pagetide.llm.batches import (
    iter_bounded_slices,
    broadcast_file,
    map_texts,
    named,
    prepare_workers,
    exclude_column_names,
)
from pagetide.llm.words import (
    BoundedCache,
    TokenizedBatch,
    to_list_array,
    counts_to_offsets,
    split_at_boundaries,
    to_byte_buffer,
)

_ModelProto = sentencepiece_model_pb2.ModelProto
_PieceType = _ModelProto.SentencePiece
_BPE = sentencepiece_model_pb2.TrainerSpec.BPE
_UNIGRAM = sentencepiece_model_pb2.TrainerSpec.UNIGRAM

# SentencePiece's whitespace marker. The transducer uses plain spaces instead.
_SPACE_MARK = "▁"

# In a unigram model, an out-of-vocabulary character costs this much more than the highest-cost piece.
_FALLBACK_PENALTY = 10.0

_TOKEN_ID_DTYPE = np.dtype("<i4")
_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


def encode(
    docs: DataFrame,
    model_file: str,
    keep: Sequence[str] = ("doc_id",),
    verify: bool = False,
) -> DataFrame:
    """Encode each document as token ``ids``, without BOS or EOS. Null and empty texts produce no ids.

    With ``verify``, the ids are decoded and ``round_trips`` indicates whether the result equals the text.
    Texts containing the whitespace marker U+2581 do not round-trip, because it decodes to a space.
    """
    model = broadcast_file(docs.sparkSession, model_file)
    _parse_model(model.value)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        transducer = _get_transducer(model.value)
        ids = transducer.encode(texts)
        return [ids, pc.equal(transducer.decode(ids), texts)] if verify else [ids]

    return map_texts(
        docs, encode_batch, "ids array<int>" + ", round_trips boolean" * verify, keep
    )


def decode(
    df: DataFrame, model_file: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode each row's ``ids`` into ``text``. A null list decodes to an empty string.

    Control ids are skipped, null and unknown ids decode to the model's ``unk_surface``, and invalid
    UTF-8 bytes decode to U+FFFD.
    """
    prepare_workers(df.sparkSession)
    model = broadcast_file(df.sparkSession, model_file)

    @arrow_udf("string")
    def decode_batch(ids: pa.Array) -> pa.Array:
        chunks = iter_bounded_slices(ids, pc.list_value_length(ids))
        return pa.concat_arrays(
            [
                _get_transducer(model.value).decode(chunk).cast(pa.string())
                for chunk in chunks
            ]
        )

    return df.select(
        *map(named, exclude_column_names(keep, ["text"])),
        decode_batch("ids").alias("text"),
    )


class Transducer:
    """A compiled SentencePiece model. Arcs between pieces are computed lazily and cached."""

    def __init__(self, model: _ModelProto):
        self._normaliser = model.normalizer_spec
        self._is_bpe = model.trainer_spec.model_type == _BPE
        self._scores: dict[str, float] = {}
        self._outputs: dict[str | int, bytes] = {}
        self._trie: dict = {}
        self._inside_piece = np.zeros((256, 256), bool)
        surfaces = []
        for piece_id, piece in enumerate(model.pieces):
            text = piece.piece.replace(_SPACE_MARK, " ")
            output = np.array(piece_id, _TOKEN_ID_DTYPE).tobytes()
            if piece.type == _PieceType.NORMAL:
                self._add_piece(text, piece.score, output)
                surfaces.append(text.encode())
            elif piece.type == _PieceType.BYTE:
                self._outputs[int(text[1:-1], 16)] = output
                surfaces.append(bytes.fromhex(text[3:-1]))
            else:
                surfaces.append(
                    model.trainer_spec.unk_surface.encode()
                    if piece.type == _PieceType.UNKNOWN
                    else b""
                )
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._unknown = model.trainer_spec.unk_id
        self._kinds = np.array([piece.type for piece in model.pieces])
        self._fallback_cost = _FALLBACK_PENALTY - min(self._scores.values())
        self._histories = BoundedCache(self._merge_history)
        self._costs = BoundedCache(lambda pair: self._arc_cost(*pair))
        self._paths = BoundedCache(self._shortest_path)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        data, offsets = to_byte_buffer(self._normalise(texts))
        # If no piece contains a byte pair, every path has a boundary between those bytes, so the lattice can be split there.
        is_boundary = data & 0xC0 != 0x80
        is_boundary[1:] &= ~self._inside_piece[data[:-1], data[1:]]
        segments = split_at_boundaries(data, offsets, is_boundary)
        return to_list_array(
            *segments.join_per_text(
                self._paths.each(segments.distinct), _TOKEN_ID_DTYPE
            )
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids into text."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._kinds)), ids, self._unknown)
        is_emitted = self._kinds[ids] != _PieceType.CONTROL
        id_offsets = counts_to_offsets(is_emitted)[
            counts_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        ids = ids[is_emitted]
        data, offsets = TokenizedBatch(self._surfaces, ids, id_offsets).join_per_text(
            self._surfaces, np.uint8
        )
        texts = []
        for id_start, start, end in zip(
            id_offsets.tolist(), offsets.tolist(), offsets[1:].tolist()
        ):
            text = data[start:end].tobytes().decode(errors="surrogateescape")
            if (
                text
                and self._normaliser.add_dummy_prefix
                and self._kinds[ids[id_start]] == _PieceType.NORMAL
            ):
                text = text.removeprefix(" ")
            texts.append(_ESCAPED_BYTE_PATTERN.sub("�", text))
        return pa.array(texts, pa.large_string())

    def _add_piece(self, text: str, score: float, output: bytes) -> None:
        self._scores[text], self._outputs[text] = score, output
        state = self._trie
        for character in text:
            state = state.setdefault(character, {})
        state[None] = text
        piece_bytes = list(text.encode())
        self._inside_piece[piece_bytes[:-1], piece_bytes[1:]] = True

    def _normalise(self, texts: pa.Array) -> pa.Array:
        texts = pc.replace_substring(texts, _SPACE_MARK, " ")
        if not self._normaliser.add_dummy_prefix:
            return texts
        return pc.if_else(
            pc.equal(pc.binary_length(texts), 0),
            texts,
            pc.binary_replace_slice(texts, 0, 0, " "),
        )

    def _shortest_path(self, segment: bytes) -> bytes:
        """Return the packed ids on the shortest path through a text segment's lattice, relaxing arcs from left to right."""
        text = segment.decode()
        costs = self._costs
        trie = self._trie
        size = len(text)
        distance = [0.0] + [math.inf] * size
        last_piece = [""] * (size + 1)
        for start in range(size):
            prefix_cost = distance[start]
            previous = last_piece[start]
            # The first character always has an arc: either its own piece or byte fallback.
            piece = text[start]
            state = trie.get(text[start], {})
            end = start + 1
            while True:
                if (
                    piece
                    and (total := prefix_cost + costs[previous, piece]) < distance[end]
                ):
                    distance[end], last_piece[end] = total, piece
                if end == size or (state := state.get(text[end])) is None:
                    break
                piece, end = state.get(None), end + 1
        outputs = []
        while size:
            piece = last_piece[size]
            outputs.append(
                self._outputs.get(piece)
                or b"".join(map(self._outputs.get, piece.encode()))
            )
            size -= len(piece)
        return b"".join(reversed(outputs))

    def _arc_cost(self, previous: str, piece: str) -> float:
        if not self._is_bpe:
            return (
                -self._scores[piece] if piece in self._scores else self._fallback_cost
            )
        is_reachable = len(self._histories[piece]) == len(piece) - 1
        return (
            1.0
            if is_reachable
            and not (previous and self._would_merge_across(previous, piece))
            else math.inf
        )

    def _merge_history(self, piece: str) -> list[tuple[float, str, str]]:
        """Return the score and the resulting first and last symbols of each merge that builds a piece from its characters."""
        symbols, history = list(piece), []
        while candidates := [
            (self._scores[left + right], -index)
            for index, (left, right) in enumerate(zip(symbols, symbols[1:]))
            if left + right in self._scores
        ]:
            score, neg_index = max(candidates)
            symbols[-neg_index] += symbols.pop(1 - neg_index)
            history.append((score, symbols[0], symbols[-1]))
        return history

    def _would_merge_across(self, left: str, right: str) -> bool:
        """Check whether a merge crosses the pieces' boundary when their merges are replayed by score, leftmost first."""
        sentinel = (-math.inf, "", "")
        left_merges = iter(self._histories[left])
        right_merges = iter(self._histories[right])
        left_merge = next(left_merges, sentinel)
        right_merge = next(right_merges, sentinel)
        left_symbol = left[-1]
        right_symbol = right[0]
        while True:
            boundary_score = self._scores.get(left_symbol + right_symbol, -math.inf)
            if boundary_score > left_merge[0] and boundary_score >= right_merge[0]:
                return True
            if left_merge is right_merge is sentinel:
                return False
            if left_merge[0] >= right_merge[0]:
                left_symbol = left_merge[2]
                left_merge = next(left_merges, sentinel)
            else:
                right_symbol = right_merge[1]
                right_merge = next(right_merges, sentinel)


@functools.lru_cache(maxsize=1)
def _get_transducer(model: bytes) -> Transducer:
    return Transducer(_parse_model(model))


def _parse_model(model_bytes: bytes) -> _ModelProto:
    model = _ModelProto.FromString(model_bytes)
    trainer = model.trainer_spec
    normaliser = model.normalizer_spec
    if (
        trainer.model_type not in (_BPE, _UNIGRAM)
        or not trainer.byte_fallback
        or trainer.treat_whitespace_as_suffix
    ):
        raise ValueError(
            "The model must be BPE or unigram, with byte fallback and with spaces before words."
        )
    if (
        normaliser.precompiled_charsmap
        or normaliser.remove_extra_whitespaces
        or not normaliser.escape_whitespaces
    ):
        raise ValueError("The normaliser may only mark spaces and add one in front.")
    if any(
        piece.type in (_PieceType.USER_DEFINED, _PieceType.UNUSED)
        for piece in model.pieces
    ):
        raise ValueError("User-defined and unused pieces are not supported.")
    return model
