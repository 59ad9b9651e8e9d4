"""Encodes words with a byte-level BPE tokenizer and a SentencePiece model, tracking each token's byte length."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from pagetide.llm.token_counts import (
    WHITESPACE_LEAD_BYTES,
    build_char_to_byte_map,
    validate_byte_level_bpe,
)
from pagetide.llm.words import (
    TokenizedBatch,
    to_string_array,
    counts_to_offsets,
    build_byte_mask,
    match_byte_class,
    split_at_boundaries,
    to_byte_buffer,
)

# The character SentencePiece uses to represent a space.
_SPACE_MARK = "▁"

_WORD_STARTS = build_byte_mask(WHITESPACE_LEAD_BYTES, negated=True)


@dataclass(frozen=True)
class TokenizedWords:
    """Token ids and their byte ``lengths``. Word ``i`` has the tokens ``ids[bounds[i]:bounds[i + 1]]``."""

    ids: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    def only(self, word_mask: np.ndarray) -> TokenizedWords:
        """Return a copy in which words outside ``word_mask`` have no tokens."""
        counts = np.diff(self.bounds)
        token_mask = np.repeat(word_mask, counts)
        return TokenizedWords(
            self.ids[token_mask],
            self.lengths[token_mask],
            counts_to_offsets(counts * word_mask),
        )


def split_space_prefixed_words(texts: pa.Array) -> TokenizedBatch:
    """Prepend a space to each text and split before every single space that starts a word.

    Neither tokenizer produces tokens that cross these boundaries.
    """
    data, offsets = to_byte_buffer(texts)
    data = np.insert(data, offsets[:-1], ord(" "))
    offsets = offsets + np.arange(len(offsets))
    is_boundary = data == ord(" ")
    is_boundary[1:] &= data[:-1] != ord(" ")
    is_boundary &= np.append(match_byte_class(data[1:], _WORD_STARTS), False)
    return split_at_boundaries(data, offsets, is_boundary)


class TokenizerPair:
    """A BPE and a SentencePiece tokenizer, both treating special token strings as plain text."""

    def __init__(self, bpe_definition: bytes, sentencepiece_model: bytes):
        self._encoders = _build_byte_bpe_encoder(
            bpe_definition
        ), _build_sentencepiece_encoder(sentencepiece_model)

    def encode(self, words: list[str]) -> tuple[TokenizedWords, TokenizedWords]:
        """Encode space-prefixed words. A word gets no tokens unless it round-trips through both tokenizers."""
        (a, a_is_lossless), (b, b_is_lossless) = (
            encoder.encode(words) for encoder in self._encoders
        )
        return a.only(a_is_lossless & b_is_lossless), b.only(
            a_is_lossless & b_is_lossless
        )


@dataclass(frozen=True)
class _Encoder:
    token_bytes: pa.Array
    encode_words: Callable[[list[str]], list[list[int]]]

    def encode(self, words: list[str]) -> tuple[TokenizedWords, np.ndarray]:
        """Return the tokens and a mask of the words that decode back to their original bytes."""
        ids_per_word = self.encode_words(words)
        ids = np.fromiter(chain.from_iterable(ids_per_word), np.int32)
        word_offsets = counts_to_offsets(list(map(len, ids_per_word)))
        data, byte_offsets = to_byte_buffer(self.token_bytes.take(ids))
        decoded = to_string_array(data, byte_offsets[word_offsets], pa.large_binary())
        is_lossless = pc.equal(decoded, pa.array(words, pa.large_binary())).to_numpy(
            zero_copy_only=False
        )
        return TokenizedWords(ids, np.diff(byte_offsets), word_offsets), is_lossless


def _build_byte_bpe_encoder(definition: bytes) -> _Encoder:
    validate_byte_level_bpe(json.loads(definition))
    # Avoid oversubscription: Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    char_to_byte = build_char_to_byte_map()
    added_tokens = tokenizer.get_added_tokens_decoder()

    def decode_token(token_id: int) -> bytes:
        token = tokenizer.id_to_token(token_id)
        return (
            token.encode()
            if token_id in added_tokens
            else bytes(map(char_to_byte.get, token))
        )

    def encode_words(words: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(words, add_special_tokens=False)
        ]

    return _Encoder(
        pa.array(map(decode_token, range(tokenizer.get_vocab_size()))), encode_words
    )


def _build_sentencepiece_encoder(model: bytes) -> _Encoder:
    processor = SentencePieceProcessor(model_proto=model)

    def decode_token(token_id: int) -> bytes:
        piece = processor.id_to_piece(token_id)
        if _SPACE_MARK in piece.lstrip(_SPACE_MARK):
            raise ValueError(
                f"The piece {piece!r} spans two words, which is not supported."
            )
        return (
            bytes.fromhex(piece[3:5])
            if processor.is_byte(token_id)
            else piece.replace(_SPACE_MARK, " ").encode()
        )

    def encode_words(words: list[str]) -> list[list[int]]:
        # Strip the leading space, because SentencePiece adds its own.
        return processor.encode([word[1:] for word in words], num_threads=1)

    return _Encoder(pa.array(map(decode_token, range(len(processor)))), encode_words)
