"""Count byte-level BPE tokens without materializing them.

Each word starts as a linked list of bytes, with adjacent pairs in a min-heap keyed by merge rank. The lowest-ranked
pair is merged until none remain, and the token count is the number of bytes minus the number of merges.
"""

from __future__ import annotations

import functools
import heapq
import json
import re
import string
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from pagetide.llm.batches import broadcast_file, map_texts
from pagetide.llm.words import (
    BoundedCache,
    build_byte_mask,
    match_byte_class,
    split_at_boundaries,
    to_byte_buffer,
)

# The byte-level pre-tokenization regex, adapted for text translated with ``_CharClassMap``.
_PRE_TOKEN_PATTERN = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[a-z]+| ?0+| ?['!]+|\s+(?!\S)|\s+"
)

# UTF-8 lead bytes that can start a Unicode whitespace character.
WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"


def count_tokens(
    docs: DataFrame, tokenizer_file: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each document's ``n_bytes`` and ``n_tokens``, matching the counts of the ``tokenizers`` library.

    No special tokens are added, and any that appear in the text count as one token each. Null and empty
    texts have zero tokens. Requires no shuffle, and a word of ``n`` bytes takes ``O(n log n)`` time.
    """
    definition = broadcast_file(docs.sparkSession, tokenizer_file)
    validate_byte_level_bpe(json.loads(definition.value))
    return map_texts(
        docs,
        lambda texts: _get_token_counter(definition.value).count(texts),
        "n_bytes long, n_tokens long",
        keep,
    )


def count_merges(word: bytes, ranks: Mapping[tuple[bytes, bytes], int]) -> int:
    """Count the BPE merges applied to ``word``, lowest rank first and leftmost first on ties."""
    size = len(word)
    symbols: list[bytes | None] = [word[i : i + 1] for i in range(size)] + [None]
    next_index = list(range(1, size + 2))
    prev_index = list(range(-1, size))
    heap = [
        (ranks[pair], i)
        for i, pair in enumerate(zip(symbols, symbols[1:]))
        if pair in ranks
    ]
    heapq.heapify(heap)
    num_merges = 0
    while heap:
        rank, left = heapq.heappop(heap)
        right = next_index[left]
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue  # Stale heap entry: one of the symbols was merged after the pair was pushed.
        num_merges += 1
        symbols[left] = merged = symbols[left] + symbols[right]
        symbols[right] = None
        before = prev_index[left]
        after = next_index[right]
        next_index[left], prev_index[after] = after, left
        if (rank := ranks.get((symbols[before], merged))) is not None:
            heapq.heappush(heap, (rank, before))
        if (rank := ranks.get((merged, symbols[after]))) is not None:
            heapq.heappush(heap, (rank, left))
    return num_merges


class _CharClassMap(dict):
    """Map each code point to an ASCII character of the same class: letter, number, whitespace or other.

    Each Unicode version adds letters, so the class is determined by probing the ``tokenizers`` pre-tokenizer.
    """

    def __init__(self):
        super().__init__(
            (ord(character), character) for character in string.ascii_lowercase + "' "
        )
        self._split = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def __missing__(self, code_point: int) -> str:
        same_class_chars = (
            probe for probe in "x0!" if len(self._split(probe + chr(code_point))) == 1
        )
        return self.setdefault(code_point, next(same_class_chars, "\t"))


class TokenCounter:
    """Count tokens using the merges of a tokenizer definition, caching the count for each word."""

    def __init__(self, definition: dict):
        char_to_byte = build_char_to_byte_map()
        merge_pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in definition["model"]["merges"]
        )
        self._ranks = {
            (
                bytes(map(char_to_byte.get, left)),
                bytes(map(char_to_byte.get, right)),
            ): rank
            for rank, (left, right) in enumerate(merge_pairs)
        }
        special_tokens = sorted(
            (token["content"] for token in definition["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._special = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")
        self._stand_ins = _CharClassMap()
        self._word_start = build_byte_mask(
            WHITESPACE_LEAD_BYTES + bytes(text.encode()[0] for text in special_tokens),
            negated=True,
        )
        self._stretches = BoundedCache(self._count_stretch)
        self._pre_tokens = BoundedCache(self._count_pre_token)

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the byte count and token count of each text."""
        data, offsets = to_byte_buffer(texts)
        # A space followed by a word always starts a pre-token, so it is safe to split there.
        is_boundary = data == ord(" ")
        is_boundary[:-1] &= match_byte_class(data[1:], self._word_start)
        is_boundary[offsets[offsets > 0] - 1] = False
        segments = split_at_boundaries(data, offsets, is_boundary)
        return np.diff(offsets), segments.sum_per_text(
            np.array(self._stretches.each(segments.distinct), np.int64)
        )

    def _count_stretch(self, segment: bytes) -> int:
        parts = self._special.split(segment.decode())
        num_tokens = len(parts) - 1
        for part in parts:
            for match in _PRE_TOKEN_PATTERN.finditer(part.translate(self._stand_ins)):
                num_tokens += self._pre_tokens[part[match.start() : match.end()]]
        return num_tokens

    def _count_pre_token(self, pre_token: str) -> int:
        word = pre_token.encode()
        return len(word) - count_merges(word, self._ranks)


@functools.lru_cache(maxsize=1)
def _get_token_counter(definition: bytes) -> TokenCounter:
    return TokenCounter(json.loads(definition))


def build_char_to_byte_map() -> dict[str, int]:
    """Invert the byte-level BPE alphabet, which encodes printable bytes as themselves and the rest as code points from 256."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = [byte for byte in range(256) if byte not in printable]
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(non_printable)
    }


def validate_byte_level_bpe(definition: dict) -> None:
    """Raise ``ValueError`` unless the definition is plain byte-level BPE with the standard pre-tokenization."""
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model_supported = model["type"] == "BPE" and not any(
        model.get(option)
        for option in (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
    )
    pre_tokenizer_supported = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    added_tokens_supported = not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or " " in token["content"]
        for token in definition["added_tokens"]
    )
    if definition["normalizer"] or not (
        model_supported and pre_tokenizer_supported and added_tokens_supported
    ):
        raise ValueError(
            "Only plain byte-level BPE, without a normaliser or word affixes, is supported."
        )
