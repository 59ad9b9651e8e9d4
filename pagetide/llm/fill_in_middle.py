"""Fill-in-the-middle (FIM) transform: moves a text's middle to its end to train infilling (Bavarian et al., 2022).

Texts are split only between units: runs of the letters A-Z and a-z, or any other single character.
Unit boundaries are stored in a ``BoundarySet``, and two are selected by rank. All random choices
derive from a hash of the seed and the id, so splits are deterministic across task retries and runs.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import astuple, dataclass
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    conv,
    lit,
    sha2,
    struct,
    substr,
    substring,
    substring_index,
    when,
)

from pagetide.llm.batches import map_columns, named, sanitize_text, exclude_column_names
from pagetide.llm.boundary_set import BoundarySet
from pagetide.llm.words import build_byte_mask, match_byte_class, to_byte_buffer

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"
RESULT_COLUMNS = ("n_units", "form", "prefix_chars", "middle_chars", "output")

_LETTERS = build_byte_mask(string.ascii_letters.encode())


@dataclass(frozen=True)
class Sentinels:
    """Tokens that precede the three parts. None may overlap itself or another, or parsing would be ambiguous."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self):
        for (i, left), (j, right) in product(enumerate(astuple(self)), repeat=2):
            overlaps = any(
                left.endswith(right[:length]) for length in range(1, len(right))
            )
            if overlaps or (i != j and left in right):
                raise ValueError(f"The sentinels {left!r} and {right!r} can overlap.")


def apply_fim(
    docs: DataFrame,
    seed: int = 1,
    fim_percent: int = 90,
    suffix_first_percent: int = 20,
    sentinels: Sentinels = Sentinels(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each document's FIM ``output``, with ``n_units``, ``form``, ``prefix_chars`` and ``middle_chars``.

    About ``fim_percent`` of the texts are transformed: ``suffix_first_percent`` of those as ``spm``,
    the others as ``psm``. The rest stay ``plain`` with null lengths, as does any text that is null,
    empty or contains a sentinel. Lengths are in code points, and any part can be empty. Rows with the
    same id get the same random draws; a null id is treated as an empty string. Requires no shuffle.
    """
    passthrough_cols = exclude_column_names(keep, RESULT_COLUMNS)
    digest = sha2(
        concat(lit(f"{seed}:"), coalesce(col("doc_id").cast("string"), lit(""))), 256
    )
    draws = [
        conv(substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)
    ]
    text = coalesce(sanitize_text(), lit(""))
    is_plain = (text == "") | (draws[2] % 100 >= fim_percent)
    for sentinel in astuple(sentinels):
        is_plain |= text.contains(sentinel)
    form = (
        when(is_plain, PLAIN)
        .when(draws[3] % 100 < suffix_first_percent, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )
    draws_df = docs.select(
        struct(*map(named, passthrough_cols)), text, form, *draws[:2]
    ).toDF("doc", "text", "form", "one", "other")
    split_schema = "n_units long, first_cut long, second_cut long"
    splits_df = map_columns(
        draws_df,
        ["text", "one", "other"],
        _cut,
        split_schema,
        keep=["doc", "text", "form"],
    )

    text = col("text")
    middle_start = col("first_cut")
    middle_end = col("second_cut")
    prefix = concat(lit(sentinels.prefix), F.left(text, middle_start))
    suffix = concat(lit(sentinels.suffix), substr(text, middle_end + 1))
    middle = concat(
        lit(sentinels.middle), substr(text, middle_start + 1, middle_end - middle_start)
    )
    output = _select_by_form(
        col("form"),
        text,
        concat(prefix, suffix, middle),
        concat(suffix, prefix, middle),
    )
    lengths = (
        when(col("form") != PLAIN, length)
        for length in (middle_start, middle_end - middle_start)
    )
    return splits_df.select("doc.*", "n_units", "form", *lengths, output).toDF(
        *passthrough_cols, *RESULT_COLUMNS
    )


def invert_fim(
    output: Column, form: Column, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text from the output of ``apply_fim``."""

    def extract_between(start_token: str, end_token: str) -> Column:
        return substring_index(substring_index(output, end_token, 1), start_token, -1)

    prefix, suffix, middle = astuple(sentinels)
    middle_text = substring_index(output, middle, -1)
    from_prefix_first = concat(
        extract_between(prefix, suffix), middle_text, extract_between(suffix, middle)
    )
    return _select_by_form(
        form,
        output,
        from_prefix_first,
        concat(
            extract_between(prefix, middle),
            middle_text,
            extract_between(suffix, prefix),
        ),
    )


def _select_by_form(
    form: Column, plain: Column, prefix_first: Column, suffix_first: Column
) -> Column:
    return (
        when(form == PREFIX_FIRST, prefix_first)
        .when(form == SUFFIX_FIRST, suffix_first)
        .otherwise(plain)
    )


def _cut(texts: pa.Array, *draws: pa.Array) -> np.ndarray:
    """Return each text's unit count and the code point offsets of its two sampled boundaries, in ascending order."""
    data, offsets = to_byte_buffer(texts)
    is_letter = match_byte_class(data, _LETTERS)
    is_char_start = data & 0xC0 != 0x80
    splits = []
    for (start, end), *row_draws in zip(
        pairwise(offsets.tolist()), *(draw.to_pylist() for draw in draws)
    ):
        letter_mask = is_letter[start:end][is_char_start[start:end]]
        is_boundary = np.ones(len(letter_mask) + 1, bool)
        is_boundary[1:-1] = ~(letter_mask[1:] & letter_mask[:-1])
        boundaries = BoundarySet(is_boundary)
        splits.append(
            (
                len(boundaries) - 1,
                *sorted(
                    boundaries.select(draw % len(boundaries)) for draw in row_draws
                ),
            )
        )
    return np.array(splits, np.int64).T
