"""Quality rules with thresholds learnt per language and source.

A fixed word-length threshold tuned for English rejects German, and a fixed symbol threshold rejects
programming sites. Instead, each metric is sketched per group, and a document is rejected only if it
is an outlier relative to its group's quartiles. No fixed fraction is dropped, so clean groups stay intact.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    coalesce,
    col,
    collect_list,
    exp,
    from_json,
    greatest,
    lit,
    ln,
    map_from_entries,
    size,
    sqrt,
    struct,
    to_json,
    try_divide,
    when,
)

from pagetide.llm import quantiles
from pagetide.llm.batches import (
    nest_columns,
    map_texts,
    named,
    unnest_columns,
    exclude_column_names,
)
from pagetide.llm.words import (
    TokenizedBatch,
    build_byte_mask,
    hash_ngrams,
    match_byte_class,
    mix_hash64,
    split_words,
    segment_sum,
    to_byte_buffer,
)
from pagetide.operators.joins import broadcast_if_small
from pagetide.session import materialize_iteration

GROUP_COLUMNS = ("lang", "source")
COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capital_words",
    "n_letterless_words",
)
RESULT_COLUMNS = ("base_failed", "broken_rules", "kept")

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5

# Standard deviations by which a count may exceed its limit, to avoid false positives on short texts.
NOISE_TOLERANCE = 3.0

_SYMBOLS = build_byte_mask(b"#*$%&|<>")


@dataclass(frozen=True)
class Rule:
    """A threshold rule on the ratio of two count columns."""

    count: str
    per: str
    has_lower_limit: bool = False

    @property
    def metric(self) -> Column:
        """The ratio to sketch, null without words. Uses add-one smoothing, as a zero count only bounds the rate."""
        return try_divide(col(self.count) + 1, col(self.per))

    def is_broken(self, bounds: Column) -> Column:
        """Return whether the count violates the ``low`` or ``high`` ratio by more than the noise tolerance."""
        count = col(self.count)
        min_count = bounds["low"] * col(self.per)
        max_count = bounds["high"] * col(self.per)
        is_too_low = count < min_count - NOISE_TOLERANCE * sqrt(min_count)
        return (count > max_count + NOISE_TOLERANCE * sqrt(max_count)) | (
            is_too_low & lit(self.has_lower_limit)
        )


RULES = {
    "word_length": Rule("word_chars", "n_words", has_lower_limit=True),
    "symbols": Rule("n_symbols", "n_words"),
    "duplicate_lines": Rule("n_dup_lines", "n_lines"),
    "capitals": Rule("n_capital_words", "n_words"),
    "letterless_words": Rule("n_letterless_words", "n_words"),
}


def apply_rules(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``lang``, ``source``, counts and rule results. Texts are scanned once."""
    stats_df = materialize_iteration(compute_text_stats(docs))
    return evaluate_rules(stats_df, sketch_metrics(stats_df))


def filter_passing_documents(docs: DataFrame) -> DataFrame:
    """Return the passing documents with all their columns. Stats are computed twice to avoid shuffling the texts."""
    sketches = sketch_metrics(compute_text_stats(docs))
    evaluated_df = evaluate_rules(
        compute_text_stats(nest_columns(docs, *GROUP_COLUMNS), ["text", "others"]),
        sketches,
    )
    return unnest_columns(evaluated_df.filter("kept"), docs.columns)


def compute_text_stats(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return each document's group columns and ``COUNT_COLUMNS``. All counts are 0 for a null or blank text.

    Words are delimited by ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the
    characters ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and
    ``n_repeat_words`` the words covered by any 5-gram that occurs more than once in the text.
    """
    return map_texts(
        docs,
        _compute_counts,
        ", ".join(f"{name} long" for name in COUNT_COLUMNS),
        [*keep, *GROUP_COLUMNS],
    )


def sketch_metrics(stats_df: DataFrame) -> DataFrame:
    """Build a quantile sketch of each rule's metric per group. Sketches from several crawls can be unioned."""
    return materialize_iteration(
        quantiles.build_sketches(
            stats_df, GROUP_COLUMNS, {name: rule.metric for name, rule in RULES.items()}
        )
    )


def evaluate_rules(
    stats_df: DataFrame, sketches: DataFrame, **options: float
) -> DataFrame:
    """Add ``base_failed``, ``broken_rules`` and ``kept`` to document stats; ``options`` are passed to ``limits``.

    A text fails the base checks if it has fewer than ten words or more than 20% of them are repeats.
    Values exactly at a limit pass. A null language or source is a regular group key, and groups missing
    from the sketches fall back to the corpus-wide limits.
    """
    df = stats_df.select(
        struct(
            *map(named, exclude_column_names(stats_df.columns, RESULT_COLUMNS))
        ).alias("doc"),
        *GROUP_COLUMNS,
        *COUNT_COLUMNS,
    )
    group_limits_df = materialize_iteration(
        limits(sketches, GROUP_COLUMNS, **options).select(
            struct(*GROUP_COLUMNS).alias("key"), "limits"
        )
    )
    df = df.join(
        broadcast_if_small(group_limits_df, 100_000),
        struct(*GROUP_COLUMNS) == col("key"),
        "left",
    )
    corpus_limits = from_json(
        lit(limits(sketches, (), **options).select(to_json("limits")).first()[0]),
        _LIMITS_SCHEMA,
    )
    violations = [
        when(rule.is_broken(coalesce("limits", corpus_limits)[name]), name)
        for name, rule in RULES.items()
    ]
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    base_failed = (col("n_words") < MIN_WORDS) | is_repetitive
    evaluated_df = df.select(
        "doc.*",
        base_failed.alias("base_failed"),
        array_compact(array(*violations)).alias(RESULT_COLUMNS[1]),
    )
    return evaluated_df.withColumn(
        "kept", ~col("base_failed") & (size("broken_rules") == 0)
    )


def limits(
    sketches: DataFrame,
    keys: Sequence[str] = GROUP_COLUMNS,
    iqr_multiplier: float = 2.0,
    smoothing_docs: float = 40,
) -> DataFrame:
    """Return a ``limits`` map from rule name to ``low`` and ``high`` ratios for each group of ``keys``.

    The limits lie ``iqr_multiplier`` interquartile ranges (IQR) beyond the quartiles, on a log scale.
    The IQR is floored at the corpus-wide IQR, so that mass duplicates cannot collapse a group's range.
    """
    corpus_iqr_df = _smoothed_log_quartiles(sketches, (), smoothing_docs).select(
        "metric", (col("third") - col("first")).alias("least_range")
    )
    margin = iqr_multiplier * greatest(col("third") - col("first"), "least_range")
    low = exp(col("first") - margin)
    high = exp(col("third") + margin)
    entry = struct("metric", struct(low.alias("low"), high.alias("high")))
    quartiles_df = _smoothed_log_quartiles(sketches, keys, smoothing_docs).join(
        broadcast(corpus_iqr_df), "metric"
    )
    return quartiles_df.groupBy(*keys).agg(
        map_from_entries(collect_list(entry)).alias("limits")
    )


def _smoothed_log_quartiles(
    sketches: DataFrame, keys: Sequence[str], smoothing_docs: float
) -> DataFrame:
    """Return log quartiles, shrinking groups of up to about ``smoothing_docs`` documents towards their parent group."""
    group_df = quantiles.estimate_quantiles(sketches, keys, first=0.25, third=0.75)
    group_df = group_df.withColumns({name: ln(name) for name in ("first", "third")})
    if not keys:
        return group_df
    join_key = struct(*keys[:-1], "metric")
    parent_df = _smoothed_log_quartiles(sketches, keys[:-1], smoothing_docs)
    parent_df = parent_df.select(
        join_key.alias("key"), struct("first", "third").alias("wider")
    )
    shrinkage = exp(-F.pow(col("count") / smoothing_docs, 2))
    smoothed_cols = {
        name: (1 - shrinkage) * col(name) + shrinkage * col("wider")[name]
        for name in ("first", "third")
    }
    return (
        group_df.join(parent_df, join_key == col("key"))
        .withColumns(smoothed_cols)
        .select(*group_df.columns)
    )


_LIMITS_SCHEMA = "map<string, struct<low: double, high: double>>"


def _compute_counts(texts: pa.Array) -> list[np.ndarray]:
    data, offsets = to_byte_buffer(texts)
    words = split_words(texts)
    line_counts, distinct_line_counts = _count_lines(texts)

    def sum_over_words(distinct_word_values: pa.Array) -> np.ndarray:
        return words.sum_per_text(distinct_word_values.to_numpy(zero_copy_only=False))

    return [
        words.counts,
        sum_over_words(pc.utf8_length(words.distinct)),
        np.diff(
            np.searchsorted(np.flatnonzero(match_byte_class(data, _SYMBOLS)), offsets)
        ),
        line_counts - distinct_line_counts,
        _count_repeated_words(words),
        line_counts,
        sum_over_words(pc.utf8_is_upper(words.distinct)),
        words.counts - sum_over_words(pc.match_substring_regex(words.distinct, r"\pL")),
    ]


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines per text."""
    lines = split_words(texts, build_byte_mask(b"\n", negated=True))
    has_word = pc.match_substring_regex(lines.distinct, r"[^ \t-\r]").to_numpy(
        zero_copy_only=False
    )
    distinct_keys = np.unique((lines.owners << 32 | lines.codes)[has_word[lines.codes]])
    return lines.sum_per_text(has_word), np.bincount(
        distinct_keys >> 32, minlength=len(texts)
    )


def _count_repeated_words(words: TokenizedBatch) -> np.ndarray:
    text_indices = words.owners
    hashes = hash_ngrams(mix_hash64(text_indices << 32 | words.codes), REPEAT_WINDOW)
    # The hashes include the text index, so an n-gram that spans two texts never matches another.
    order = np.argsort(hashes)
    duplicates = np.flatnonzero(np.diff(hashes[order]) == 0)
    starts = order[np.concatenate([duplicates, duplicates + 1])]
    is_repeated = np.zeros(len(text_indices), bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[starts + offset] = True
    return segment_sum(is_repeated, words.bounds)
