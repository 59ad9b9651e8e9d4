"""Check counts against a Python reference, sketches against exact quantiles, and limits against seeded outliers."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from pagetide.llm import quality_rules, quantiles, queries
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    doc,
    documents,
    prose,
    read_sample,
    with_conflicting_columns,
    split_words,
)
from tests.support import to_row_multiset, records, collect_tuples


def base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def base_row(row):
    counts = base_counts(row["text"])
    return row["doc_id"], *counts, counts[0] < 10 or 100 * counts[4] > 20 * counts[0]


@settings(max_examples=300, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(["a ", "a ", "é\n", "\n", " ", "#\r", "\xa0"])).map(
            "".join
        ),
        min_size=1,
    )
)
def test_counts_match_python_reference(texts):
    counts = quality_rules._compute_counts(pa.array(texts, pa.large_string()))
    assert list(zip(*counts[:5])) == list(map(base_counts, texts))


def test_sketches_are_accurate_and_merge_exactly(spark):
    rng = random.Random(0)
    values = [(i % 2, rng.lognormvariate(0, 2) * (i % 7 > 0)) for i in range(3000)]
    df = spark.createDataFrame([*values, (0, None)], "half int, value double")
    partial_sketches, global_sketch = (
        quantiles.build_sketches(df, keys, {"value": col("value")})
        for keys in (["half"], [])
    )
    assert to_row_multiset(
        quantiles.merge(partial_sketches, []).toArrow()
    ) == to_row_multiset(global_sketch.toArrow())
    probabilities = {"low": 0.1, "middle": 0.5, "high": 0.99}
    estimates = quantiles.estimate_quantiles(
        partial_sketches, [], **probabilities
    ).first()
    sorted_values = sorted(value for _, value in values)
    for name, probability in probabilities.items():
        assert estimates[name] == pytest.approx(
            sorted_values[math.ceil(probability * 3000) - 1],
            rel=quantiles.RELATIVE_ACCURACY,
        )


def test_limits_are_computed_per_group(spark):
    def make_symbol_heavy_text(seed):
        return " ".join(f"${word}" for word in prose(seed).split())

    rows = [doc(seed, prose(seed)) for seed in range(400)]
    rows += [
        doc(seed, make_symbol_heavy_text(seed), source="code")
        for seed in range(400, 510)
    ]
    rows += [
        doc(900, make_symbol_heavy_text(900)),
        doc(901, make_symbol_heavy_text(901), source="tiny"),
    ]
    rows += [doc(902, prose(902).upper(), "xx")]
    rejected_df = (
        quality_rules.apply_rules(documents(spark, rows))
        .filter("not kept")
        .select("doc_id", "broken_rules")
    )
    assert sorted(collect_tuples(rejected_df)) == [
        (900, ["symbols"]),
        (901, ["symbols"]),
        (902, ["capitals"]),
    ]


def compute_exact_limits(docs, rule, group):
    """Compute a group's lower and upper limits for a rule from exact quartiles."""

    def compute_quartiles(keys):
        group_rows = [
            row
            for row in docs
            if row[rule.per] and all(row[key] == group[key] for key in keys)
        ]
        log_rates = sorted(
            math.log((row[rule.count] + 1) / row[rule.per]) for row in group_rows
        )
        quartiles = np.array(
            [
                log_rates[math.ceil(probability * len(log_rates)) - 1]
                for probability in (0.25, 0.75)
            ]
        )
        return (
            quartiles
            + math.exp(-((len(group_rows) / 40) ** 2))
            * (compute_quartiles(keys[:-1]) - quartiles)
            if keys
            else quartiles
        )

    q1, q3 = compute_quartiles(("lang", "source"))
    margin = 2 * max(q3 - q1, np.ptp(compute_quartiles(())))
    return math.exp(q1 - margin) * rule.has_lower_limit, math.exp(q3 + margin)


def test_limits_and_rule_results_match_exact_quantiles(spark, sample_dir):
    evaluated_df = quality_rules.apply_rules(queries.read_documents(spark, sample_dir))
    docs = records(evaluated_df)
    group_limits = records(
        quality_rules.limits(quality_rules.sketch_metrics(evaluated_df))
    )
    # Each limit combines five quantiles, each subject to the sketch's relative error.
    tolerance = 5.1 * quantiles.RELATIVE_ACCURACY
    for name, rule in quality_rules.RULES.items():
        assert (
            len({dict(group["limits"])[name]["high"] for group in group_limits})
            > len(group_limits) / 2
        )
        for group in group_limits:
            low, high = compute_exact_limits(docs, rule, group)
            assert dict(group["limits"])[name]["high"] == pytest.approx(
                high, rel=tolerance
            )
            for row in (
                row
                for row in docs
                if (row["lang"], row["source"]) == (group["lang"], group["source"])
            ):
                bounds = [
                    (low * row[rule.per] / factor, high * row[rule.per] * factor)
                    for factor in (1 - tolerance, 1 + tolerance)
                ]
                within_bounds = {
                    lower - 3 * lower**0.5 <= row[rule.count] <= upper + 3 * upper**0.5
                    for lower, upper in bounds
                }
                assert (name not in row["broken_rules"]) in within_bounds
                assert row["kept"] == (
                    not row["base_failed"] and not row["broken_rules"]
                )


def test_shrinkage_toward_language_limits_decays_smoothly_with_group_size(spark):
    sizes = {"usual": 100_000} | {str(size): size for size in range(1, 131)}
    rows = [
        ("en", source, "symbols", 500 if source == "usual" else 600, size)
        for source, size in sizes.items()
    ]
    limits_df = quality_rules.limits(
        spark.createDataFrame(rows, ["lang", "source", "metric", "bucket", "count"])
    )
    upper_limits = dict(
        collect_tuples(limits_df.select("source", col("limits")["symbols"]["high"]))
    )
    log_diffs = np.diff(np.log([upper_limits[source] for source in sizes]))
    assert (
        0 < log_diffs.min()
        and log_diffs.max() < 0.025
        and log_diffs.sum() == pytest.approx(1, abs=0.001)
    )


def test_heavy_duplication_does_not_cause_rejections_in_same_source(spark):
    rows = [
        doc(seed, prose(seed, 20 + seed), source=f"s{seed % 8}") for seed in range(400)
    ]
    rows += [doc(1000 + i, prose(0), source="s0") for i in range(200)]
    assert (
        quality_rules.apply_rules(documents(spark, rows)).filter("not kept").isEmpty()
    )


def test_evaluates_and_filters_edge_case_documents(odd_docs, no_docs):
    evaluated_df = quality_rules.apply_rules(with_conflicting_columns(odd_docs))
    counts_df = evaluated_df.select(
        "doc_id", *quality_rules.COUNT_COLUMNS[:5], "base_failed"
    )
    assert Counter(collect_tuples(counts_df)) == Counter(map(base_row, EDGE_CASE_ROWS))
    filtered_df = quality_rules.filter_passing_documents(
        with_conflicting_columns(odd_docs)
    )
    expected_df = with_conflicting_columns(odd_docs).filter(
        col("doc_id").isNull() | col("doc_id").isin(5, 6, -9, 10)
    )
    assert filtered_df.columns == expected_df.columns and to_row_multiset(
        filtered_df.toArrow()
    ) == to_row_multiset(expected_df.toArrow())
    assert quality_rules.filter_passing_documents(no_docs).collect() == []


def test_rules_separate_high_and_low_quality_sample_documents(spark, sample_dir):
    rows = records(queries.judge_by_rules(spark, sample_dir))
    assert Counter(tuple(row.values())[:7] for row in rows) == Counter(
        map(base_row, read_sample(sample_dir))
    )
    labels = {
        row["doc_id"]: row["quality"] for row in read_sample(sample_dir, "labels")
    }
    confusion = Counter(
        (labels.get(row["doc_id"]), row["kept"])
        for row in rows
        if not row["base_failed"]
    )
    assert (
        confusion[1, False] <= 0.005 * confusion[1, True]
        and confusion[0, True] <= 0.1 * confusion[0, False]
    )
    assert not any(row["kept"] and row["base_failed"] for row in rows)
