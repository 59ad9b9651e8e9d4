"""Compare BoundarySet with a sorted array, and fill-in-the-middle (FIM) output with a regex-based reference."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from pagetide.llm import fill_in_middle, queries
from pagetide.llm.boundary_set import (
    CHUNK_SIZE,
    ArrayContainer,
    BitmapContainer,
    BoundarySet,
    RunContainer,
)
from pagetide.llm.fill_in_middle import Sentinels
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    doc,
    documents,
    prose,
    read_sample,
    with_conflicting_columns,
)
from tests.support import get_query_plan, collect_tuples


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plainly(row):
    text = row["text"] or ""
    digest = sha256(f"1:{'' if row['doc_id'] is None else row['doc_id']}")
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    hash_values = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or hash_values[2] % 100 >= 90:
        return row["doc_id"], len(units), "plain", None, None, text
    start, end = sorted(value % (len(units) + 1) for value in hash_values[:2])
    prefix, middle, suffix = (
        "".join(part) for part in (units[:start], units[start:end], units[end:])
    )
    if hash_values[3] % 100 < 20:
        return (
            row["doc_id"],
            len(units),
            "spm",
            len(prefix),
            len(middle),
            f"<S>{suffix}<P>{prefix}<M>{middle}",
        )
    return (
        row["doc_id"],
        len(units),
        "psm",
        len(prefix),
        len(middle),
        f"<P>{prefix}<S>{suffix}<M>{middle}",
    )


def test_select_matches_array_indexing_for_all_container_types():
    rng = np.random.default_rng(0)
    sparse = rng.random(CHUNK_SIZE) < 0.01
    dense = rng.random(CHUNK_SIZE) < 0.3
    runs = np.arange(CHUNK_SIZE) % 900 < 700
    is_member = np.concatenate(
        [
            sparse,
            np.zeros(CHUNK_SIZE, bool),
            dense,
            runs,
            np.ones(CHUNK_SIZE, bool),
            dense[:40_001],
        ]
    )
    boundaries = BoundarySet(is_member)
    members = np.flatnonzero(is_member)
    expected_types = [
        ArrayContainer,
        BitmapContainer,
        RunContainer,
        RunContainer,
        BitmapContainer,
    ]
    assert list(map(type, boundaries.containers)) == expected_types and len(
        boundaries
    ) == len(members)
    edge_ranks = [
        rank
        for offset in boundaries.before
        for rank in (offset - 1, offset)
        if 0 <= rank < len(members)
    ]
    ranks = [*range(0, len(members), 7), *edge_ranks]
    assert [boundaries.select(rank) for rank in ranks] == members[ranks].tolist()
    for rank in (-1, len(members)):
        with pytest.raises(IndexError):
            boundaries.select(rank)


def test_edge_case_texts_match_reference_and_round_trip(spark):
    edge_case_texts = [
        "a<P>b",
        "<M>",
        "<S<",
        "S><P",
        "<",
        ">>M>",
        "a",
        "😀" * 70_000,
        "é1 " * 9,
        "ab" * 80_000 + " c.",
        "\n",
    ]
    rows = EDGE_CASE_ROWS + [
        doc(100 + i, edge_case_texts[i % len(edge_case_texts)]) for i in range(150)
    ]
    fim_df = fill_in_middle.apply_fim(documents(spark, rows), keep=["doc_id", "text"])
    assert sorted(collect_tuples(fim_df.drop("text")), key=repr) == sorted(
        map(plainly, rows), key=repr
    )
    assert {row.form for row in fim_df.select("form").collect()} == {
        "plain",
        "psm",
        "spm",
    }
    restored_col = fill_in_middle.invert_fim(col("output"), col("form"))
    assert all(
        restored == (text or "")
        for text, restored in collect_tuples(fim_df.select("text", restored_col))
    )


def test_seed_rates_and_sentinels_are_configurable(spark):
    docs = documents(spark, [doc(doc_id, prose(doc_id)) for doc_id in range(20)])
    sentinels = Sentinels("[a]", "[b]", "[c]")
    seed1_df, seed2_df = (
        fill_in_middle.apply_fim(docs, seed, 100, 100, sentinels, ["text"])
        for seed in (1, 2)
    )
    assert set(collect_tuples(seed1_df)) != set(collect_tuples(seed2_df))
    for row in seed2_df.withColumn(
        "rebuilt", fill_in_middle.invert_fim(col("output"), col("form"), sentinels)
    ).collect():
        assert (
            row.form == "spm"
            and row.output.startswith("[b]")
            and row.rebuilt == row.text
        )


@pytest.mark.parametrize(
    "marks",
    [("<a>", "<a>", "<b>"), ("||", "<a>", "<b>"), ("<a>", "><", "[b]"), ("", "a", "b")],
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError, match="overlap"):
        Sentinels(*marks)


def test_handles_conflicting_columns_and_empty_input(odd_docs, no_docs):
    docs = with_conflicting_columns(odd_docs).withColumns(
        dict.fromkeys(["form", "OUTPUT", "one", "first_cut"], lit("own"))
    )
    fim_df = fill_in_middle.apply_fim(
        docs, keep=[*CONFLICTING_COLUMNS, "form", "OUTPUT", "one", "first_cut"]
    )
    assert fim_df.columns == [
        *CONFLICTING_COLUMNS,
        "one",
        "first_cut",
        *fill_in_middle.RESULT_COLUMNS,
    ]
    assert {(row["doc"], row["one"], row["first_cut"]) for row in fim_df.collect()} == {
        ("own doc", "own", "own")
    }
    assert fill_in_middle.apply_fim(no_docs).collect() == []


def test_sample_corpus_matches_reference_without_shuffle(spark, sample_dir):
    result_df = queries.rearrange_for_infilling(spark, sample_dir)
    expected = [
        (*plainly(row)[:-1], sha256(plainly(row)[-1]), sha256(row["text"]))
        for row in read_sample(sample_dir)
    ]
    assert sorted(collect_tuples(result_df)) == sorted(expected)
    assert "Exchange" not in get_query_plan(result_df)
