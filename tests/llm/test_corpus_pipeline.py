"""Test the pipeline stages on a corpus with seeded defects. The low-quality text and the credential are synthetic."""

from collections import Counter

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from pagetide.llm import queries
from pagetide.session import materialize_iteration
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    doc,
    documents,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import records


def make_exclamatory_text(seed):
    """Return low-quality text that passes every quality rule, so only the classifier can detect it."""
    return " ".join(f"{word}!" for word in prose(seed).split())


CLEAN_DOCS = [doc(seed, prose(seed)) for seed in range(100, 260)]
JUNK_DOCS = [doc(seed, make_exclamatory_text(seed)) for seed in range(300, 340)]
SEEDED_DEFECT_DOCS = [
    doc(400, "buy now " * 50),
    doc(401, " ".join(f"{word}$$$" for word in prose(401).split())),
    doc(402, prose(100)),
    doc(403, prose(101) + " and so on"),
    doc(404, prose(404) + " password=hunter2hunter2 end"),
]
LABELS = [(row["doc_id"], 1, 0) for row in CLEAN_DOCS[::2]] + [
    (row["doc_id"], 0, 0) for row in JUNK_DOCS[:30]
]


def test_stages_handle_seeded_defects_and_preserve_extra_columns(
    spark, tmp_path, tokenizer_dir
):
    data_dir = write_corpus(
        tmp_path, CLEAN_DOCS + JUNK_DOCS + SEEDED_DEFECT_DOCS + EDGE_CASE_ROWS, LABELS
    )
    docs, dropped_ids = (
        with_conflicting_columns(queries.read_documents(spark, data_dir)),
        {},
    )
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize_iteration(stage(spark, docs, data_dir))
        assert output_df.dtypes == docs.dtypes
        dropped_ids[name] = {
            row.doc_id
            for row in docs.select("doc_id")
            .exceptAll(output_df.select("doc_id"))
            .collect()
        }
        docs = output_df
    assert dropped_ids == {
        "quality_rules": {1, 2, 3, 4, 11, 12, 400, 401},
        "quality_classifier": {row["doc_id"] for row in JUNK_DOCS},
        "near_copies": {6, 402, 403},
        "secrets": set(),
    }
    rows_by_id = {row["doc_id"]: row for row in records(docs)}
    assert rows_by_id[404]["text"].endswith(" password=[SECRET] end") and rows_by_id[
        404
    ]["n_chars"] == len(rows_by_id[404]["text"])
    assert all(
        rows_by_id[row["doc_id"]]
        == row | {name: f"own {name}" for name in CONFLICTING_COLUMNS}
        for row in CLEAN_DOCS
    )

    pieces = records(corpus_pipeline.STAGES[-1][1](spark, docs, data_dir))
    assert {piece["doc_id"] for piece in pieces} == set(rows_by_id)
    expected = (
        Tokenizer.from_file(f"{tokenizer_dir}/word_bpe_49k.json")
        .encode(rows_by_id[404]["text"])
        .ids
    )
    (redacted,) = (piece for piece in pieces if piece["doc_id"] == 404)
    assert np.frombuffer(redacted["ids"], "<u4").tolist() == [*expected, 1]


def test_downstream_stages_handle_null_empty_and_duplicate_rows(
    spark, tmp_path, tokenizer_dir
):
    data_dir = write_corpus(tmp_path, CLEAN_DOCS + JUNK_DOCS, LABELS)
    rows = [
        doc(1, None),
        doc(1, None),
        doc(2, ""),
        doc(None, prose(100), None, None),
        doc(3, prose(100)),
    ]
    results = {
        name: records(
            stage(spark, with_conflicting_columns(documents(spark, rows)), data_dir)
        )
        for name, stage in corpus_pipeline.STAGES[1:]
    }
    id_counts = {
        name: Counter(row["doc_id"] for row in stage_rows)
        for name, stage_rows in results.items()
    }
    assert id_counts.pop("near_copies") == {1: 1, 2: 1, 3: 1}
    assert all(counts == {1: 2, 2: 1, None: 1, 3: 1} for counts in id_counts.values())
    assert Counter(row["text"] for row in results["secrets"]) == Counter(
        row["text"] for row in rows
    )
    assert {row["length"] for row in results["packing"] if row["doc_id"] in (1, 2)} == {
        1
    }


def test_empty_corpus_produces_no_sequences(spark, tmp_path, tokenizer_dir):
    packed_df = corpus_pipeline.run(spark, write_corpus(tmp_path, []))
    assert packed_df.collect() == [] and {
        "doc_id",
        "ids",
        "sequence_id",
        "offset",
    } <= set(packed_df.columns)
