"""Test shard assignment for balance, locality, completeness and determinism."""

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from pagetide.llm import queries, sharding
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    doc,
    documents,
    prose,
    read_sample,
    with_conflicting_columns,
)
from tests.support import to_row_multiset, get_query_plan, records


def size_of(row):
    return len((row["text"] or "").encode()) + 1


def get_shard_sizes(rows):
    """Return each shard's size in bytes, asserting that its slots are contiguous."""
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row["shard"]].append(row)
    assert all(
        sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard.values()
    )
    return {
        shard: sum(row["size"] for row in shard_rows)
        for shard, shard_rows in rows_by_shard.items()
    }


def test_splits_skewed_source_and_large_duplicate_group(spark, many_partitions):
    rows = [
        doc(seed, prose(seed, 5 + seed % 40), source=f"s{seed % 9 * (seed % 2)}")
        for seed in range(1200)
    ]
    rows += [doc(2000 + i, prose(0, 30)) for i in range(600)]
    rows += [
        doc(3000 + seed, prose(seed, 5 + seed), "fr", "other") for seed in range(1, 20)
    ]
    total_bytes = sum(map(size_of, rows))
    assignments = records(
        sharding.assign_shards(
            documents(spark, rows), target_bytes=total_bytes // 5 + 1
        )
    )
    sizes = get_shard_sizes(assignments)
    assert (
        sorted(sizes) == [0, 1, 2, 3, 4]
        and max(sizes.values()) - min(sizes.values()) < 0.02 * total_bytes / 5
    )
    shard_by_doc_id = {row["doc_id"]: row["shard"] for row in assignments}
    assert all(
        shard_by_doc_id[seed] == shard_by_doc_id[3000 + seed] for seed in range(1, 20)
    )


def test_colocates_duplicate_texts_when_balance_allows(spark):
    rows = [
        doc(
            doc_id,
            prose(doc_id % 330, 100 + doc_id % 330 % 40),
            source=f"s{doc_id % 7}",
        )
        for doc_id in range(990)
    ]
    assignments = records(sharding.assign_shards(documents(spark, rows), 16))
    assert len({(row["doc_id"] % 330, row["shard"]) for row in assignments}) == 330
    assert list(get_shard_sizes(assignments).values()) == pytest.approx(
        [sum(map(size_of, rows)) / 16] * 16, rel=0.06
    )


def test_shards_match_reference_kd_tree_leaves(spark):
    rng = random.Random(0)
    ranks = list(zip(rng.sample(range(300), 300), rng.sample(range(300), 300)))
    rows = [
        doc(seed, prose(seed, rng.randint(3, 200)), f"l{a:03}", f"s{b:03}")
        for seed, (a, b) in enumerate(ranks)
    ]

    def split_into_leaves(doc_ids, num_shards):
        if num_shards == 1:
            return [set(doc_ids)]
        widest_axis = np.ptp([ranks[doc_id] for doc_id in doc_ids], axis=0).argmax()
        doc_ids = sorted(doc_ids, key=lambda doc_id: ranks[doc_id][widest_axis])
        cumulative_bytes = np.cumsum([size_of(rows[doc_id]) for doc_id in doc_ids])
        split_index = (
            1
            + np.abs(
                cumulative_bytes
                - cumulative_bytes[-1] * (num_shards // 2) // num_shards
            ).argmin()
        )
        return split_into_leaves(
            doc_ids[:split_index], num_shards // 2
        ) + split_into_leaves(doc_ids[split_index:], num_shards - num_shards // 2)

    assignments = records(
        sharding.assign_shards(documents(spark, rows), 7, dimensions=["lang", "source"])
    )
    assert [
        {row["doc_id"] for row in assignments if row["shard"] == shard}
        for shard in range(7)
    ] == split_into_leaves(range(300), 7)


def test_shards_are_range_partitioned_by_metadata(spark):
    lang_source_pairs = [
        (lang, source) for lang in ("en", "de") for source in ("a", "b")
    ]
    rows = [
        doc(doc_id, f"text {doc_id:04}", *lang_source_pairs[doc_id % 4])
        for doc_id in range(200)
    ]
    assignments_df = sharding.assign_shards(
        documents(spark, rows), 4, keep=["lang", "source"]
    )
    assert [
        row["count"]
        for row in assignments_df.groupBy("lang", "source", "shard").count().collect()
    ] == [50] * 4


def test_writes_edge_case_documents_without_data_loss(
    spark, odd_docs, no_docs, tmp_path
):
    sharding.write_shards(
        with_conflicting_columns(odd_docs),
        str(tmp_path / "shards"),
        shards=3,
        dimensions=["n_chars", "source"],
    )
    written_rows = records(spark.read.parquet(str(tmp_path / "shards")))
    assert Counter(
        (row["doc_id"], row["text"], row["size"], row["position"])
        for row in written_rows
    ) == Counter(
        (row["doc_id"], row["text"], size_of(row), "own position")
        for row in EDGE_CASE_ROWS
    )
    assert set(get_shard_sizes(written_rows)) <= {0, 1, 2}
    assert sharding.assign_shards(no_docs, 4).collect() == []


@pytest.mark.parametrize(
    "options", [{}, {"shards": 0}, {"shards": 2, "target_bytes": 5}]
)
def test_rejects_invalid_shard_sizing_options(odd_docs, options):
    with pytest.raises(ValueError, match="either"):
        sharding.assign_shards(odd_docs, **options)


def test_sample_sharding_is_balanced_and_deterministic_without_python_udfs(
    spark, sample_dir, setting
):
    result_df = queries.shard_documents(spark, sample_dir)
    sample = read_sample(sample_dir)
    rows = records(result_df)
    assert Counter(tuple(row.values())[:4] for row in rows) == Counter(
        (row["doc_id"], size_of(row), zlib.crc32(row["text"].encode()), "bytes")
        for row in sample
    )
    sizes = get_shard_sizes(rows)
    assert sorted(sizes) == list(range(16))
    assert all(
        abs(size - sum(sizes.values()) / 16) <= max(map(size_of, sample))
        for size in sizes.values()
    )
    assert not re.search("Python|Arrow|Pandas", get_query_plan(result_df))
    setting("spark.sql.shuffle.partitions", "3")
    assert to_row_multiset(
        queries.shard_documents(spark, sample_dir).toArrow()
    ) == to_row_multiset(result_df.toArrow())
