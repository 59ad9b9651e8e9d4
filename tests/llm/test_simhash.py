"""Test SimHash fingerprints against a majority-vote reference, and components against an all-pairs comparison."""

import random
import re
from functools import partial
from itertools import combinations

import numpy as np
import pytest
import xxhash

from pagetide.llm import queries, simhash
from pagetide.llm.pigeonring import Ring
from pagetide.operators import joins
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    doc,
    documents,
    prose,
    read_sample,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_tuples

MASK_64_BITS = 2**64 - 1


def reference_fingerprint(text, shingle_size=4):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [
        " ".join(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components |= dict.fromkeys(
                merged := components[src] | components[dst], merged
            )
    return components


def find_pairs_within_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) & MASK_64_BITS).bit_count() <= max_distance
    ]


def reference_simhash_clusters(rows):
    fingerprints = [reference_fingerprint(row["text"]) for row in rows]
    components = find_connected_components(
        fingerprints, find_pairs_within_distance(set(fingerprints), 4)
    )
    min_doc_ids = {}
    doc_fingerprints = [
        (row["doc_id"], fingerprint)
        for row, fingerprint in zip(rows, fingerprints)
        if row["doc_id"] is not None
    ]
    for doc_id, fingerprint in sorted(doc_fingerprints):
        min_doc_ids.setdefault(components[fingerprint], doc_id)
    return sorted(
        (
            (row["doc_id"], fingerprint, min_doc_ids.get(components[fingerprint]))
            for row, fingerprint in zip(rows, fingerprints)
        ),
        key=repr,
    )


def flip_random_bits(rng, value, num_bits, positions=range(64)):
    return value ^ sum(1 << bit for bit in rng.sample(positions, num_bits))


@pytest.mark.parametrize("distance", [0, 1, 3, 4, 6])
def test_fingerprints_within_distance_share_key_and_pass_chain_filter(distance):
    ring = Ring(distance)
    rng = random.Random(distance)
    bit_ranges = [range(64), range(8), range(10, 30), [*range(58, 64), *range(6)]]
    differences = np.array(
        [
            flip_random_bits(rng, 0, distance, positions)
            for positions in bit_ranges
            for _ in range(2000)
        ],
        np.uint64,
    )
    for key_length in range(1, min(ring.segments, 5) + 1):
        matched = np.zeros(len(differences), bool)
        for start, mask in ring.keys(key_length):
            candidates = ring.within_budgets(differences, start)
            matched[candidates] |= differences[candidates] & np.uint64(mask) == 0
        assert matched.all()


def test_chain_filter_prunes_nearly_all_false_positive_candidates():
    ring = Ring(4)
    differences = np.random.default_rng(0).integers(
        0, 2**64, 100_000, np.uint64
    ) & ~np.uint64(sum(ring.halves(2, 1)))
    assert len(ring.within_budgets(differences, 2)) < 5
    assert [
        ring.key_length(count, 256) for count in (0, 10**6, 10**7, 10**9, 10**11, 2**63)
    ] == [1, 1, 2, 3, 4, 5]


@pytest.mark.parametrize(("tile_size", "key_length"), [(2048, 1), (16, 1), (40, 3)])
def test_spanning_edges_yield_same_components_as_brute_force(
    spark, monkeypatch, setting, tile_size, key_length
):
    monkeypatch.setattr(simhash, "TILE_SIZE", tile_size)
    monkeypatch.setattr(Ring, "key_length", lambda *_: key_length)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    rng = random.Random(1)
    chain = [rng.getrandbits(64)]
    for _ in range(200):
        chain.append(flip_random_bits(rng, chain[-1], rng.choice([4, 4, 4, 5])))
    dense_cluster = [
        flip_random_bits(rng, MASK_64_BITS, rng.randrange(9), range(20, 50))
        for _ in range(300)
    ]
    fingerprints = (
        np.array(sorted({*chain, *dense_cluster}), np.uint64).astype(np.int64).tolist()
    )
    edges = collect_tuples(
        simhash.find_spanning_edges(
            spark.createDataFrame(zip(fingerprints), "fingerprint long"), Ring(4)
        )
    )
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_pairs_within_distance(fingerprints, 4)
    )
    if tile_size > len(fingerprints):
        assert (
            len(edges)
            <= 5 * len(fingerprints)
            < len(find_pairs_within_distance(fingerprints, 4))
        )


@pytest.mark.parametrize("broadcast_rows", [1000, 0])
def test_edge_case_rows_and_near_duplicates_match_reference(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(
        simhash, "look_up", partial(joins.look_up, limit=broadcast_rows)
    )
    near_duplicates = [
        doc(100 + seed, f"{prose(1, 400)} {prose(seed, 6)}") for seed in range(30)
    ]
    rows = (
        EDGE_CASE_ROWS
        + near_duplicates
        + [
            doc(50, "ONE"),
            doc(51, "a  B\tc"),
            doc(52, "É b c d"),
            doc(None, prose(1, 400)),
        ]
    )
    actual = collect_tuples(simhash.find_components(documents(spark, rows), 4, 4))
    assert sorted(
        (
            (doc_id, fingerprint & MASK_64_BITS, component_id)
            for doc_id, fingerprint, component_id in actual
        ),
        key=repr,
    ) == reference_simhash_clusters(rows)
    assert (
        len(
            {
                fingerprint
                for _, fingerprint, component_id in actual
                if component_id == 100
            }
        )
        > 5
    )


def test_handles_conflicting_columns_and_empty_input(odd_docs, no_docs):
    components_df = simhash.find_components(
        with_conflicting_columns(odd_docs), keep=CONFLICTING_COLUMNS
    )
    assert components_df.columns == [
        name for name in CONFLICTING_COLUMNS if name != "component_id"
    ] + ["fingerprint", "component_id"]
    assert [row["label"] for row in components_df.collect()] == ["own label"] * len(
        EDGE_CASE_ROWS
    )
    assert simhash.find_components(no_docs).collect() == []


def test_sample_matches_reference(spark, sample_dir):
    expected = [
        (doc_id, f"{fingerprint:016x}", component_id)
        for doc_id, fingerprint, component_id in reference_simhash_clusters(
            read_sample(sample_dir)
        )
    ]
    assert sorted(
        collect_tuples(queries.link_close_fingerprints(spark, sample_dir))
    ) == sorted(expected)
