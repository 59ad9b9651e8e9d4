"""Tests comparing the generic operators with brute-force results, using keys that span multiple partitions."""

import random
import re
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, combinations_with_replacement

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from pagetide.operators import joins, ordered
from pagetide.operators.bloom import build_bloom_filter, probe_bloom_filter
from pagetide.operators.communities import find_communities
from pagetide.operators.components import connected_components
from pagetide.operators.cooccurrence import (
    count_cooccurrences,
    count_group_sets,
    collect_groups_by_member,
)
from pagetide.operators.joins import (
    broadcast_if_small,
    grid_salted_join,
    range_join,
    look_up,
    prefilter_by_keys,
)
from pagetide.operators.keyed import (
    SIGN_COLUMN,
    compute_signed_diff,
    earliest_by_key,
    latest_by_key,
    net_changes,
)
from pagetide.operators.ordered import (
    SLICE_COLUMN,
    as_of_join,
    collect_in_parts,
    running_last,
    running_max,
    running_min,
    running_sum,
    with_row_number,
    with_running_aggregates,
    with_range_slice,
)
from pagetide.operators.pagerank import pagerank
from pagetide.operators.ranking import top_k, top_k_per_group
from pagetide.session import materialize_iteration
from tests.support import (
    parse_utc,
    best_modularity_gain,
    get_query_plan,
    collect_tuples,
    with_read_counter,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed():
    """Return (key, seq, value) rows where one hot key holds about half the rows. Keys and values are nullable."""
    rng = random.Random(3)
    keys = ["hot"] * 8 + [None, None, None, "a", "b", "x", "y", "z"]
    values = [None, *range(-5, 50)]
    return [
        (rng.choice(keys), seq, rng.choice(values))
        for seq in rng.sample(range(-999, 999), 400)
    ]


def table(spark, rows):
    return spark.createDataFrame(rows, "key string, seq bigint, value bigint")


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_aggregates_accumulate_across_slices(spark, skewed, keys):
    aggregates = {
        "total": running_sum("value"),
        "most": running_max("value"),
        "least": running_min("value"),
    }
    expected = []
    for key, seq, value in skewed:
        preceding = [
            v
            for k, s, v in skewed
            if (k == key or not keys) and s < seq and v is not None
        ]
        expected.append(
            (
                key,
                seq,
                value,
                sum(preceding),
                max(preceding, default=None),
                min(preceding, default=None),
            )
        )
    assert Counter(
        collect_tuples(
            with_running_aggregates(table(spark, skewed), keys, ["seq"], **aggregates)
        )
    ) == Counter(expected)


def test_running_last_forward_fills_across_slices_and_nulls(spark, skewed):
    expected, last_by_key = [], {}
    for key, seq, value in sorted(skewed, key=lambda row: row[1]):
        expected.append((key, seq, value, last_by_key.get(key)))
        last_by_key[key] = last_by_key.get(key) if value is None else value
    result = with_running_aggregates(
        table(spark, skewed), ["key"], ["seq"], previous=running_last("value")
    )
    assert Counter(collect_tuples(result)) == Counter(expected)


@pytest.mark.parametrize("hot_rows", [0, 60, 1000])
def test_row_numbers_are_independent_of_hot_key_threshold(
    spark, skewed, monkeypatch, hot_rows
):
    monkeypatch.setattr(ordered, "HOT_ROWS", hot_rows)
    numbered = with_row_number(table(spark, skewed), ["key"], ["seq"])
    expected = [
        (*row, sum(key == row[0] and seq <= row[1] for key, seq, _ in skewed))
        for row in skewed
    ]
    assert Counter(collect_tuples(numbered)) == Counter(expected)
    assert (
        hot_rows < 1000
        or get_query_plan(
            with_row_number(table(spark, skewed), ["key"], ["seq"])
        ).count("Exchange")
        == 1
    )


def test_hot_key_is_distributed_across_slices_and_tasks(spark, skewed, monkeypatch):
    monkeypatch.setattr(ordered, "HOT_ROWS", 40)
    sliced = with_range_slice(table(spark, skewed), ["key"], ["seq"])
    assert (
        max(row["count"] for row in sliced.groupBy(SLICE_COLUMN).count().collect())
        < len(skewed) / 5
    )
    numbered = with_row_number(table(spark, skewed), ["key"], ["seq"])
    assert (
        max(
            row["count"]
            for row in numbered.groupBy(spark_partition_id()).count().collect()
        )
        < len(skewed) / 5
    )


def test_collect_in_parts_preserves_all_items_in_order(spark, skewed):
    numbered = with_row_number(table(spark, skewed), ["key"], ["seq"])
    parts = collect_tuples(
        collect_in_parts(numbered, ["key"], "seq", 7).orderBy("part")
    )
    for key in {row[0] for row in skewed}:
        expected = sorted(seq for k, seq, _ in skewed if k == key)
        chunks = [
            (key, start // 7 + 1, expected[start : start + 7])
            for start in range(0, len(expected), 7)
        ]
        assert [part for part in parts if part[0] == key] == chunks


def test_as_of_join_includes_facts_at_or_before_probe_time(spark):
    rng = random.Random(4)
    probes, facts = (
        [(rng.choice("hhhab"), rng.randrange(30), row_id) for row_id in range(150)]
        for _ in range(2)
    )
    schema = "key string, time int, id int"
    input_dfs = (spark.createDataFrame(rows, schema) for rows in (probes, facts))
    joined = as_of_join(*input_dfs, ["key"], best=running_max("id"))
    expected = [
        (
            key,
            time,
            id_,
            max((i for k, t, i in facts if k == key and t <= time), default=None),
        )
        for key, time, id_ in probes
    ]
    assert Counter(collect_tuples(joined)) == Counter(expected)


def test_latest_and_earliest_by_key_return_complete_rows(spark, skewed):
    groups = defaultdict(list)
    for row in sorted(skewed, key=lambda row: row[1]):
        groups[row[0]].append(row)
    latest = latest_by_key(table(spark, skewed), ["key"])
    assert (
        set(collect_tuples(latest))
        == set(collect_tuples(latest_by_key(latest, ["key"])))
        == {rows[-1] for rows in groups.values()}
    )
    assert set(collect_tuples(earliest_by_key(table(spark, skewed), ["key"]))) == {
        rows[0] for rows in groups.values()
    }


def test_applying_signed_diff_to_old_rows_yields_new_rows(spark, skewed):
    old_df = table(spark, skewed[:300])
    new_df = table(spark, skewed[200:])
    delta = compute_signed_diff(old_df, new_df)
    assert delta.count() == 300
    assert set(
        collect_tuples(
            net_changes(old_df.withColumn(SIGN_COLUMN, lit(1)).union(delta)).drop(
                SIGN_COLUMN
            )
        )
    ) == set(skewed[200:])


def test_top_k_globally_and_per_group(spark, skewed):
    df = table(spark, skewed)
    top_rows = collect_tuples(top_k(df, ["seq"], 3).select("seq", "position"))
    assert top_rows == list(zip(sorted(row[1] for row in skewed), (1, 2, 3)))
    top_per_key = top_k_per_group(df, ["key"], ["seq"], 2)
    assert "Partial" in next(
        line
        for line in reversed(get_query_plan(top_per_key).splitlines())
        if "WindowGroupLimit" in line
    )
    hot_key_seqs = sorted(seq for key, seq, _ in skewed if key == "hot")
    assert (
        sorted(row.seq for row in top_per_key.filter("key = 'hot'").collect())
        == hot_key_seqs[:2]
    )


@pytest.mark.parametrize("limit", [0, 1000])
def test_range_join_with_and_without_broadcast(spark, setting, limit):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(5)
    times = [
        parse_utc("1970-01-01 00:00")
        + timedelta(
            hours=rng.randrange(-600, 600), microseconds=rng.choice([0, 0, 1, -1])
        )
        for _ in range(120)
    ]
    durations = [timedelta(hours=hours) for hours in (0, 1, 8, 64, 65, -3, 5000)]
    ranges = [
        (range_id, start, start + rng.choice(durations))
        for range_id, start in enumerate(times[:40])
    ]
    ranges += [
        (40, parse_utc("0002-01-01 00:00"), parse_utc("9998-01-01 00:00")),
        (41, None, times[0]),
    ]
    points_df = spark.createDataFrame(
        list(enumerate(times)), "point int, time timestamp"
    )
    ranges_df = spark.createDataFrame(
        ranges, "range int, start timestamp, end timestamp"
    )
    joined = range_join(points_df, "time", ranges_df, limit)
    expected = [
        (point_id, range_id)
        for point_id, time in enumerate(times)
        for range_id, start, end in ranges
        if start and start <= time <= end
    ]
    assert sorted(collect_tuples(joined.select("point", "range"))) == sorted(expected)
    assert ("BroadcastHashJoin" in get_query_plan(joined)) == bool(
        limit
    ) and "NestedLoop" not in get_query_plan(joined)


@pytest.mark.parametrize("limit", [0, 1000])
def test_join_results_match_above_and_below_broadcast_limit(spark, setting, limit):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    small_df = spark.range(90, 110)
    large_df = spark.range(100)
    filtered = prefilter_by_keys(large_df, small_df, ["id"], limit)
    assert sorted(row.id for row in filtered.collect()) == list(
        range(90 if limit else 0, 100)
    )
    assert sorted(
        row.id for row in small_df.join(filtered, "id", "left_anti").collect()
    ) == list(range(100, 110))
    assert (
        "BroadcastHashJoin"
        in get_query_plan(large_df.join(broadcast_if_small(small_df, limit), "id"))
    ) == bool(limit)


@pytest.mark.parametrize("limit", [19, 20])
def test_prefilter_is_lazy_when_row_count_is_known(spark, limit):
    (small_df, small_reads), (large_df, large_reads) = map(
        with_read_counter, (spark.range(90, 110), spark.range(100))
    )
    filtered = prefilter_by_keys(large_df, small_df, ["id"], limit, row_count=20)
    assert small_reads.value == large_reads.value == 0
    assert sorted(row.id for row in filtered.collect()) == list(
        range(90 if limit == 20 else 0, 100)
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    ids = spark.range(40_000).select((col("id") * 1024 - 2**35).alias("id"))
    bloom_filter = build_bloom_filter(ids.filter("id % 2048 = 0"), "id")
    hits = probe_bloom_filter(ids, "id", bloom_filter, "maybe").filter("maybe")
    hit_counts = dict(hits.groupBy(col("id") % 2048 == 0).count().collect())
    assert hit_counts[True] == 20_000 and hit_counts.get(False, 0) < 200
    assert (
        probe_bloom_filter(ids, "id", bloom_filter.limit(0), "maybe")
        .filter("maybe")
        .isEmpty()
    )


@pytest.mark.parametrize("tile", [4, 512])
def test_cooccurrence_counts_match_brute_force(spark, tile):
    rng = random.Random(6)
    groups = ["", "A", "a", "é", "😀", "ｚ", *(f"g{i}" for i in range(9))]
    rows = [(rng.randrange(150), rng.choice(groups)) for _ in range(400)] + [
        (-1, group) for group in groups
    ]
    members = collect_groups_by_member(
        spark.createDataFrame(rows, "member int, name string"), "member", "name"
    )
    expected = Counter(
        pair
        for _, names in collect_tuples(members)
        for pair in combinations_with_replacement(sorted(names), 2)
    )
    assert {
        (a, b): count
        for a, b, count in collect_tuples(
            count_cooccurrences(count_group_sets(members), tile)
        )
    } == expected


def test_connected_components_of_long_chain_star_and_pairs(spark):
    chain = list(range(300))
    star = list(range(1000, 1100))
    edges = [
        *zip(chain, chain[1:]),
        *((leaf, star[-1]) for leaf in star),
        (-5, 2**40),
        (2**40, -5),
        (7, 7),
    ]
    components = defaultdict(list)
    for node, label in sorted(
        collect_tuples(
            connected_components(spark.createDataFrame(edges, "src bigint, dst bigint"))
        )
    ):
        components[label].append(node)
    assert sorted(components.values()) == [[-5, 2**40], chain, star]


def test_materialize_iteration_keeps_size_estimate_bounded(spark):
    df = spark.range(10)
    for _ in range(6):
        df = materialize_iteration(df.join(df, "id").join(df, "id"))
    assert re.search(
        r"parquet, Statistics\(sizeInBytes=[\d.]+ (B|KiB)\)", get_query_plan(df, "cost")
    )


@pytest.mark.parametrize("iterations", [1, 6])
def test_pagerank_with_dangling_and_isolated_nodes(spark, iterations):
    nodes = "abcde"
    edges = [("a", "b", 3), ("a", "c", 1), ("b", "a", 2), ("b", "d", 5), ("c", "a", 1)]
    out_weights = Counter(
        {node: sum(weight for src, _, weight in edges if src == node) for node in nodes}
    )
    expected = dict.fromkeys(nodes, 0.2)
    for _ in range(iterations):
        dangling_share = (
            sum(expected[node] for node in nodes if not out_weights[node]) / 5
        )
        expected = {
            node: 0.03
            + 0.85
            * (
                dangling_share
                + sum(
                    expected[s] * w / out_weights[s] for s, d, w in edges if d == node
                )
            )
            for node in nodes
        }
    edges_df = spark.createDataFrame(edges, "src string, dst string, weight bigint")
    scores = pagerank(
        spark.createDataFrame([(node,) for node in nodes], "node string"),
        edges_df,
        iterations,
    )
    assert dict(collect_tuples(scores)) == pytest.approx(expected)


def test_loosely_connected_cliques_form_separate_communities(spark):
    weights = {
        pair: 5 for clique in ("abc", "def", "gh") for pair in combinations(clique, 2)
    }
    weights |= {("c", "d"): 1, ("f", "g"): 2}
    edges = [
        (src, dst, weight)
        for pair, weight in weights.items()
        for src, dst in (pair, pair[::-1])
    ]
    graph = spark.createDataFrame(edges, "src string, dst string, weight bigint")
    communities = dict(collect_tuples(find_communities(graph)))
    assert communities == dict(zip("abcdefgh", "aaadddgg"))
    assert best_modularity_gain(weights, communities) <= 0


def test_nodes_that_would_swap_communities_merge_in_one_iteration(spark, monkeypatch):
    monkeypatch.setattr("pagetide.operators.communities._disjoint_changes", pytest.fail)
    edges = [(node, node ^ 1, 1) for node in range(40)]
    communities = find_communities(
        spark.createDataFrame(edges, "src int, dst int, weight bigint")
    )
    assert dict(collect_tuples(communities)) == {node: node & ~1 for node in range(40)}


@pytest.mark.parametrize("seed", range(3))
def test_communities_of_random_graphs_have_locally_optimal_modularity(spark, seed):
    rng = random.Random(seed)
    nodes = [f"n{i:02}" for i in range(30)]
    weights = {
        pair: rng.choice([1, 1, 2, 30])
        for pair in combinations(nodes, 2)
        if rng.random() < 0.15
    }
    edges = [
        (src, dst, weight)
        for pair, weight in weights.items()
        for src, dst in (pair, pair[::-1])
    ]
    communities = dict(
        collect_tuples(
            find_communities(
                spark.createDataFrame(edges, "src string, dst string, weight bigint")
            )
        )
    )
    assert best_modularity_gain(weights, communities) <= 1e-12


@pytest.mark.parametrize("limit", [0, 100])
def test_lookup_preserves_all_rows_and_distributes_hot_key(
    spark, many_partitions, setting, limit
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = spark.range(0, 4000, numPartitions=8).selectExpr(
        "id", "nullif(if(id % 10 < 8, 1, id % 7), 0) AS key"
    )
    lookup_df = spark.createDataFrame([(1, "a"), (2, "b")], "key long, name string")
    joined = look_up(df, lookup_df, "key", col("id"), limit)
    joined_rows = collect_tuples(
        joined.select("id", "key", "name", spark_partition_id())
    )
    assert sorted(row[0] for row in joined_rows) == list(range(4000))
    assert all(name == {1: "a", 2: "b"}.get(key) for _, key, name, _ in joined_rows)
    assert max(Counter(row[3] for row in joined_rows).values()) < 1600


def test_grid_salted_join_emits_each_pair_once_across_multiple_tasks(
    spark, many_partitions, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    left, right = (
        spark.range(300).selectExpr("if(id < 200, 0, id % 40) AS key", f"id AS {name}")
        for name in "ab"
    )
    joined_rows = collect_tuples(
        grid_salted_join(left, right.filter("key <> 1"), "key", 25).select(
            "*", spark_partition_id()
        )
    )
    assert sorted(row[:3] for row in joined_rows) == sorted(
        collect_tuples(left.join(right.filter("key <> 1"), "key"))
    )
    assert max(Counter(row[3] for row in joined_rows).values()) < 0.3 * len(joined_rows)


def test_join_large_texts_matches_left_join(spark, monkeypatch):
    monkeypatch.setattr(joins, "_REPEATED_BYTES", 1000)
    monkeypatch.setattr(joins, "_ROWS_PER_COPY", 40)
    texts = {
        "hot": "x" * 50,
        "long": "y" * 1000,
        "short": "z",
        "blank": None,
        "unasked": "w" * 2000,
    }
    left_rows = list(
        enumerate(["hot"] * 300 + ["long", "short", "blank", "unknown", None] * 3)
    ) + [(0, "hot")]
    left_df = spark.createDataFrame(left_rows, "id long, key string")
    lookup_df = spark.createDataFrame(
        [*texts.items(), (None, "v" * 2000)], "key string, text string"
    )
    joined = joins.join_large_texts(
        left_df, lookup_df, "key", "text", col("id")
    ).select("id", "key", "text")
    assert Counter(collect_tuples(joined)) == Counter(
        (row_id, key, texts.get(key)) for row_id, key in left_rows
    )
    assert (
        len(
            set(
                collect_tuples(
                    joined.select("key", spark_partition_id()).filter(
                        col("key") == "hot"
                    )
                )
            )
        )
        > 1
    )
