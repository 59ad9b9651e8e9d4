"""Partition a corpus into byte-balanced shards using a k-d tree over its metadata.

Each node is split at the byte-weighted median of its widest dimension, so a shard covers a compact
range of languages, sources and sizes, and readers that filter on them can skip the other shards.
Medians are exact and computed by iterative histogram refinement: only per-bin aggregates are shuffled,
and one row per node is collected. Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    call_function,
    coalesce,
    col,
    count,
    floor,
    least,
    lit,
    log1p,
    nanvl,
    octet_length,
    pmod,
    shiftleft,
    shiftright,
    signum,
    split,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from pagetide.llm.batches import named, exclude_column_names
from pagetide.operators.joins import look_up
from pagetide.operators.ordered import with_row_number
from pagetide.session import configure, materialize_iteration

RESULT_COLUMNS = ("size", "shard", "slot")

# Sort key layout, from high to low bits: coordinate, text hash, doc_id hash (breaks ties between duplicate texts).
_COORDINATE_BITS = 16
_TEXT_BITS = 22
_MEMBER_BITS = 24
_TIE_BITS = _TEXT_BITS + _MEMBER_BITS

_HISTOGRAM_CELLS = 4096


@dataclass
class _KdTreeNode:
    """A node covering ``shards`` shards from ``first_shard``. Keys above ``cut`` go to child ``lower + 1``."""

    first_shard: int
    shards: int
    dimension: int = 0
    cut: int = 0
    lower: int = 0


def assign_shards(
    docs: DataFrame,
    shards: int | None = None,
    target_bytes: int | None = None,
    dimensions: Sequence[str] = ("lang", "source", "size"),
    keep: Sequence[str] = ("doc_id",),
    tolerance: float = 0.05,
) -> DataFrame:
    """Return each document's ``size`` (UTF-8 bytes plus one) and zero-based ``shard`` and ``slot`` within it.

    Pass either the number of ``shards`` or the ``target_bytes`` per shard. Numeric ``dimensions`` are
    log-scaled and the others are rank-encoded, nulls first. Ties are broken by text hash, so shards stay
    balanced however skewed the sources are. Duplicate texts stay together unless that would move a split
    point by more than ``tolerance`` times the shard size. With too few documents, some shards stay empty.
    """
    if (shards is None) == (target_bytes is None) or (shards or target_bytes or 0) < 1:
        raise ValueError(
            "Give either a positive number of shards or positive target bytes."
        )
    configure(docs.sparkSession)
    keep_cols = exclude_column_names(keep, RESULT_COLUMNS)
    features = materialize_iteration(
        _extract_shard_features(docs, dimensions, keep_cols)
    )
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    for axis in axes:
        if not isinstance(features.schema[axis].dataType, NumericType):
            features = _rank_encode_axis(features, axis)
    total_bytes, *axis_bounds = features.agg(
        F.sum("size"), *(struct(F.min(axis), F.max(axis)) for axis in axes)
    ).first()
    shards = shards or max(math.ceil((total_bytes or 0) / target_bytes), 1)
    points = materialize_iteration(
        _with_sort_keys(features, dict(zip(axes, axis_bounds)))
    )
    tree = _build_kd_tree(
        points.select("size", "keys"),
        len(axes),
        shards,
        tolerance * (total_bytes or 0) / shards,
    )
    shard = _array_literal(node.first_shard for node in tree)[
        _find_leaf_index(tree)
    ].cast("int")
    sharded = points.select("doc", "size", "member", "text_hash", shard.alias("shard"))
    numbered = with_row_number(sharded, ["shard"], ["member", "text_hash"])
    return numbered.select(
        "doc.*", "size", "shard", (col("position") - 1).alias("slot")
    )


def write_shards(docs: DataFrame, path: str, **options) -> None:
    """Write the documents with all columns as Parquet, partitioned by shard. ``options`` are passed to ``assign_shards``."""
    assign_shards(docs, keep=docs.columns, **options).write.partitionBy(
        "shard"
    ).parquet(path)


def _extract_shard_features(
    docs: DataFrame, dimensions: Sequence[str], keep_cols: Sequence[str]
) -> DataFrame:
    size = zeroifnull(octet_length("text")).cast("long") + 1

    def encode_dimension(name: str) -> Column:
        if name != "size" and not isinstance(docs.schema[name].dataType, NumericType):
            return struct(named(name).alias("value"))
        value = (
            size
            if name == "size"
            else nanvl(zeroifnull(named(name).cast("double")), lit(0.0))
        )
        return signum(value) * log1p(least(F.abs(value), lit(1e300)))

    return docs.select(
        struct(*map(named, keep_cols)).alias("doc"),
        size.alias("size"),
        xxhash64(coalesce("text", lit(""))).alias("text_hash"),
        xxhash64("doc_id").alias("member"),
        *(
            encode_dimension(name).alias(f"axis_{i}")
            for i, name in enumerate(dimensions)
        ),
    )


def _rank_encode_axis(features: DataFrame, axis: str) -> DataFrame:
    """Replace each value of an axis with its dense rank."""
    ranks = materialize_iteration(
        with_row_number(
            materialize_iteration(features.select(axis).distinct()), [], [axis]
        )
    )
    return (
        look_up(features, ranks, axis, col("member"))
        .withColumn(axis, col("position"))
        .drop("position")
    )


def _with_sort_keys(features: DataFrame, axis_bounds: dict[str, tuple]) -> DataFrame:
    """Add ``keys``, one sort key per dimension. Duplicate texts all use their group's minimum coordinates."""
    min_coords = struct(*(F.min(axis).alias(axis) for axis in axis_bounds)).alias(
        "least"
    )
    duplicate_groups = materialize_iteration(
        features.groupBy("text_hash")
        .agg(min_coords, count("*").alias("copies"))
        .filter("copies > 1")
    )
    member_hash = pmod("member", lit(1 << _MEMBER_BITS))
    tiebreaker = (
        shiftleft(pmod("text_hash", lit(1 << _TEXT_BITS)), _MEMBER_BITS) + member_hash
    )

    def build_sort_key(axis: str, low: float | None, high: float | None) -> Column:
        scale = ((1 << _COORDINATE_BITS) - 1) / (high - low) if high != low else 0.0
        return (
            shiftleft(
                floor((coalesce(f"least.{axis}", axis) - (low or 0.0)) * scale),
                _TIE_BITS,
            )
            + tiebreaker
        )

    keys = array(
        *(build_sort_key(axis, *bounds) for axis, bounds in axis_bounds.items())
    )
    joined = look_up(features, duplicate_groups, "text_hash", col("member"))
    return joined.select("doc", "size", "member", "text_hash", keys.alias("keys"))


def _build_kd_tree(
    points: DataFrame, dimensions: int, shards: int, tolerance_bytes: float
) -> list[_KdTreeNode]:
    """Build the tree breadth-first, splitting all nodes of a level at once until each leaf is one shard."""
    tree, frontier = [_KdTreeNode(0, shards)], {0}
    while frontier := {node_id for node_id in frontier if tree[node_id].shards > 1}:
        node_points = points.withColumn("node", _find_leaf_index(tree))
        bound_aggs = [
            struct(F.min(col("keys")[dim]), F.max(col("keys")[dim]))
            for dim in range(dimensions)
        ]
        searches = {}
        for node_id, node_bytes, *bounds in (
            node_points.groupBy("node").agg(F.sum("size"), *bound_aggs).collect()
        ):
            if node_id in frontier:
                node, widths = tree[node_id], [
                    (high >> _TIE_BITS) - (low >> _TIE_BITS) for low, high in bounds
                ]
                node.dimension = widths.index(max(widths))
                searches[node_id] = (
                    *bounds[node.dimension],
                    node_bytes * (node.shards // 2) // node.shards,
                )
        split_key = col("keys")[
            _array_literal(node.dimension for node in tree)[col("node")]
        ]
        node_points, frontier = node_points.withColumn("key", split_key), set()
        cuts = _snap_cuts_to_group_boundaries(
            node_points,
            len(tree),
            _find_weighted_medians(node_points, len(tree), searches),
            tolerance_bytes,
        )
        for node_id, cut in sorted(cuts.items()):
            node, left_shards = tree[node_id], tree[node_id].shards // 2
            node.cut, node.lower = cut, len(tree)
            frontier |= {len(tree), len(tree) + 1}
            tree += [
                _KdTreeNode(node.first_shard, left_shards),
                _KdTreeNode(node.first_shard + left_shards, node.shards - left_shards),
            ]
    return tree


def _find_weighted_medians(
    node_points: DataFrame, num_nodes: int, searches: dict[int, tuple]
) -> dict[int, int]:
    """For each node's (min key, max key, target bytes), find the cut whose lower side is closest to the target."""
    node, key, cuts = col("node"), col("key"), {}
    while searches:
        low, high, target = (
            _array_literal(
                searches.get(node_id, (0, 0, -1))[field] for node_id in range(num_nodes)
            )[node]
            for field in range(3)
        )
        bin_width = call_function("div", high - low, lit(_HISTOGRAM_CELLS)) + 1
        in_range_bin = call_function("div", key - low, bin_width)
        bin_index = (
            when(key < low, -1)
            .when(key > high, _HISTOGRAM_CELLS)
            .otherwise(in_range_bin)
        )
        histogram = node_points.groupBy("node", bin_index.alias("cell")).agg(
            F.min(key).alias("low"),
            F.max(key).alias("high"),
            F.sum("size").alias("weight"),
        )
        preceding_bytes = F.sum("weight").over(
            Window.partitionBy("node").orderBy("cell")
        ) - col("weight")
        remaining_bytes = col("missing")
        median_bins = histogram.withColumn("missing", target - preceding_bytes).filter(
            (remaining_bytes >= 0) & (remaining_bytes < col("weight"))
        )
        for row in median_bins.collect():
            *_, target_bytes = searches.pop(row.node)
            if row.low < row.high:
                searches[row.node] = (row.low, row.high, target_bytes)
            else:
                cuts[row.node] = (
                    row.low if 2 * row.missing >= row.weight else row.low - 1
                )
    return cuts


def _snap_cuts_to_group_boundaries(
    node_points: DataFrame, num_nodes: int, cuts: dict[int, int], tolerance_bytes: float
) -> dict[int, int]:
    """Move each cut that splits a group of duplicate texts to its nearest boundary, if within ``tolerance_bytes``."""
    key = col("key")
    cut = _array_literal(cuts.get(node_id, -1) for node_id in range(num_nodes))[
        col("node")
    ]
    split_groups = node_points.filter(
        shiftright(key, _MEMBER_BITS) == shiftright(cut, _MEMBER_BITS)
    )
    bytes_per_side = (
        F.sum(when(side, col("size")).otherwise(0)) for side in (key <= cut, key > cut)
    )
    return cuts | {
        node_id: min_key - 1 if bytes_below < bytes_above else max_key
        for node_id, min_key, max_key, bytes_below, bytes_above in split_groups.groupBy(
            "node"
        )
        .agg(F.min(key), F.max(key), *bytes_per_side)
        .collect()
        if min(bytes_below, bytes_above) <= tolerance_bytes
    }


def _find_leaf_index(tree: list[_KdTreeNode]) -> Column:
    """Return an expression that traverses the tree by a row's ``keys`` and evaluates to its leaf index."""
    dimension, cut, left_child = (
        _array_literal(getattr(node, name) for node in tree)
        for name in ("dimension", "cut", "lower")
    )

    def descend(node_id: Column, _: Column) -> Column:
        return when(left_child[node_id] == 0, node_id).otherwise(
            left_child[node_id]
            + (col("keys")[dimension[node_id]] > cut[node_id]).cast("long")
        )

    return aggregate(
        array_repeat(lit(0), tree[0].shards.bit_length()), lit(0).cast("long"), descend
    )


def _array_literal(values: Iterable[int]) -> Column:
    """Build an array literal. The values are sent to the JVM as one string to avoid a Py4J call per element."""
    return split(lit(",".join(map(str, values))), ",").cast("array<long>")
