"""Community detection on a weighted graph by greedy modularity optimisation (based on Blondel et al., 2008).

The result is a local optimum: neither moving one node nor merging two communities increases modularity.
Only moves to neighbouring communities need to be evaluated, because a node's gains over those sum to
at least 0, which is the gain of forming a singleton community.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, struct

from pagetide.operators.keyed import latest_by_key
from pagetide.session import run_concurrently, materialize_iteration

# Modularity gains below this are ignored.
_MIN_GAIN = 1e-9


@dataclass(frozen=True)
class _CommunityAssignment:
    """Each node's community, and the candidate changes (``offers``) that would each increase modularity."""

    nodes: DataFrame
    offers: DataFrame
    modularity: float


def find_communities(edges: DataFrame) -> DataFrame:
    """Return the ``community`` of each ``node`` that has an edge, labelled with the community's smallest node.

    ``edges`` has ``src``, ``dst`` and an integer ``weight``, and must be symmetric with no self-loops.
    Each iteration applies node moves and community merges in bulk, and falls back to non-conflicting
    changes if that does not improve modularity. The result is deterministic.
    """
    edges = materialize_iteration(edges)
    total_weight = float(edges.agg(F.sum("weight")).first()[0] or 1)
    strengths = edges.groupBy(col("src").alias("node")).agg(
        F.sum("weight").alias("strength")
    )
    current = _evaluate_assignment(
        edges, strengths.withColumn("community", col("node")), total_weight
    )
    while not current.offers.isEmpty():
        change_sets = (
            strategy(current.offers)
            for strategy in (_select_bulk_changes, _disjoint_changes)
        )
        assignments = (
            _evaluate_assignment(
                edges, _apply_changes(*changes, current.nodes), total_weight
            )
            for changes in change_sets
        )
        improved = next(
            (
                assignment
                for assignment in assignments
                if assignment.modularity > current.modularity + _MIN_GAIN
            ),
            None,
        )
        if improved is None:
            break
        current = improved
    labels = current.nodes.groupBy("community").agg(F.min("node").alias("name"))
    return current.nodes.join(labels, "community").select(
        "node", col("name").alias("community")
    )


def _evaluate_assignment(
    edges: DataFrame, nodes: DataFrame, total_weight: float
) -> _CommunityAssignment:
    nodes = materialize_iteration(nodes)
    community_strengths = nodes.groupBy("community").agg(
        F.sum("strength").alias("size")
    )
    community_links = materialize_iteration(
        edges.join(
            nodes.select(col("node").alias("dst"), col("community").alias("target")),
            "dst",
        )
        .groupBy(col("src").alias("mover"), "target")
        .agg(F.sum("weight").alias("weight"))
        .join(nodes.toDF("mover", "strength", "home"), "mover")
        .join(community_strengths.toDF("home", "home_size"), "home")
        .join(community_strengths.toDF("target", "target_size"), "target")
    )
    is_internal = (col("home") == col("target")).cast("int")
    modularity_df = community_links.agg(
        F.sum(
            col("weight")
            / total_weight
            * (is_internal - col("home_size") / total_weight)
        )
    )
    offers, (modularity,) = run_concurrently(
        edges.sparkSession,
        lambda: materialize_iteration(
            _compute_candidate_changes(community_links, total_weight)
        ),
        modularity_df.first,
    )
    return _CommunityAssignment(nodes, offers, modularity or 0.0)


def _compute_candidate_changes(
    community_links: DataFrame, total_weight: float
) -> DataFrame:
    """Compute the modularity ``gain`` of moving a node (``mover``) to a neighbouring ``target`` community.

    A null ``mover`` represents merging the entire ``home`` community into ``target``.
    """

    def compute_gain(weight_col: str, community_strength: Column) -> Column:
        return 2 * (
            col(weight_col) / total_weight
            - (col("strength") / total_weight) * (community_strength / total_weight)
        )

    is_internal = col("home") == col("target")
    internal_weights = community_links.filter(is_internal).select(
        "mover", col("weight").alias("home_weight")
    )
    external_links = community_links.filter(~is_internal)
    target_gain = compute_gain("weight", col("target_size"))
    home_gain = compute_gain("home_weight", col("home_size") - col("strength"))
    moves = (
        external_links.join(internal_weights, "mover", "left")
        .fillna({"home_weight": 0})
        .withColumn("gain", target_gain - home_gain)
    )
    merges = (
        external_links.filter(col("home") < col("target"))
        .groupBy("home", "target", col("home_size").alias("strength"), "target_size")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("gain", target_gain)
    )
    offers = moves.unionByName(merges, allowMissingColumns=True).select(
        "gain", "home", "target", "mover"
    )
    return offers.filter(col("gain") > _MIN_GAIN)


def _select_bulk_changes(offers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Select each node's best move, plus disjoint merges that join nodes which would otherwise just swap places."""
    moves, merges = _split_moves_and_merges(offers)
    return latest_by_key(
        moves, ["mover"], struct("gain", "target")
    ), _select_mutual_best(merges)


def _disjoint_changes(offers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Select moves and merges that share no community. Their gains are additive, so modularity must increase."""
    return _split_moves_and_merges(_select_mutual_best(offers))


def _split_moves_and_merges(offers: DataFrame) -> tuple[DataFrame, DataFrame]:
    return offers.filter(col("mover").isNotNull()), offers.filter(col("mover").isNull())


def _select_mutual_best(offers: DataFrame) -> DataFrame:
    endpoint = explode(array("home", "target")).alias("side")
    best_per_community = latest_by_key(
        offers.select(endpoint, struct(*offers.columns).alias("offer")),
        ["side"],
        "offer",
    )
    return (
        best_per_community.groupBy("offer")
        .count()
        .filter(col("count") == 2)
        .select("offer.*")
    )


def _apply_changes(moves: DataFrame, merges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Apply node moves first, then apply merges to the resulting communities."""
    moved = nodes.join(
        moves.select(col("mover").alias("node"), "target"), "node", "left"
    )
    moved = moved.select(
        "node", "strength", coalesce("target", "community").alias("home")
    )
    merged = moved.join(merges.select("home", "target"), "home", "left")
    return merged.select(
        "node", "strength", coalesce("target", "home").alias("community")
    )
