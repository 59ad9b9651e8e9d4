"""Weighted PageRank with a fixed number of iterations.

Uniformly distributed score (teleportation and dangling nodes) is held by a virtual teleport node,
whose transition probabilities are the average over all nodes. Each iteration is then one join and
one sum, with no global total to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when, zeroifnull

from pagetide.session import materialize_iteration

DAMPING = 0.85
ITERATIONS = 20

_ITERATIONS_PER_CHECKPOINT = 4


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    iterations: int = ITERATIONS,
    damping: float = DAMPING,
) -> DataFrame:
    """Compute the ``score`` of each ``node``, starting from a uniform distribution. Scores sum to 1.

    ``nodes`` must be distinct and non-null. ``edges`` has one row per ``src`` and ``dst`` with a positive
    ``weight``. Both must be cheap to re-read. A dangling node distributes its score evenly over all nodes.
    """
    num_nodes = max(nodes.count(), 1)
    transitions = materialize_iteration(
        _build_transitions(nodes, edges, num_nodes, damping)
    )
    # The teleport node (null) starts with all the score, so its transition probabilities are the first iteration's result.
    scores = transitions.filter(col("src").isNull()).select(
        col("dst").alias("node"), col("chance").alias("score")
    )
    for iteration in range(2, iterations + 1):
        contributions = transitions.join(scores, col("src").eqNullSafe(col("node")))
        scores = contributions.groupBy(col("dst").alias("node")).agg(
            F.sum(col("score") * col("chance")).alias("score")
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 or iteration == iterations:
            scores = materialize_iteration(scores)
    teleport_score = (
        scores.filter(col("node").isNull()).agg(F.sum("score")).first()[0] or 0.0
    )
    return nodes.join(scores, "node", "left").select(
        "node", (zeroifnull("score") + teleport_score / num_nodes).alias("score")
    )


def _build_transitions(
    nodes: DataFrame, edges: DataFrame, num_nodes: int, damping: float
) -> DataFrame:
    """Build the transition probabilities (``chance``) from ``src`` to ``dst``, where null denotes the teleport node."""
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("total"))
    edge_transitions = edges.join(out_weights, "src").select(
        "src", "dst", (damping * col("weight") / col("total")).alias("chance")
    )
    teleport_probability = (
        when(col("total").isNull(), 1.0).otherwise(1 - damping).alias("chance")
    )
    to_teleport = (
        nodes.toDF("src")
        .join(out_weights, "src", "left")
        .select("src", teleport_probability)
    )
    node_transitions = edge_transitions.unionByName(
        to_teleport, allowMissingColumns=True
    )
    from_teleport = node_transitions.groupBy("dst").agg(
        (F.sum("chance") / num_nodes).alias("chance")
    )
    return node_transitions.unionByName(from_teleport, allowMissingColumns=True)
