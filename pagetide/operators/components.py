"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from pagetide.session import materialize_iteration


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign each ``node`` of the undirected edges (``src``, ``dst``) a ``label``: an arbitrary node in its component.

    Each iteration contracts every node into its minimum-hash neighbour and relabels the edges. The
    hash is reseeded each time, so even a long chain shrinks by a constant factor and the number of
    iterations is logarithmic. Neighbours are aggregated to a minimum, never collected into a list.
    """
    mappings: list[DataFrame] = []
    edges = materialize_iteration(_simplify_edges(edges))
    while not edges.isEmpty():
        mapping = materialize_iteration(
            _select_representatives(edges, seed=len(mappings))
        )
        mappings.append(mapping)
        for endpoint in ("src", "dst"):
            edges = (
                edges.join(mapping.withColumnRenamed("node", endpoint), endpoint)
                .drop(endpoint)
                .withColumnRenamed("label", endpoint)
            )
        edges = materialize_iteration(_simplify_edges(edges))
    if not mappings:
        return edges.select(col("src").alias("node"), col("dst").alias("label"))
    labels = mappings.pop()
    for mapping in reversed(mappings):
        final_labels = labels.toDF("label", "final")
        labels = mapping.join(final_labels, "label", "left").select(
            "node", coalesce("final", "label").alias("label")
        )
    return labels


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    endpoints = least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")
    return edges.filter(col("src") != col("dst")).select(*endpoints).distinct()


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest hash among itself and its neighbours."""
    src_has_min_hash = xxhash64("src", lit(seed)) <= xxhash64("dst", lit(seed))
    min_hash_node = (
        when(src_has_min_hash, col("src")).otherwise(col("dst")).alias("winner")
    )
    candidates = edges.select(explode(array("src", "dst")).alias("node"), min_hash_node)
    return candidates.groupBy("node").agg(
        min_by("winner", xxhash64("winner", lit(seed))).alias("label")
    )
