"""Counts the members shared by each pair of groups, without exploding each member into group pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    greatest,
    inline,
    least,
    sort_array,
    struct,
)

# Maximum number of groups per dense matrix, which bounds task memory regardless of the total group count.
_TILE_SIZE = 512


def count_cooccurrences(
    group_sets: DataFrame, tile_size: int = _TILE_SIZE
) -> DataFrame:
    """Count the ``shared`` members of each overlapping group pair ``a`` <= ``b``; ``a`` = ``b`` gives the group size.

    ``group_sets`` has distinct string arrays in ``groups`` and the number of ``members`` with each. Every
    Arrow batch multiplies its member-by-group incidence matrix by its transpose, so a member of all n
    groups costs one matrix row instead of n * n shuffled pairs. Spark then sums the partial products.
    """

    def compute_partial_counts(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        for batch in batches:
            encoded = pc.list_flatten(batch["groups"]).dictionary_encode()
            group_names, col_indices = encoded.dictionary, encoded.indices.to_numpy()
            row_indices = pc.list_parent_indices(batch["groups"]).to_numpy()
            member_counts = batch["members"].to_numpy()

            def build_incidence_tile(start):
                in_tile = (col_indices >= start) & (col_indices < start + tile_size)
                matrix = np.zeros(
                    (len(batch), min(tile_size, len(group_names) - start))
                )
                matrix[row_indices[in_tile], col_indices[in_tile] - start] = 1
                return matrix

            for left in range(0, len(group_names), tile_size):
                weighted = build_incidence_tile(left).T * member_counts
                for right in range(left, len(group_names), tile_size):
                    product = weighted @ build_incidence_tile(right)
                    x, y = np.nonzero(np.triu(product) if left == right else product)
                    shared_counts = pa.array(product[x, y].astype("int64"))
                    yield pa.record_batch(
                        [
                            group_names.take(x + left),
                            group_names.take(y + right),
                            shared_counts,
                        ],
                        ["x", "y", "shared"],
                    )

    partial_counts = group_sets.select("groups", "members").mapInArrow(
        compute_partial_counts, "x string, y string, shared bigint"
    )
    pair_key = least("x", "y").alias("a"), greatest("x", "y").alias("b")
    return partial_counts.groupBy(*pair_key).agg(F.sum("shared").alias("shared"))


def collect_groups_by_member(
    df: DataFrame, member_col: str, group_col: str
) -> DataFrame:
    """Collect each member's sorted, distinct ``groups``. Use for a dimension such as sites, not for unbounded ids."""
    return df.groupBy(member_col).agg(
        sort_array(collect_set(group_col)).alias("groups")
    )


def count_group_sets(member_groups: DataFrame) -> DataFrame:
    """Count the ``members`` of each distinct ``groups`` array. Most members share their array with many others."""
    return member_groups.groupBy("groups").agg(count("*").alias("members"))


def to_symmetric_edges(cooccurrences: DataFrame) -> DataFrame:
    """Convert pairs of distinct groups to edges (``src``, ``dst``, ``weight``), one in each direction."""
    edges = array(
        *(
            struct(col(src).alias("src"), col(dst).alias("dst"))
            for src, dst in ("ab", "ba")
        )
    )
    return cooccurrences.filter(col("a") != col("b")).select(
        inline(edges), col("shared").alias("weight")
    )
