"""Top-k operators. Each task keeps only its local top rows, so no task sorts an entire group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def top_k(df: DataFrame, order: Sequence[Column | str], k: int) -> DataFrame:
    """Return the first ``k`` rows by ``order``, with a 1-based ``position`` column."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn("position", row_number().over(Window.orderBy(*order)))
    )


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based ``position`` column.

    Spark applies the limit before the shuffle as long as ``k`` is at most
    ``spark.sql.optimizer.windowGroupLimitThreshold``, which is 1000 by default.
    """
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(col("position") <= k)
