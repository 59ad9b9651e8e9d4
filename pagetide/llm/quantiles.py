"""A mergeable quantile sketch stored as a DataFrame (DDSketch; Masson, Rim and Lee, 2019).

Values are counted in logarithmically spaced buckets, so a quantile's relative error is at most
``RELATIVE_ACCURACY``. Sketches merge by summing counts, so unlike Spark's built-in sketches, the
result does not depend on partitioning, merge order or task retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, inline, lit, ln, struct, when

RELATIVE_ACCURACY = 0.005

# Values at or below this threshold are treated as zero.
MIN_TRACKED_VALUE = 1e-4

_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ACCURACY) / (1 - RELATIVE_ACCURACY)


def build_sketches(
    df: DataFrame, keys: Sequence[str], metrics: Mapping[str, Column]
) -> DataFrame:
    """Sketch non-negative metrics per group, as rows of ``keys``, ``metric``, ``bucket`` and ``count``.

    Nulls are ignored. Counts are partially aggregated before the shuffle, so groups can be of any size.
    """
    entries = [
        struct(lit(name).alias("metric"), _value_to_bucket(value).alias("bucket"))
        for name, value in metrics.items()
    ]
    counts_df = (
        df.select(*keys, inline(array(*entries)))
        .groupBy(*keys, "metric", "bucket")
        .count()
    )
    return counts_df.filter(col("bucket").isNotNull())


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches by ``keys``, to roll up finer groups or combine a union of several runs."""
    return sketches.groupBy(*keys, "metric", "bucket").agg(
        F.sum("count").alias("count")
    )


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Per group and ``metric``, return the ``count`` and the smallest value whose CDF reaches each probability."""
    # Each window partition holds one sketch, which has at most a few thousand buckets.
    sketch_window = Window.partitionBy(*keys, "metric")
    cdf = F.sum("count").over(sketch_window.orderBy("bucket")) / F.sum("count").over(
        sketch_window
    )
    quantile_cols = [
        _bucket_to_value(
            F.min(when(col("reached") >= probability, col("bucket")))
        ).alias(name)
        for name, probability in probabilities.items()
    ]
    cdf_df = merge(sketches, keys).withColumn("reached", cdf)
    return cdf_df.groupBy(*keys, "metric").agg(
        F.sum("count").alias("count"), *quantile_cols
    )


def _value_to_bucket(value: Column) -> Column:
    return (
        when(value <= MIN_TRACKED_VALUE, 0)
        .otherwise(
            ceil(ln(value / MIN_TRACKED_VALUE) / math.log(_BUCKET_GROWTH_FACTOR))
        )
        .cast("int")
    )


def _bucket_to_value(bucket: Column) -> Column:
    return when(bucket == 0, 0.0).otherwise(
        F.pow(_BUCKET_GROWTH_FACTOR, bucket)
        * (2 * MIN_TRACKED_VALUE / (1 + _BUCKET_GROWTH_FACTOR))
    )
