"""Segment creators by page count, active hours and domain count using k-means."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    count,
    count_distinct,
    lit,
    log,
)

from pagetide.functions.times import floor_to_hour
from pagetide.session import truncate_lineage, run_concurrently
from pagetide.sources.inputs import read_events
from pagetide.transforms.events import is_registered

NUM_SEGMENTS = 5
FEATURE_COLUMNS = ("page_count", "active_hours", "domain_count")

# k-means converges to a local optimum, so run it with this many seeds and keep the best result.
_NUM_RESTARTS = 4
_POINTS_PER_PARTITION = 500_000


def cluster_user_behaviour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster creators into five segments by page count, active hours and domain count."""
    return segment_users(read_events(spark, data_dir))


def segment_users(events: DataFrame, k: int = NUM_SEGMENTS) -> DataFrame:
    """Return each registered user's features and log-space k-means ``segment``, numbered from the least active."""
    hourly_counts = (
        events.filter(is_registered())
        .groupBy("user_id", floor_to_hour("event_time").alias("hour"), "domain")
        .count()
    )
    user_features = hourly_counts.groupBy("user_id").agg(
        F.sum("count").alias("page_count"),
        count_distinct("hour").alias("active_hours"),
        count_distinct("domain").alias("domain_count"),
    )
    user_features = truncate_lineage(user_features)
    distances = [
        _squared_distance(centroid) for centroid in _fit_centroids(user_features, k)
    ] or [lit(0.0)]
    nearest_index = array_position(array(*distances), array_min(array(*distances))) - 1
    return user_features.withColumn("segment", nearest_index.cast("int"))


def _fit_centroids(user_features: DataFrame, k: int) -> list[list[float]]:
    """Fit centroids on the distinct feature points, weighted by user count, as there are far fewer points than users."""
    points = truncate_lineage(
        user_features.groupBy(*FEATURE_COLUMNS).agg(
            count("*").cast("double").alias("users")
        )
    )
    num_points = points.count()
    if num_points <= k:
        return sorted(list(row) for row in points.select(*_log_features()).collect())
    # Initial centroids are sampled per partition, so partitioning and row order must be deterministic.
    partitioned = points.repartition(
        num_points // _POINTS_PER_PARTITION + 1, *FEATURE_COLUMNS
    ).sortWithinPartitions(*FEATURE_COLUMNS)
    training_df = truncate_lineage(
        partitioned.select(
            array_to_vector(array(*_log_features())).alias("features"), "users"
        )
    )

    def fit(seed: int):
        model = KMeans(k=k, weightCol="users", seed=seed, maxIter=100, tol=1e-9).fit(
            training_df
        )
        num_nonempty = sum(size > 0 for size in model.summary.clusterSizes)
        return (
            -num_nonempty,
            round(model.summary.trainingCost, 6),
            sorted(centroid.tolist() for centroid in model.clusterCenters()),
        )

    return min(
        run_concurrently(
            user_features.sparkSession,
            *(partial(fit, seed) for seed in range(_NUM_RESTARTS)),
        )
    )[2]


def _log_features() -> list[Column]:
    return [log(name) for name in FEATURE_COLUMNS]


def _squared_distance(centroid: list[float]) -> Column:
    return sum(
        (feature - coordinate) ** 2
        for feature, coordinate in zip(_log_features(), centroid)
    )
