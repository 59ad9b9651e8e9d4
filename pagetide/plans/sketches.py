"""Jobs that compute approximate results by shuffling bounded-size sketches instead of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    count_distinct,
    inline,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    unix_date,
)

from pagetide.operators.bloom import build_bloom_filter, probe_bloom_filter
from pagetide.session import resolve_storage_dir
from pagetide.sources.inputs import read_events, read_requests, read_table
from pagetide.sources.tables import SnapshotTable
from pagetide.transforms.events import arrival_delay_ms, event_date
from pagetide.transforms.views import union_page_keys

# A theta sketch keeps the 2**n smallest hashes. It is exact up to that many distinct values and has
# a standard error of 2**(-n/2) beyond that. Unlike a HyperLogLog estimate, it does not depend on row order.
USER_SKETCH_SIZE = 14
PAGE_SKETCH_SIZE = 16

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000

# A heavy user accounts for at least 1% of a day's events. This many counters keeps the error below 0.1%,
# so a 0.9% threshold includes every heavy user and excludes all users below 0.8%.
HEAVY_USER_COUNTERS = 4096
HEAVY_USER_THRESHOLD = 0.009


def approx_active_users(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Estimate daily and trailing seven-day distinct creators per domain from stored daily sketches."""
    table = SnapshotTable(
        spark,
        f"{resolve_storage_dir(spark, storage)}/user_sketches",
        sort_by=["event_date", "domain"],
    )
    return estimate_active_users(
        table.write(sketch_daily_users(read_events(spark, data_dir)))
    )


def sketch_daily_users(events: DataFrame) -> DataFrame:
    """Build a mergeable theta sketch of user ids per domain and date, with the exact ``event_count``."""
    return events.groupBy("domain", event_date()).agg(
        count("*").alias("event_count"),
        theta_sketch_agg("user_id", USER_SKETCH_SIZE).alias("users"),
    )


def estimate_active_users(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct users for each date and its trailing window of ``days`` days, using only the sketches."""
    trailing_window = (
        Window.partitionBy("domain")
        .orderBy(unix_date("event_date"))
        .rangeBetween(1 - days, 0)
    )
    return sketches.select(
        "domain",
        "event_date",
        "event_count",
        theta_sketch_estimate("users").alias("daily_users"),
        theta_sketch_estimate(
            theta_union_agg("users", USER_SKETCH_SIZE).over(trailing_window)
        ).alias("weekly_users"),
    )


def approx_article_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct pages per domain without building the page catalogue."""
    pages = union_page_keys(
        read_table(spark, data_dir, "stored_pages"), read_events(spark, data_dir)
    )
    estimate = theta_sketch_estimate(theta_sketch_agg("page_id", PAGE_SKETCH_SIZE))
    return pages.groupBy("domain").agg(estimate.alias("article_estimate"))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users who created at least 1% of a day's pages, without computing exact per-user counts."""
    return find_heavy_users(read_events(spark, data_dir))


def find_heavy_users(
    events: DataFrame, counters: int = HEAVY_USER_COUNTERS
) -> DataFrame:
    """Return each day's heavy hitters, using one frequent-items sketch per day."""
    # Upper bound on the number of users that can exceed the threshold.
    max_users = int(1 / HEAVY_USER_THRESHOLD) + 1
    top_users = call_function(
        "approx_top_k", col("user_id"), lit(max_users), lit(counters)
    )
    daily_top_users = events.groupBy(event_date()).agg(
        top_users.alias("users"), count("*").alias("day_events")
    )
    candidates = daily_top_users.select(
        "event_date", inline("users").alias("user_id", "page_estimate"), "day_events"
    )
    return candidates.filter(
        col("page_estimate") >= col("day_events") * HEAVY_USER_THRESHOLD
    )


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 arrival delay per domain in bounded memory."""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        arrival_delay_ms(),
        [percentile / 100 for percentile in percentiles],
        QUANTILE_ACCURACY,
    )
    events = read_events(spark, data_dir)
    domain_stats = events.groupBy("domain").agg(
        count("*").alias("event_count"), quantiles.alias("q")
    )
    percentile_columns = (
        col("q")[index].alias(f"p{percentile}_ms")
        for index, percentile in enumerate(percentiles)
    )
    return domain_stats.select("domain", "event_count", *percentile_columns)


def approx_page_filter(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Check page lookups against a stored Bloom filter, so that most unknown ids need no catalogue read."""
    pages = union_page_keys(
        read_table(spark, data_dir, "stored_pages"), read_events(spark, data_dir)
    )
    table = SnapshotTable(
        spark, f"{resolve_storage_dir(spark, storage)}/page_filter", sort_by=["block"]
    )
    filter_blocks = table.write(build_bloom_filter(pages, "page_id"))
    lookups = read_requests(spark, data_dir, "page_by_id").filter(
        col("page_id").isNotNull()
    )
    request_counts = lookups.groupBy("page_id").agg(
        count_distinct("request_id").alias("request_count")
    )
    return probe_bloom_filter(request_counts, "page_id", filter_blocks, "maybe_known")
