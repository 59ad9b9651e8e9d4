"""Jobs that analyse page ids and titles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count_distinct,
    desc,
    explode,
    lower,
    size,
    sort_array,
    struct,
    unix_date,
    xxhash64,
    zeroifnull,
)

from pagetide.functions.titles import split_title_words
from pagetide.operators.joins import broadcast_if_small
from pagetide.operators.ranking import top_k_per_group
from pagetide.session import truncate_lineage
from pagetide.sources.inputs import read_events, read_table
from pagetide.transforms.events import event_date
from pagetide.transforms.views import union_page_keys

TRENDING_WORDS_LIMIT = 20
TRENDING_MIN_USERS = 2


def shared_page_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find page ids used in multiple domains, which make a lookup by id alone ambiguous."""
    return find_ambiguous_page_ids(
        union_page_keys(
            read_table(spark, data_dir, "stored_pages"), read_events(spark, data_dir)
        )
    )


def find_ambiguous_page_ids(pages: DataFrame) -> DataFrame:
    """Return each page id that appears in two or more domains, with its sorted, deduplicated ``domains``."""
    domains_by_id = pages.groupBy("page_id").agg(
        sort_array(collect_set("domain")).alias("domains")
    )
    domain_counts = domains_by_id.select(
        "page_id", size("domains").cast("bigint").alias("domain_count"), "domains"
    )
    return domain_counts.filter(col("domain_count") > 1)


def recreated_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles created more than once in a domain, which suggests deletion and re-creation."""
    return find_recreations(read_events(spark, data_dir))


def find_recreations(events: DataFrame) -> DataFrame:
    """Return titles with multiple page ids. A min/max aggregation limits the distinct counts to candidate titles."""
    title_keys = ["domain", "page_title"]
    title_flags = events.groupBy(*title_keys).agg(
        (F.min("page_id") != F.max("page_id")).alias("recreated")
    )
    recreated_hashes = truncate_lineage(
        title_flags.filter("recreated").select(xxhash64(*title_keys).alias("hash"))
    )
    candidates = events.join(
        broadcast_if_small(recreated_hashes),
        xxhash64(*title_keys) == col("hash"),
        "left_semi",
    )
    title_stats = candidates.groupBy(*title_keys).agg(
        count_distinct("page_id").alias("creations"),
        count_distinct("user_id").alias("user_count"),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        F.max(struct("event_time", "page_id"))["page_id"].alias("last_page_id"),
    )
    # Hashing keeps the join key small for any title, but collisions can add false positives, so filter again.
    return title_stats.filter(col("creations") > 1)


def trending_title_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each day's top 20 title words by day-over-day growth in distinct creators."""
    return rank_trending_words(read_events(spark, data_dir))


def rank_trending_words(
    events: DataFrame,
    k: int = TRENDING_WORDS_LIMIT,
    min_users: int = TRENDING_MIN_USERS,
) -> DataFrame:
    """Rank lowercased words by growth in distinct creators rather than pages, so one bot cannot create a trend."""
    words = events.select(
        event_date(),
        "user_id",
        explode(split_title_words(col("page_title"))).alias("word"),
    )
    daily_counts = words.groupBy("event_date", lower("word").alias("word")).agg(
        count_distinct("user_id").alias("user_count")
    )
    previous_day_window = (
        Window.partitionBy("word").orderBy(unix_date("event_date")).rangeBetween(-1, -1)
    )
    word_growth = (
        daily_counts.withColumn(
            "previous_count", zeroifnull(F.max("user_count").over(previous_day_window))
        )
        .filter(col("user_count") >= min_users)
        .withColumn("growth", col("user_count") / (col("previous_count") + 1))
    )
    ranked = top_k_per_group(
        word_growth, ["event_date"], [desc("growth"), desc("user_count"), "word"], k
    )
    return ranked.select(
        "event_date", "position", "word", "user_count", "previous_count", "growth"
    )
