"""User analytics jobs: activity summaries, rankings, name history and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    lit,
    max_by,
    struct,
)

from pagetide.operators.joins import broadcast_if_small
from pagetide.operators.ordered import (
    running_last,
    running_sum,
    with_running_aggregates,
)
from pagetide.operators.ranking import top_k_per_group
from pagetide.session import truncate_lineage
from pagetide.sources.inputs import read_events
from pagetide.transforms import reports
from pagetide.transforms.documents import PART_SIZE
from pagetide.transforms.events import event_date, is_human, is_registered
from pagetide.transforms.rollups import page_and_bot_count_aggs


def user_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each user's all-time activity: latest name, page and domain counts, time range and latest page."""
    return summarise_users(read_events(spark, data_dir))


def summarise_users(events: DataFrame) -> DataFrame:
    """Aggregate events to one row per user.

    The page-level shuffle carries only ids; names and titles are aggregated per user before shuffling.
    """
    user_totals = events.groupBy("user_id").agg(
        *page_and_bot_count_aggs(),
        F.min("event_time").alias("first_time"),
        F.max("event_time").alias("last_time"),
        max_by(struct("user_name", "page_id", "page_title"), "seq").alias("last"),
    )
    domain_page_counts = events.groupBy("user_id", "domain").agg(
        count_distinct("page_id").alias("pages")
    )
    distinct_counts = domain_page_counts.groupBy("user_id").agg(
        F.sum("pages").alias("distinct_pages"), count("*").alias("domain_count")
    )
    return user_totals.join(distinct_counts, "user_id").select(
        "user_id",
        "last.user_name",
        "page_count",
        "bot_count",
        "distinct_pages",
        "domain_count",
        "first_time",
        "last_time",
        col("last.page_id").alias("last_page_id"),
        col("last.page_title").alias("last_page_title"),
    )


def user_daily_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect page titles into one array per user and day, in arrival order.

    Use ``user_daily_title_parts`` if an array could be too large for a single row.
    """
    events = read_events(spark, data_dir).withColumn("event_date", event_date())
    return reports.collect_titles(events, ["user_id", "event_date"])


def user_daily_title_parts(
    spark: SparkSession, data_dir: str, part_size: int = PART_SIZE
) -> DataFrame:
    """Collect page titles per user and day into numbered chunks of at most ``part_size`` titles."""
    events = read_events(spark, data_dir).withColumn("event_date", event_date())
    return reports.collect_title_chunks(events, ["user_id", "event_date"], part_size)


def hourly_top_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the top-20 user report for every report hour in the event log."""
    return reports.top_users_by_hour(read_events(spark, data_dir))


def top_users_per_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the top 20 users in each domain by page count, with their share of the domain's pages."""
    return rank_domain_users(read_events(spark, data_dir))


def rank_domain_users(events: DataFrame, k: int = reports.TOP_USERS_LIMIT) -> DataFrame:
    """Return the top ``k`` users per domain. ``page_share`` is relative to all events in the domain."""
    top_users = top_k_per_group(
        reports.aggregate_user_activity(events, "domain"),
        ["domain"],
        reports.user_ranking_order(),
        k,
    )
    domain_totals = events.groupBy("domain").agg(count("*").alias("domain_pages"))
    page_share = (col("page_count") / col("domain_pages")).alias("page_share")
    return top_users.join(domain_totals, "domain").select(
        "domain", "position", "user_id", "user_name", "page_count", page_share
    )


def user_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each account's name history, which the last-write-wins user table does not retain."""
    return build_name_history(read_events(spark, data_dir))


def build_name_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of user names, ordered by event time.

    Each run of consecutive events with the same name is one version; the current version has a null ``valid_to``.
    Most accounts are never renamed and only need an aggregation, so only renamed accounts are sorted.
    """
    registered_events = events.filter(is_registered()).select(
        "user_id", "event_time", "seq", "user_name"
    )
    name_stats = registered_events.groupBy("user_id", "user_name").agg(
        F.min("event_time").alias("valid_from"), count("*").alias("n")
    )
    accounts = name_stats.groupBy("user_id").agg(
        (count("*") > 1).alias("renamed"),
        F.min("user_name").alias("user_name"),
        F.min("valid_from").alias("valid_from"),
        F.sum("n").alias("event_count"),
    )
    accounts = truncate_lineage(accounts)
    renamed_accounts = accounts.filter("renamed")
    renamed_history = _build_renamed_user_history(
        registered_events.join(
            broadcast_if_small(renamed_accounts.select("user_id")),
            "user_id",
            "left_semi",
        ),
        renamed_accounts,
    )
    unchanged_history = (
        accounts.filter(~col("renamed")).drop("renamed").withColumn("version", lit(1))
    )
    return renamed_history.unionByName(unchanged_history, allowMissingColumns=True)


def _build_renamed_user_history(events: DataFrame, accounts: DataFrame) -> DataFrame:
    partition_keys, increment = ["user_id"], lit(1)
    indexed_events = with_running_aggregates(
        events,
        partition_keys,
        ["event_time", "seq"],
        was=running_last("user_name"),
        index=running_sum(increment),
    )
    run_starts = indexed_events.filter(~col("user_name").eqNullSafe(col("was"))).drop(
        "seq", "was"
    )
    # Each run ends at the start of the next run, or at a sentinel row after the user's last event.
    sentinels = accounts.select("user_id", col("event_count").alias("index"))
    boundaries = run_starts.unionByName(sentinels, allowMissingColumns=True)
    previous_run = running_last(struct("index", "event_time", "user_name"))
    intervals = with_running_aggregates(
        boundaries,
        partition_keys,
        ["index"],
        run=previous_run,
        version=running_sum(increment),
    )
    return intervals.filter(col("version") > 0).select(
        "user_id",
        col("version").cast("int"),
        "run.user_name",
        col("run.event_time").alias("valid_from"),
        col("event_time").alias("valid_to"),
        (col("index") - col("run.index")).alias("event_count"),
    )


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention of human users, in cohorts by the date of their first page."""
    return compute_cohort_retention(read_events(spark, data_dir))


def compute_cohort_retention(events: DataFrame) -> DataFrame:
    """Count active human users by cohort date and day offset. Each window partition has one row per day."""
    user_days = events.filter(is_human()).select("user_id", event_date()).distinct()
    cohorts = user_days.withColumn(
        "cohort_date", F.min("event_date").over(Window.partitionBy("user_id"))
    )
    active_counts = cohorts.groupBy(
        "cohort_date", datediff("event_date", "cohort_date").alias("day_offset")
    ).agg(count("*").alias("active_users"))
    # Every user is active on day 0, so the maximum daily count equals the cohort size.
    with_cohort_size = active_counts.withColumn(
        "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_date"))
    )
    return with_cohort_size.withColumn(
        "retention", col("active_users") / col("cohort_size")
    )
