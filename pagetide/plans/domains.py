"""Domain-level jobs: creator mix, activity spikes and growth."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    bitwise_not,
    bool_and,
    col,
    count,
    count_distinct,
    count_if,
    grouping_id,
    lit,
    lower,
    max_by,
    struct,
    trim,
    unix_seconds,
    when,
    zeroifnull,
)

from pagetide.functions.times import floor_to_hour
from pagetide.functions.titles import namespace
from pagetide.sources.inputs import read_events, read_table
from pagetide.transforms.events import event_date, is_registered
from pagetide.transforms.rollups import page_and_bot_count_aggs

# An hour is a spike if it has at least SPIKE_MIN_PAGES pages and exceeds SPIKE_FACTOR times the trailing hourly mean.
SPIKE_MIN_PAGES = 10
SPIKE_FACTOR = 4
BASELINE_HOURS = 24


def creator_mix_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bot, anonymous and human page creations per day and domain, with subtotals."""
    return compute_creator_mix(read_events(spark, data_dir))


def compute_creator_mix(events: DataFrame) -> DataFrame:
    """Compute the creator mix at four ``level`` values, pre-aggregating by user, day and domain to shrink the cube input."""
    creators = events.groupBy(event_date(), "domain", "user_id").agg(
        *page_and_bot_count_aggs()
    )
    non_bot_count = col("page_count") - col("bot_count")

    def count_non_bot_if(condition: Column) -> Column:
        return F.sum(when(condition, non_bot_count).otherwise(0))

    levels = array(*map(lit, ("day_domain", "day", "domain", "total")))
    cube = creators.cube("event_date", "domain").agg(
        levels[grouping_id().cast("int")].alias("level"),
        F.sum("page_count").alias("pages"),
        F.sum("bot_count").alias("bots"),
        count_non_bot_if(~is_registered()).alias("anonymous_count"),
        count_non_bot_if(is_registered()).alias("human_count"),
        count_distinct(when(is_registered(), col("user_id"))).alias("user_count"),
    )
    return cube.select(
        "level",
        "event_date",
        "domain",
        col("pages").alias("page_count"),
        col("bots").alias("bot_count"),
        "anonymous_count",
        "human_count",
        "user_count",
    )


def hourly_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hours in which a domain's page creations far exceed its trailing 24-hour mean, with the top creator."""
    return find_spikes(read_events(spark, data_dir))


def find_spikes(
    events: DataFrame, min_pages: int = SPIKE_MIN_PAGES, factor: float = SPIKE_FACTOR
) -> DataFrame:
    """Return spike hours with their ``baseline``, in which empty hours count as 0. The window runs over hourly aggregates."""
    user_counts = events.groupBy(
        "domain", floor_to_hour("event_time").alias("time_start"), "user_id"
    ).agg(*page_and_bot_count_aggs())
    # Bitwise NOT reverses the sort order of the id, so ties go to the smaller id.
    sort_key = struct("page_count", bitwise_not("user_id"))
    hourly_counts = user_counts.groupBy("domain", "time_start").agg(
        F.sum("page_count").alias("page_count"),
        F.sum("bot_count").alias("bot_count"),
        max_by("user_id", sort_key).alias("top_user_id"),
        F.max("page_count").alias("top_user_pages"),
    )
    domain_window = Window.partitionBy("domain").orderBy(unix_seconds("time_start"))
    baseline_window = domain_window.rangeBetween(-BASELINE_HOURS * 3600, -1)
    with_baseline = hourly_counts.withColumn(
        "before", zeroifnull(F.sum("page_count").over(baseline_window))
    )
    page_count = col("page_count")
    return with_baseline.filter(
        (page_count >= min_pages)
        & (page_count * BASELINE_HOURS > col("before") * factor)
    ).select(
        "domain",
        "time_start",
        "page_count",
        (col("before") / BASELINE_HOURS).alias("baseline"),
        "bot_count",
        "top_user_id",
        "top_user_pages",
    )


def article_count_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each domain's cumulative article count by day, starting from the stored pages."""
    return compute_article_growth(
        read_table(spark, data_dir, "stored_pages"), read_events(spark, data_dir)
    )


def compute_article_growth(stored_pages: DataFrame, events: DataFrame) -> DataFrame:
    """Count new and total pages for each date on which a domain has events. A page is new on its first-seen date."""
    occurrences = events.select("domain", "page_id", event_date()).unionByName(
        stored_pages.select("domain", "page_id"), allowMissingColumns=True
    )
    # Stored pages get a null first date, so they sort before every day in the running total.
    first_date = when(bool_and(col("event_date").isNotNull()), F.min("event_date"))
    pages = occurrences.groupBy("domain", "page_id").agg(first_date.alias("event_date"))
    new_pages = pages.select("domain", "event_date", lit(1).alias("new_pages"))
    active_days = events.select("domain", event_date(), lit(0).alias("new_pages"))
    daily_counts = (
        new_pages.unionByName(active_days)
        .groupBy("domain", "event_date")
        .agg(F.sum("new_pages").alias("new_pages"))
    )
    running_window = Window.partitionBy("domain").orderBy(asc_nulls_first("event_date"))
    return daily_counts.withColumn(
        "article_count", F.sum("new_pages").over(running_window)
    ).filter(col("event_date").isNotNull())


def split_domain_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sites whose pages are counted under several spellings of their host name."""
    return find_spelling_variants(read_events(spark, data_dir))


def find_spelling_variants(events: DataFrame) -> DataFrame:
    """Return host name variants that differ only in case or surrounding spaces, with the most common as ``usual_spelling``.

    Reports match domains exactly, so ``page_share`` is the fraction of the host's pages reported under each variant.
    """
    counts = events.groupBy("domain").agg(count("*").alias("page_count"))
    host_window = Window.partitionBy(lower(trim("domain")))
    most_common = F.min(struct(-col("page_count"), "domain")).over(host_window)[
        "domain"
    ]
    share = col("page_count") / F.sum("page_count").over(host_window)
    spellings = counts.select(
        "domain",
        most_common.alias("usual_spelling"),
        "page_count",
        share.alias("page_share"),
    )
    return spellings.filter(col("page_share") < 1)


def namespace_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each domain's pages by namespace: article, talk, user, category, template and file."""
    return count_namespaces(read_events(spark, data_dir))


def count_namespaces(events: DataFrame) -> DataFrame:
    """Count events, bot events and distinct pages per domain and namespace."""
    return events.groupBy(
        "domain", namespace(col("page_title")).alias("namespace")
    ).agg(
        count("*").alias("event_count"),
        count_if("user_is_bot").alias("bot_count"),
        count_distinct("page_id").alias("distinct_pages"),
    )
