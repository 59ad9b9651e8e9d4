"""Jobs that measure event delivery: late arrivals, duplicates and overwrites."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    max_by,
    posexplode,
    struct,
    when,
)

from pagetide.functions.times import HOUR, MILLISECOND, floor_to_hour, millis_between
from pagetide.operators.joins import broadcast_if_small
from pagetide.operators.ordered import running_sum, with_running_aggregates
from pagetide.schemas import EVENT_COLUMNS
from pagetide.sources.inputs import read_events, read_table
from pagetide.transforms.events import arrival_delay_ms, event_date
from pagetide.transforms.rollups import (
    ALLOWED_LATENESS,
    audit_hourly_counts,
    page_and_bot_count_aggs,
    repair_hourly_counts,
)

# Candidate values for the allowed lateness: the delay between the end of an hour and its publication.
LATENESS_THRESHOLDS = tuple(
    timedelta(minutes=minutes) for minutes in (0, 1, 10, 30, 60, 360, 1440)
)

_PERCENTILES = (50, 95, 99)


def late_event_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the published hourly counts that are too low because events arrived late."""
    return compute_late_corrections(read_events(spark, data_dir))


def compute_late_corrections(
    events: DataFrame, lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Return the hours and domains with events that arrived at or after publication, ``lateness`` after the hour ends."""
    time_start = floor_to_hour("event_time")
    is_late = col("broker_time") >= time_start + (HOUR + lateness)
    counts = events.groupBy(time_start.alias("time_start"), "domain").agg(
        count_if(~is_late).alias("published_count"),
        count_if(is_late).alias("late_count"),
        *page_and_bot_count_aggs(),
        F.max("broker_time").alias("settled_at"),
    )
    return counts.filter(col("late_count") > 0)


def lateness_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many events would be missed and hourly counts affected at each allowed-lateness threshold."""
    return evaluate_lateness_thresholds(read_events(spark, data_dir))


def evaluate_lateness_thresholds(
    events: DataFrame, thresholds: Sequence[timedelta] = LATENESS_THRESHOLDS
) -> DataFrame:
    """For each threshold, count the events that arrive after their hour is published and the resulting undercounts.

    All thresholds are evaluated in a single pass over the events. Each hourly count covers one hour and domain.
    """
    time_start = floor_to_hour("event_time")
    late_counts = (
        count_if(col("broker_time") >= time_start + (HOUR + threshold))
        for threshold in thresholds
    )
    counts = events.groupBy(time_start, "domain").agg(
        count("*").alias("events"), array(*late_counts).alias("late")
    )
    threshold_seconds = lit(
        [int(threshold.total_seconds()) for threshold in thresholds]
    )
    per_threshold = counts.select("events", posexplode("late").alias("choice", "late"))
    return per_threshold.groupBy(
        threshold_seconds[col("choice")].alias("lateness_seconds")
    ).agg(
        F.sum("late").alias("late_events"),
        (F.sum("late") / F.sum("events")).alias("late_share"),
        count_if(col("late") > 0).alias("low_counts"),
        avg((col("late") > 0).cast("int")).alias("low_share"),
    )


def redelivered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the events that were delivered more than once, which inflates the counts."""
    return find_duplicate_events(read_events(spark, data_dir))


def find_duplicate_events(events: DataFrame) -> DataFrame:
    """Return one row per event that arrived at least twice with identical values in all seven fields."""
    deliveries = events.groupBy(*EVENT_COLUMNS).agg(
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        count("*").alias("copies"),
        millis_between(F.min("broker_time"), F.max("broker_time")).alias("spread_ms"),
    )
    duplicates = deliveries.filter(col("copies") > 1)
    return duplicates.select(
        "first_seq",
        "last_seq",
        "domain",
        "page_id",
        "event_time",
        "copies",
        "spread_ms",
    )


def stale_user_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the user rows that a late or redelivered event overwrote with an older page, and report the newer page."""
    return find_stale_users(
        read_table(spark, data_dir, "stored_users"), read_events(spark, data_dir)
    )


def find_stale_users(stored_users: DataFrame, events: DataFrame) -> DataFrame:
    """Return the users whose last write (``standing_``) is older than their latest write by event time (``newest_``).

    Ties on event time go to the later write. A stored row has no ``seq`` and sorts before all events.
    """
    writes = events.unionByName(
        stored_users.filter(col("event_time").isNotNull()), allowMissingColumns=True
    )
    time = col("event_time").alias("time")
    page_columns = ("page_id", col("page_title").alias("title"))
    users = writes.groupBy("user_id").agg(
        F.max(struct("seq", time, *page_columns)).alias("standing"),
        F.max(struct(time, "seq", *page_columns)).alias("newest"),
    )
    fields = [
        (prefix, field)
        for prefix in ("standing", "newest")
        for field in ("seq", "time", "page_id", "title")
    ]
    stale_users = users.filter(col("standing.time") < col("newest.time"))
    return stale_users.select(
        "user_id",
        *(col(prefix)[field].alias(f"{prefix}_{field}") for prefix, field in fields),
    )


def timeline_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per domain and day how many pages the timeline tables lose to timestamp collisions."""
    return count_overwrites(read_events(spark, data_dir))


def count_overwrites(events: DataFrame) -> DataFrame:
    """Count slots (domain and exact timestamp), slots where pages collide, and pages overwritten in all their slots."""
    group_keys = ["domain", "event_date"]
    slots = events.groupBy("domain", "event_time").agg(
        count("*").alias("events"),
        (F.min("page_id") != F.max("page_id")).alias("contested"),
        max_by("page_id", "seq").alias("winner"),
    )
    daily_slots = slots.groupBy("domain", event_date()).agg(
        F.sum("events").alias("event_count"),
        count("*").alias("slot_count"),
        count_if("contested").alias("contested_slots"),
        count_distinct("winner").alias("kept_pages"),
    )
    daily_pages = events.groupBy("domain", event_date()).agg(
        count_distinct("page_id").alias("all_pages")
    )
    lost_pages = (col("all_pages") - col("kept_pages")).alias("lost_pages")
    return daily_slots.join(daily_pages, group_keys).select(
        *group_keys, "event_count", "slot_count", "contested_slots", lost_pages
    )


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile exact arrival delays per hour, to detect stalls and choose the allowed lateness."""
    return profile_delays(read_events(spark, data_dir))


def profile_delays(events: DataFrame) -> DataFrame:
    """Compute event counts and exact nearest-rank delay percentiles by arrival hour.

    Percentiles are derived from a cumulative histogram, so no task holds all delays of an hour.
    """
    delay = col("delay")
    frequency = col("events")
    count_below = col("below")
    histogram = events.groupBy(
        floor_to_hour("broker_time").alias("arrival_hour"),
        arrival_delay_ms().alias("delay"),
    ).agg(count("*").alias("events"))
    cumulative = with_running_aggregates(
        histogram, ["arrival_hour"], ["delay"], below=running_sum("events")
    )
    totals = cumulative.groupBy("arrival_hour").agg(
        F.sum("events").alias("event_count")
    )

    def percentile(percent: int) -> Column:
        return F.max(
            when(count_below * 100 < col("event_count") * percent, delay)
        ).alias(f"p{percent}_ms")

    def count_events_if(condition: Column) -> Column:
        return F.sum(when(condition, frequency).otherwise(0))

    return (
        cumulative.join(broadcast_if_small(totals), "arrival_hour")
        .groupBy("arrival_hour", "event_count")
        .agg(
            count_events_if(delay < 0).alias("early_count"),
            count_events_if(delay > timedelta(minutes=10) // MILLISECOND).alias(
                "over_ten_minutes"
            ),
            *map(percentile, _PERCENTILES),
            F.max(delay).alias("max_ms"),
        )
    )


def audit_stored_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the stored rollup for overlong, reversed, overwritten and partially written hourly windows."""
    return audit_hourly_counts(read_table(spark, data_dir, "stored_hours"))


def repair_stored_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover hourly counts from the stored rollup's overlong and reversed windows, and flag the lost hours."""
    return repair_hourly_counts(read_table(spark, data_dir, "stored_hours"))
