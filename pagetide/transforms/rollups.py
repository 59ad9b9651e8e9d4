"""The hourly rollup, as one row per hour and domain or as two domain-to-count maps per hour.

A map has one entry per domain, so its size does not depend on the number of events.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    any_value,
    array,
    array_union,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    explode,
    greatest,
    inline,
    lit,
    map_entries,
    map_filter,
    map_from_arrays,
    map_keys,
    map_values,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from pagetide.functions.times import HOUR, floor_to_hour

HOUR_KEYS = ("time_start", "time_end", "domain")

# How long an hourly window accepts late events after it ends, in jobs that finalise windows.
ALLOWED_LATENESS = timedelta(minutes=10)


def page_and_bot_count_aggs() -> list[Column]:
    """Return aggregate expressions that count all events (``page_count``) and bot events (``bot_count``)."""
    return [count("*").alias("page_count"), count_if("user_is_bot").alias("bot_count")]


def count_by_hour(events: DataFrame) -> DataFrame:
    """Count events by event-time hour and domain. Missing groups are not zero-filled."""
    counts = events.groupBy(
        floor_to_hour("event_time").alias("time_start"), "domain"
    ).agg(*page_and_bot_count_aggs())
    return counts.withColumn("time_end", col("time_start") + HOUR).select(
        *HOUR_KEYS, "page_count", "bot_count"
    )


def pack_hourly_counts(counts: DataFrame) -> DataFrame:
    """Pack counts into two rows per hour, each with a ``statistics`` map: all users and ``bots_only``.

    Maps contain only positive counts. The bot row is emitted even if its map is empty.
    """
    hourly = counts.groupBy("time_start", "time_end").agg(
        sort_array(collect_list(struct("domain", "page_count", "bot_count"))).alias(
            "domains"
        )
    )

    def build_row(bots_only: bool, count_column: str) -> Column:
        domain_counts = map_from_arrays("domains.domain", f"domains.{count_column}")
        positive_counts = map_filter(domain_counts, lambda _, value: value > 0)
        return struct(
            lit(bots_only).alias("bots_only"), positive_counts.alias("statistics")
        )

    return hourly.select(
        "time_start",
        "time_end",
        inline(array(build_row(False, "page_count"), build_row(True, "bot_count"))),
    )


def pivot_statistics_maps(hourly: DataFrame) -> DataFrame:
    """Pivot to one row per stored window, with its maps in the ``everyone`` and ``bots`` columns.

    A map is null only if its row is missing; a null map in an existing row is treated as empty.
    """
    statistics = coalesce("statistics", create_map().cast("map<string,bigint>"))
    return hourly.groupBy("time_start", "time_end").agg(
        any_value(when(~col("bots_only"), statistics), True).alias("everyone"),
        any_value(when(col("bots_only"), statistics), True).alias("bots"),
    )


def unpack_hourly_counts(hourly: DataFrame) -> DataFrame:
    """Explode stored maps into one row per window and domain.

    A count is 0 if its map has no value for the domain, and null if the map's row is missing.
    """
    bots_only = col("bots_only")
    entries = hourly.select(
        "time_start",
        "time_end",
        "bots_only",
        explode("statistics").alias("domain", "count"),
    )
    counts = (
        entries.filter(col("count").isNotNull())
        .groupBy(*HOUR_KEYS)
        .agg(
            F.max(when(~bots_only, col("count"))).alias("page_count"),
            F.max(when(bots_only, col("count"))).alias("bot_count"),
        )
    )
    presence_flags = hourly.groupBy("time_start", "time_end").agg(
        bool_or(~bots_only).alias("has_everyone"), bool_or(bots_only).alias("has_bots")
    )
    return counts.join(presence_flags, ["time_start", "time_end"]).select(
        *HOUR_KEYS,
        when(col("has_everyone"), zeroifnull("page_count")).alias("page_count"),
        when(col("has_bots"), zeroifnull("bot_count")).alias("bot_count"),
    )


def audit_hourly_counts(hourly: DataFrame) -> DataFrame:
    """Classify each stored window and sum its maps. A total is null if its row is missing.

    A window is flagged ``overwritten`` if a reversed window exists with its bounds swapped. Late events
    produce such windows when the writer flushes on every hour change.
    """
    start = col("time_start")
    end = col("time_end")
    swapped_windows = (
        hourly.filter(end < start)
        .select(end.alias("time_start"), start.alias("time_end"))
        .distinct()
    )
    windows = pivot_statistics_maps(hourly).join(
        swapped_windows.withColumn("mirrored", lit(True)),
        ["time_start", "time_end"],
        "left",
    )

    def sum_map_values(map_column: str) -> Column:
        return aggregate(
            map_values(map_column),
            lit(0).cast("bigint"),
            lambda acc, x: acc + zeroifnull(x),
        )

    domains = array_union(
        *(coalesce(map_keys(name), array()) for name in ("everyone", "bots"))
    )
    return windows.select(
        start,
        end,
        when(end == start + HOUR, "hour")
        .when(end < start, "reversed")
        .otherwise("stretched")
        .alias("span_kind"),
        col("mirrored").isNotNull().alias("overwritten"),
        sum_map_values("everyone").alias("page_total"),
        sum_map_values("bots").alias("bot_total"),
        size(domains).cast("bigint").alias("domain_count"),
    )


def repair_hourly_counts(hourly: DataFrame) -> DataFrame:
    """Rebuild counts per hour and domain from the output of a writer that flushes on every hour change.

    A window counts events from its starting hour regardless of its end, so windows with the same start
    are summed. ``is_complete`` is false if an hour is missing a row or may have been overwritten by a
    late event; its counts are then lower bounds.
    """
    is_incomplete = (
        col("overwritten") | col("page_total").isNull() | col("bot_total").isNull()
    )
    completeness = (
        audit_hourly_counts(hourly)
        .groupBy("time_start")
        .agg(bool_and(~is_incomplete).alias("is_complete"))
    )
    bot_count = zeroifnull("bot_count")
    # Bot events are a subset of all events, so their count is a lower bound even if the all-users row is missing.
    grouped = unpack_hourly_counts(hourly).groupBy("time_start", "domain")
    totals = grouped.agg(
        F.sum(greatest("page_count", bot_count)).alias("page_count"),
        F.sum(bot_count).alias("bot_count"),
    )
    repaired = totals.filter(col("page_count") > 0).join(completeness, "time_start")
    return repaired.withColumn("time_end", col("time_start") + HOUR).select(
        *HOUR_KEYS, "page_count", "bot_count", "is_complete"
    )


def with_statistics_as_list(hourly: DataFrame) -> DataFrame:
    """Convert each ``statistics`` map to an array of (``domain``, ``page_count``) structs, sorted by domain."""
    array_type = "array<struct<domain:string,page_count:bigint>>"
    entries = sort_array(map_entries("statistics")).cast(array_type)
    return hourly.withColumn("statistics", coalesce(entries, array().cast(array_type)))
