"""DataFrame transformations for the eight reports.

Parameterised reports have two variants: one serves a single request with a filter that is
pushed down to the scan, and the other serves a DataFrame of requests with a join.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    explode,
    flatten,
    lit,
    max_by,
    sequence,
    size,
    to_date,
    when,
    zeroifnull,
)

from pagetide.functions.times import HOUR, floor_to_hour, timestamp_literal, parse_bound
from pagetide.operators.joins import broadcast_if_small, range_join
from pagetide.operators.keyed import earliest_by_key
from pagetide.operators.ordered import (
    SLICE_COLUMN,
    collect_in_parts,
    collect_ordered_list,
    with_row_number,
    with_range_slice,
)
from pagetide.operators.ranking import top_k, top_k_per_group
from pagetide.session import truncate_lineage
from pagetide.transforms.rollups import HOUR_KEYS

# Used by jobs when no report time is specified.
DEFAULT_REPORT_TIME = datetime(2024, 1, 30, 12, 30, tzinfo=timezone.utc)

# The hourly reports look back six hours. The user report ends one hour earlier and lists 20 users.
REPORT_HOURS = 6
TOP_USERS_LAG_HOURS = 1
TOP_USERS_LIMIT = 20

RANGE_KEYS = ("range_start", "range_end")

Moment = datetime | str


def report_window(
    report_time: Column, hours: int = REPORT_HOURS, lag_hours: int = 0
) -> tuple[Column, Column]:
    """Return the bounds of a window of ``hours`` full hours, ending ``lag_hours`` before the report hour."""
    end = floor_to_hour(report_time) - HOUR * lag_hours
    return end - HOUR * hours, end


def filter_time_range(
    df: DataFrame, start: Column, end: Column, time_column: str = "event_time"
) -> DataFrame:
    """Filter to rows between ``start`` and ``end`` inclusive, pruning ``event_date`` partitions if present."""
    if "event_date" in df.columns:
        df = df.filter(col("event_date").between(to_date(start), to_date(end)))
    return df.filter(col(time_column).between(start, end))


def filter_recent_hours(
    hourly: DataFrame, as_of: Moment, hours: int = REPORT_HOURS
) -> DataFrame:
    """Filter the hourly rollup to the last ``hours`` complete hours before ``as_of``."""
    start, end = report_window(timestamp_literal(as_of), hours)
    return filter_time_range(hourly, start, end - HOUR, "time_start")


def domain_statistics(
    hourly: DataFrame, as_of: Moment, hours: int = REPORT_HOURS
) -> DataFrame:
    """Return page counts per domain for each of the last complete hours, including bots, oldest hour first."""
    return (
        filter_recent_hours(hourly, as_of, hours)
        .select(*HOUR_KEYS, "page_count")
        .orderBy("time_start", "domain")
    )


def count_bot_pages_by_domain(
    hourly: DataFrame, as_of: Moment, hours: int = REPORT_HOURS
) -> DataFrame:
    """Count bot-created pages per domain over the last complete hours."""
    start, end = report_window(timestamp_literal(as_of), hours)
    bot_counts = filter_recent_hours(hourly, as_of, hours).filter(col("bot_count") > 0)
    totals = bot_counts.groupBy("domain").agg(
        F.sum("bot_count").alias("created_by_bots")
    )
    return totals.select(
        start.alias("time_start"), end.alias("time_end"), "domain", "created_by_bots"
    )


def aggregate_user_activity(events: DataFrame, *keys: str | Column) -> DataFrame:
    """Compute each user's ``page_count`` and latest ``user_name`` by arrival order, grouped by ``keys``."""
    return events.groupBy(*keys, "user_id").agg(
        max_by("user_name", "seq").alias("user_name"), count("*").alias("page_count")
    )


def user_ranking_order() -> list[Column]:
    """Return the sort order for all user rankings: page count descending, then user ID ascending."""
    return [desc("page_count"), asc("user_id")]


def collect_titles(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Collect ``page_titles`` per key in arrival order, with the ``page_count`` and latest ``user_name``.

    A hot key's titles are sorted in parallel slices; the final aggregation only concatenates them.
    The resulting array is a single value, so it must stay under Spark's 2 GB row limit.
    """
    sliced = with_range_slice(
        events.select(*keys, "seq", "user_name", "page_title"), keys, ["seq"]
    )
    sorted_slices = sliced.groupBy(*keys, SLICE_COLUMN).agg(
        max_by("user_name", "seq").alias("user_name"),
        collect_ordered_list("seq", "page_title").alias("titles"),
    )
    return sorted_slices.groupBy(*keys).agg(
        max_by("user_name", SLICE_COLUMN).alias("user_name"),
        F.sum(size("titles")).alias("page_count"),
        flatten(collect_ordered_list(SLICE_COLUMN, "titles")).alias("page_titles"),
    )


def collect_title_chunks(
    events: DataFrame, keys: Sequence[str], chunk_size: int
) -> DataFrame:
    """Collect ``page_titles`` per key in arrival order, in numbered chunks of at most ``chunk_size``."""
    numbered = with_row_number(events.select(*keys, "seq", "page_title"), keys, ["seq"])
    return collect_in_parts(numbered, keys, "page_title", chunk_size).withColumnRenamed(
        "items", "page_titles"
    )


def top_users(
    events: DataFrame,
    as_of: Moment,
    hours: int = REPORT_HOURS,
    lag_hours: int = TOP_USERS_LAG_HOURS,
    k: int = TOP_USERS_LIMIT,
) -> DataFrame:
    """Return the top ``k`` users by page count in the report window (bounds inclusive), with their titles.

    Ranking uses only counts, so titles are collected for just the top ``k`` users, and their arrays
    are never gathered in one place. The output is unsorted; ``position`` holds the rank.
    """
    start, end = report_window(timestamp_literal(as_of), hours, lag_hours)
    window_events = filter_time_range(events, start, end)
    counts = window_events.groupBy("user_id").agg(count("*").alias("page_count"))
    ranked_users = broadcast(top_k(counts, user_ranking_order(), k).drop("page_count"))
    users_with_titles = collect_titles(
        window_events.join(ranked_users, "user_id", "left_semi"), ["user_id"]
    ).join(ranked_users, "user_id")
    bounds = start.alias("time_start"), end.alias("time_end")
    return users_with_titles.select(
        "position", "user_id", "user_name", *bounds, "page_titles", "page_count"
    )


def top_users_chunked(
    events: DataFrame, as_of: Moment, chunk_size: int, k: int = TOP_USERS_LIMIT
) -> DataFrame:
    """Return ``top_users`` with one row per user and title chunk (``part``) to keep row size bounded."""
    start, end = report_window(timestamp_literal(as_of), lag_hours=TOP_USERS_LAG_HOURS)
    window_events = filter_time_range(events, start, end)
    ranked_users = broadcast(
        truncate_lineage(
            top_k(aggregate_user_activity(window_events), user_ranking_order(), k)
        )
    )
    chunks = collect_title_chunks(
        window_events.join(ranked_users, "user_id", "left_semi"),
        ["user_id"],
        chunk_size,
    )
    bounds = start.alias("time_start"), end.alias("time_end")
    return chunks.join(ranked_users, "user_id").select(
        "position", "user_id", "user_name", *bounds, "part", "page_titles", "page_count"
    )


def user_hours(events: DataFrame) -> DataFrame:
    """Pre-aggregate events for the user ranking into a page count and latest name per user and hour.

    The ranking window includes its end, so events exactly ``on_the_hour`` are counted separately.
    """
    time_start = floor_to_hour("event_time")
    on_the_hour = (col("event_time") == time_start).alias("on_the_hour")
    return events.groupBy(time_start.alias("time_start"), on_the_hour, "user_id").agg(
        max_by("user_name", "seq").alias("user_name"),
        F.max("seq").alias("seq"),
        count("*").alias("page_count"),
    )


def merge_user_hours(hourly: DataFrame, *keys: str) -> DataFrame:
    """Merge partial aggregates from ``user_hours``, grouped by ``keys`` and user."""
    return hourly.groupBy(*keys, "user_id").agg(
        max_by("user_name", "seq").alias("user_name"),
        F.max("seq").alias("seq"),
        F.sum("page_count").alias("page_count"),
    )


def report_hours_for_event(time_start: Column, on_the_hour: Column) -> Column:
    """Return the report hours whose user ranking includes an event in the hour starting at ``time_start``."""
    first_hour = time_start + HOUR * TOP_USERS_LAG_HOURS
    return sequence(
        when(on_the_hour, first_hour).otherwise(first_hour + HOUR),
        first_hour + HOUR * REPORT_HOURS,
        lit(HOUR),
    )


def top_users_by_hour(events: DataFrame, k: int = TOP_USERS_LIMIT) -> DataFrame:
    """Rank users for every report hour, exploding hourly counts rather than raw events.

    The counts (at most two per user and hour) are repartitioned by user first, so exploded rows are never shuffled.
    """
    num_partitions = int(events.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hourly = user_hours(events).repartition(num_partitions, "user_id")
    report_hours = report_hours_for_event(col("time_start"), col("on_the_hour"))
    totals = merge_user_hours(
        hourly.withColumn("report_hour", explode(report_hours)), "report_hour"
    )
    ranked = top_k_per_group(totals, ["report_hour"], user_ranking_order(), k)
    return ranked.select(
        "report_hour", "position", "user_id", "user_name", "page_count"
    )


def list_domains(*tables: DataFrame) -> DataFrame:
    """Return the distinct domains across all tables."""
    domains = tables[0].select("domain")
    for table in tables[1:]:
        domains = domains.union(table.select("domain"))
    return domains.distinct()


def pages_by_user(events: DataFrame, user_id: int) -> DataFrame:
    """Return all pages for one user, with their ``position`` in arrival order."""
    return _with_page_position(events.filter(col("user_id") == user_id))


def get_pages_for_users(events: DataFrame, users: DataFrame) -> DataFrame:
    """Return all pages for each of the distinct ``users``, with their ``position`` in arrival order."""
    return _with_page_position(
        events.join(broadcast_if_small(users), "user_id", "left_semi")
    )


def article_count(pages: DataFrame, domain: str) -> DataFrame:
    """Count distinct pages in one domain. Always returns one row, with 0 for an unknown domain."""
    counts = pages.filter(col("domain") == domain).agg(
        count_distinct("page_id").alias("article_count")
    )
    return counts.select(lit(domain).alias("domain"), "article_count")


def article_counts(pages: DataFrame, domains: DataFrame) -> DataFrame:
    """Count distinct pages for each of the distinct ``domains``."""
    counts = pages.groupBy("domain").agg(
        count_distinct("page_id").alias("article_count")
    )
    return domains.join(counts, "domain", "left").select(
        "domain", zeroifnull("article_count").alias("article_count")
    )


def page_by_id(
    catalog: DataFrame, page_id: int, domain: str | None = None
) -> DataFrame:
    """Return the page with this ID, if any. IDs repeat across domains; without ``domain``, use the one sorting first."""
    matches = catalog.filter(col("page_id") == page_id)
    if domain is not None:
        matches = matches.filter(col("domain") == domain)
    return matches.select("page_id", "page_title", "domain").orderBy("domain").limit(1)


def with_lookup_scopes(pages: DataFrame) -> DataFrame:
    """Explode each page into two rows, one per lookup ``scope``: its own domain, and null for any domain."""
    return pages.withColumn("scope", explode(array("domain", lit(None))))


def lookup_pages(catalog: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add ``found``, ``domain`` and ``page_title`` to each lookup (``page_id`` and a nullable ``scope`` domain).

    The catalog is first deduplicated by ID and scope to prevent join fan-out.
    """
    pages = with_lookup_scopes(catalog.select("page_id", "domain", "page_title"))
    deduplicated = earliest_by_key(
        pages, ["page_id", "scope"], "domain"
    ).withColumnsRenamed({"page_id": "_page_id", "scope": "_scope"})
    join_condition = (col("page_id") == col("_page_id")) & col("scope").eqNullSafe(
        col("_scope")
    )
    return lookups.join(deduplicated, join_condition, "left").select(
        *lookups.columns,
        col("_page_id").isNotNull().alias("found"),
        "domain",
        "page_title",
    )


def active_users(events: DataFrame, start: Moment, end: Moment) -> DataFrame:
    """Return the ID, name and page count of users who created a page between ``start`` and ``end`` inclusive."""
    return aggregate_user_activity(
        filter_time_range(events, timestamp_literal(start), timestamp_literal(end))
    )


def parse_ranges(requests: DataFrame) -> DataFrame:
    """Return the distinct raw ranges with their parsed ``start`` and ``end``, and an ``error`` if parsing fails."""
    ranges = requests.select(*RANGE_KEYS).distinct()
    ranges = ranges.withColumns(
        {"start": parse_bound("range_start"), "end": parse_bound("range_end")}
    )
    return ranges.withColumn("error", range_error(col("start"), col("end")))


def range_error(start: Column, end: Column) -> Column:
    """Return an error message if a bound failed to parse, otherwise null. A reversed range is valid but empty."""
    return when(start.isNull(), "Unreadable range_start").when(
        end.isNull(), "Unreadable range_end"
    )


def active_users_by_range(events: DataFrame, ranges: DataFrame) -> DataFrame:
    """Compute ``active_users`` for each of the parsed ``ranges`` in one pass over the events."""
    user_events = events.select("seq", "event_time", "user_id", "user_name")
    return aggregate_user_activity(
        range_join(user_events, "event_time", ranges), *RANGE_KEYS
    )


def _with_page_position(events: DataFrame) -> DataFrame:
    columns = ("seq", "page_id", "page_title", "event_time")
    numbered = with_row_number(events.select("user_id", *columns), ["user_id"], ["seq"])
    return numbered.select("user_id", "position", *columns)
