"""Serialization of reports into JSON response documents.

The builders return the request's key columns and a ``document`` column. Responses that grow with the
data are paginated into numbered parts of bounded size, each a complete document with the same schema.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    create_map,
    explode,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from pagetide.functions.strict_json import to_json_document
from pagetide.functions.times import (
    HOUR,
    format_hour_minute,
    floor_to_hour,
    timestamp_literal,
    format_iso_timestamp,
)
from pagetide.operators.ordered import collect_in_parts, collect_ordered_list
from pagetide.transforms.reports import RANGE_KEYS, REPORT_HOURS, Moment, report_window

# Maximum number of list items in one part of a document.
PART_SIZE = 1000

PAGE_NOT_FOUND = "Page not found"


def build_report_hour(spark: SparkSession, as_of: Moment) -> DataFrame:
    """Return a single row with ``as_of`` floored to its ``report_hour``, as input for the builders below."""
    return spark.range(1, numPartitions=1).select(
        floor_to_hour(timestamp_literal(as_of)).alias("report_hour")
    )


def error_document(message: Column | str) -> Column:
    """Return the JSON document ``{"error": message}``."""
    return to_json_document(struct(lit(message).alias("error")))


def build_domain_statistics_documents(
    report_hours_df: DataFrame, counts_df: DataFrame
) -> DataFrame:
    """Build a document per report hour that lists the preceding hours, oldest first, with one object per domain.

    ``counts_df`` must have ``time_start``, ``domain`` and ``page_count``. Hours without counts are omitted.
    """
    domain_counts = sort_array(collect_list(struct("domain", "page_count")))
    hourly_df = counts_df.groupBy("time_start").agg(domain_counts.alias("all"))
    covered_hours_df = _explode_covered_hours(report_hours_df).join(
        hourly_df, "time_start", "left"
    )
    hour_struct = when(col("all").isNotNull(), struct("time_start", "all"))
    collected_df = covered_hours_df.groupBy("report_hour").agg(
        sort_array(collect_list(hour_struct)).alias("hours")
    )

    def build_hour_entry(hour: Column) -> Column:
        statistics = transform(
            hour["all"], lambda entry: create_map(entry["domain"], entry["page_count"])
        )
        return struct(
            *_time_range_labels(hour["time_start"], hour["time_start"] + HOUR),
            statistics.alias("statistics"),
        )

    return collected_df.select(
        "report_hour",
        to_json_document(transform("hours", build_hour_entry)).alias("document"),
    )


def build_bot_pages_documents(
    report_hours_df: DataFrame, counts_df: DataFrame
) -> DataFrame:
    """Build a document per report hour with the bot-created page count per domain over the preceding hours.

    ``counts_df`` must have ``time_start``, ``domain`` and ``bot_count``.
    """
    covered_hours_df = _explode_covered_hours(report_hours_df).join(
        counts_df, "time_start", "left"
    )
    totals_df = covered_hours_df.groupBy("report_hour", "domain").agg(
        F.sum("bot_count").alias("created_by_bots")
    )
    entry = when(col("created_by_bots") > 0, struct("domain", "created_by_bots"))
    collected_df = totals_df.groupBy("report_hour").agg(
        sort_array(collect_list(entry)).alias("statistics")
    )
    document = to_json_document(
        struct(*_time_range_labels(*report_window(col("report_hour"))), "statistics")
    )
    return collected_df.select("report_hour", document.alias("document"))


def build_top_users_documents(report_df: DataFrame, *keys: str) -> DataFrame:
    """Build a JSON array of ranked users per group of ``keys``. Without keys, always return one document."""
    return report_df.groupBy(*keys).agg(
        to_json_document(collect_ordered_list("position", _top_user_entry())).alias(
            "document"
        )
    )


def build_top_users_lines(report_df: DataFrame) -> DataFrame:
    """Build one multi-line document with a row per ranked user, so that no single value holds all page titles."""
    user_count = report_df.count()
    position = col("position")
    if not user_count:
        return build_top_users_documents(report_df)
    prefix = when(position == 1, "[").otherwise("")
    suffix = when(position == user_count, "]").otherwise(",")
    return report_df.orderBy(position).select(
        concat(prefix, to_json_document(_top_user_entry()), suffix).alias("document")
    )


def build_top_users_parts_documents(report_df: DataFrame) -> DataFrame:
    """Build paginated documents. Part 1 lists all ranked users, if any; later parts hold their remaining titles."""
    if report_df.isEmpty():
        return build_top_users_documents(report_df).select(
            lit(1).cast("bigint").alias("part"), "document"
        )
    return build_top_users_documents(report_df, "part")


def build_domain_list_document(domains_df: DataFrame) -> DataFrame:
    """Build a single document listing the domains in code point order. The input must already be distinct."""
    return domains_df.agg(
        to_json_document(
            struct(sort_array(collect_list("domain")).alias("domains"))
        ).alias("document")
    )


def article_count_document() -> Column:
    """Return the document for a row with ``domain`` and ``article_count``."""
    return to_json_document(struct("domain", "article_count")).alias("document")


def page_document() -> Column:
    """Return the document for a ``lookup_pages`` row, or an error document if the page was not found."""
    page_json = to_json_document(struct("page_id", "page_title", "domain"))
    return (
        when(col("found"), page_json)
        .otherwise(error_document(PAGE_NOT_FOUND))
        .alias("document")
    )


def page_entry() -> Column:
    """Return the struct for one entry in a user's page list."""
    return struct(
        "page_id", "page_title", format_iso_timestamp("event_time").alias("time")
    )


def user_entry() -> Column:
    """Return the struct for one entry in a time range's user list."""
    return struct("user_id", "user_name", "page_count")


def paginate(
    numbered_df: DataFrame, item: Column, part_size: int = PART_SIZE
) -> DataFrame:
    """Paginate a single result set into ``part`` and ``items``. An empty result yields one empty part."""
    if numbered_df.isEmpty():
        return numbered_df.agg(
            lit(1).cast("bigint").alias("part"), collect_list(item).alias("items")
        )
    return collect_in_parts(numbered_df, [], item, part_size)


def user_pages_document(pages: Column) -> Column:
    """Return the document for a row with ``user_id`` and an array of page entries, treating null as empty."""
    return to_json_document(
        struct("user_id", coalesce(pages, array()).alias("pages"))
    ).alias("document")


def build_user_pages_documents(
    users_df: DataFrame, pages_df: DataFrame, part_size: int = PART_SIZE
) -> DataFrame:
    """Build paginated documents of each user's numbered pages. A user without pages gets one empty list."""
    parts_df = _paginate_by_key(
        users_df, pages_df, ["user_id"], page_entry(), part_size
    )
    return parts_df.select("user_id", "part", user_pages_document(col("items")))


def build_active_users_documents(
    ranges_df: DataFrame, users_df: DataFrame, part_size: int = PART_SIZE
) -> DataFrame:
    """Build paginated documents of each parsed range's numbered users, or an error if a bound failed to parse."""
    parts_df = _paginate_by_key(
        ranges_df, users_df, RANGE_KEYS, user_entry(), part_size
    )
    users_json = to_json_document(coalesce("items", array()))
    document = when(col("error").isNull(), users_json).otherwise(
        error_document(col("error"))
    )
    return parts_df.select(*RANGE_KEYS, "part", document.alias("document"))


def _top_user_entry() -> Column:
    labels = _time_range_labels(col("time_start"), col("time_end"))
    return struct("user_id", "user_name", *labels, "page_titles", "page_count")


def _paginate_by_key(
    requests_df: DataFrame,
    results_df: DataFrame,
    keys: Sequence[str],
    item: Column,
    part_size: int,
) -> DataFrame:
    parts_df = requests_df.join(
        collect_in_parts(results_df, keys, item, part_size), list(keys), "left"
    )
    return parts_df.withColumn("part", coalesce("part", lit(1)))


def _time_range_labels(start: Column, end: Column) -> list[Column]:
    return [
        format_hour_minute(start).alias("time_start"),
        format_hour_minute(end).alias("time_end"),
    ]


def _explode_covered_hours(report_hours_df: DataFrame) -> DataFrame:
    start, end = report_window(col("report_hour"), REPORT_HOURS)
    return report_hours_df.withColumn(
        "time_start", explode(sequence(start, end - HOUR, lit(HOUR)))
    )
