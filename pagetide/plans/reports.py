"""Jobs for the eight reports.

Each job returns the report's rows and writes its JSON under ``<storage>/reports/<name>``. The two hourly
reports share a rollup under ``storage``, which each call updates incrementally from new event log files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, lit

from pagetide.operators.joins import broadcast_if_small, range_join
from pagetide.operators.ordered import with_row_number
from pagetide.session import (
    truncate_lineage,
    materialize_iteration,
    resolve_storage_dir,
)
from pagetide.sources.inputs import (
    read_events,
    read_requests,
    read_table,
    stream_events,
)
from pagetide.sources.tables import SnapshotTable, write_documents, write_lines
from pagetide.streaming.refresh import IncrementalRollup
from pagetide.transforms import documents, reports
from pagetide.transforms.reports import DEFAULT_REPORT_TIME, RANGE_KEYS, Moment
from pagetide.transforms.views import PAGES, union_page_keys


def report_domain_statistics(
    spark: SparkSession,
    data_dir: str,
    storage: str | None = None,
    as_of: Moment = DEFAULT_REPORT_TIME,
) -> DataFrame:
    """Report the pages created per domain in each of the last six complete hours."""
    storage = resolve_storage_dir(spark, storage)
    recent_counts = reports.filter_recent_hours(
        IncrementalRollup(spark, storage).run(stream_events(spark, data_dir)).read(),
        as_of,
    )
    document = documents.build_domain_statistics_documents(
        documents.build_report_hour(spark, as_of), recent_counts
    )
    _publish(document.select("document"), storage, "domain_statistics")
    return reports.domain_statistics(recent_counts, as_of)


def report_bot_pages(
    spark: SparkSession,
    data_dir: str,
    storage: str | None = None,
    as_of: Moment = DEFAULT_REPORT_TIME,
) -> DataFrame:
    """Report the pages created by bots per domain over the last six complete hours."""
    storage = resolve_storage_dir(spark, storage)
    recent_counts = reports.filter_recent_hours(
        IncrementalRollup(spark, storage).run(stream_events(spark, data_dir)).read(),
        as_of,
    )
    document = documents.build_bot_pages_documents(
        documents.build_report_hour(spark, as_of), recent_counts
    )
    _publish(document.select("document"), storage, "bot_pages")
    return reports.count_bot_pages_by_domain(recent_counts, as_of)


def report_top_users(
    spark: SparkSession,
    data_dir: str,
    storage: str | None = None,
    as_of: Moment = DEFAULT_REPORT_TIME,
) -> DataFrame:
    """Report the 20 most active users and their page titles for the six-hour window that ended an hour ago.

    Use ``report_top_user_parts`` if one user's titles may be too large for a single row.
    """
    report = truncate_lineage(reports.top_users(read_events(spark, data_dir), as_of))
    write_lines(
        documents.build_top_users_lines(report),
        f"{resolve_storage_dir(spark, storage)}/reports/top_users",
    )
    return report


def report_top_user_parts(
    spark: SparkSession,
    data_dir: str,
    storage: str | None = None,
    as_of: Moment = DEFAULT_REPORT_TIME,
    part_size: int = documents.PART_SIZE,
) -> DataFrame:
    """Report the 20 most active users, splitting their titles into numbered chunks of at most ``part_size``."""
    report = reports.top_users_chunked(read_events(spark, data_dir), as_of, part_size)
    _publish(
        documents.build_top_users_parts_documents(report), storage, "top_user_parts"
    )
    return report


def report_domains(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Merge new domains into the stored domain table, and report every domain that has ever had a page."""
    storage = resolve_storage_dir(spark, storage)
    table = SnapshotTable(spark, f"{storage}/merged_domains")
    stored = table.read_or(
        read_table(spark, data_dir, "stored_domains").withColumn("is_new", lit(False))
    )
    event_domains = read_events(spark, data_dir).select(
        "domain", lit(True).alias("is_new")
    )
    merged = (
        stored.unionByName(event_domains)
        .groupBy("domain")
        .agg(bool_and("is_new").alias("is_new"))
    )
    domains = table.write(merged)
    _publish(documents.build_domain_list_document(domains), storage, "domains")
    return domains


def report_pages_by_user(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """List all pages created by each requested user."""
    users = get_requested_values(
        read_requests(spark, data_dir, "pages_by_user"), "user_id"
    )
    pages = materialize_iteration(
        reports.get_pages_for_users(read_events(spark, data_dir), users)
    )
    _publish(
        documents.build_user_pages_documents(users, pages), storage, "pages_by_user"
    )
    return pages


def report_article_counts(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Count the distinct pages, stored or new, in each requested domain."""
    domains = get_requested_values(
        read_requests(spark, data_dir, "article_count"), "domain"
    )
    pages = union_page_keys(
        read_table(spark, data_dir, "stored_pages"), read_events(spark, data_dir)
    )
    counts = truncate_lineage(reports.article_counts(pages, domains))
    _publish(
        counts.select(documents.article_count_document()), storage, "article_counts"
    )
    return counts


def report_page_by_id(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Look up the title and domain of every requested page id in the up-to-date catalogue."""
    lookups = extract_page_lookups(read_requests(spark, data_dir, "page_by_id")).drop(
        "requested_at"
    )
    catalog = build_lookup_catalog(
        lookups,
        read_table(spark, data_dir, "stored_pages"),
        read_events(spark, data_dir),
    )
    results = truncate_lineage(reports.lookup_pages(catalog, lookups).drop("scope"))
    _publish(
        results.select("request_id", documents.page_document()), storage, "page_by_id"
    )
    return results


def report_active_users(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """List the users who created a page in each requested time range, with their names and page counts.

    A range with an unparseable bound produces no rows and gets an error document instead.
    """
    ranges = truncate_lineage(
        reports.parse_ranges(read_requests(spark, data_dir, "created_pages"))
    )
    users = truncate_lineage(
        reports.active_users_by_range(read_events(spark, data_dir), ranges)
    )
    numbered_users = with_row_number(users, RANGE_KEYS, ["user_id"])
    _publish(
        documents.build_active_users_documents(ranges, numbered_users),
        storage,
        "active_users",
    )
    return users


def report_last_seen_users(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """List the stored users whose last recorded page falls in each requested time range.

    Ranges with an unparseable bound are written to ``reports/last_seen_errors``.
    """
    ranges = truncate_lineage(
        reports.parse_ranges(read_requests(spark, data_dir, "created_pages"))
    )
    invalid_ranges = ranges.filter(col("error").isNotNull())
    errors = invalid_ranges.select(
        *RANGE_KEYS, documents.error_document(col("error")).alias("document")
    )
    _publish(errors, storage, "last_seen_errors")
    users = read_table(spark, data_dir, "stored_users")
    return range_join(users, "event_time", ranges).select(
        *RANGE_KEYS, "user_id", "user_name", "event_time"
    )


def get_requested_values(requests: DataFrame, argument: str) -> DataFrame:
    """Return the distinct non-null values of a request argument."""
    return requests.select(argument).filter(col(argument).isNotNull()).distinct()


def extract_page_lookups(requests: DataFrame) -> DataFrame:
    """Return the deduplicated requests that have a page id, with the optional domain renamed to ``scope``."""
    valid_requests = requests.filter(col("page_id").isNotNull())
    return valid_requests.select(
        "request_id", "requested_at", "page_id", col("domain").alias("scope")
    ).distinct()


def build_lookup_catalog(
    lookups: DataFrame, stored_pages: DataFrame, events: DataFrame
) -> DataFrame:
    """Return up-to-date catalogue entries for the page ids in ``lookups``, filtering first to avoid shuffling others."""
    requested_ids = broadcast_if_small(get_requested_values(lookups, "page_id"))
    merged = PAGES.upsert(
        stored_pages.join(requested_ids, "page_id", "left_semi"),
        events.join(requested_ids, "page_id", "left_semi"),
    )
    return merged.select(*PAGES.columns)


def _publish(report: DataFrame, storage: str | None, name: str) -> None:
    write_documents(
        report, f"{resolve_storage_dir(report.sparkSession, storage)}/reports/{name}"
    )
