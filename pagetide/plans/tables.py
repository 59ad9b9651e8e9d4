"""Jobs that build, merge and re-encode the stored tables.

Jobs write under ``storage``, or to a new directory in shared storage by default. Each table is published
atomically as a new version, so a failed or repeated merge leaves no partial or duplicate rows. A merge
starts from the latest version under ``storage``, falling back to the table in ``data_dir`` if there is none.
The user and page tables are bucketed by key into ``buckets``, so after the first merge only new rows are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import bool_and, bool_or, col, lit, to_date, when

from pagetide.session import resolve_storage_dir
from pagetide.sources.inputs import read_events, read_table
from pagetide.sources.layouts import BucketedTable
from pagetide.sources.tables import SnapshotTable
from pagetide.sources.topics import to_topic_records
from pagetide.transforms.events import encode_flat
from pagetide.transforms.rollups import (
    HOUR_KEYS,
    count_by_hour,
    pack_hourly_counts,
    unpack_hourly_counts,
    with_statistics_as_list,
)
from pagetide.transforms.views import DOMAIN_TIMELINE, PAGES, TIME_TIMELINE, USERS


def hourly_domain_counts(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Count all pages and bot pages per hour and domain, and write the rollup partitioned by date."""
    table = SnapshotTable(
        spark,
        f"{resolve_storage_dir(spark, storage)}/hourly_rollup",
        ["event_date"],
        HOUR_KEYS,
    )
    counts = count_by_hour(read_events(spark, data_dir))
    return table.write(counts.withColumn("event_date", to_date("time_start"))).drop(
        "event_date"
    )


def domain_timeline(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Keep the latest-arriving event per domain and timestamp, and write one copy sorted by domain and one by time."""
    storage = resolve_storage_dir(spark, storage)
    timeline = DOMAIN_TIMELINE.of(read_events(spark, data_dir))
    by_domain = SnapshotTable(spark, f"{storage}/timeline_by_domain").write(
        timeline.orderBy(*DOMAIN_TIMELINE.keys)
    )
    by_time = by_domain.select(*TIME_TIMELINE.columns).orderBy(*TIME_TIMELINE.keys)
    SnapshotTable(spark, f"{storage}/timeline_by_time").write(by_time)
    return by_domain


def upsert_users(
    spark: SparkSession,
    data_dir: str,
    storage: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Upsert events into the stored user table, keeping each user's latest-arriving page."""
    table = BucketedTable(
        spark,
        f"{resolve_storage_dir(spark, storage)}/merged_users",
        USERS.keys,
        buckets,
    )
    stored = table.read_or(read_table(spark, data_dir, "stored_users"))
    return table.write(merge_users(stored, read_events(spark, data_dir), table.buckets))


def merge_users(
    stored: DataFrame, events: DataFrame, buckets: int | None = None
) -> DataFrame:
    """Merge events into the user table. ``action`` is ``updated`` for any stored user with an event."""
    action = (
        when(col("stored").isNull(), "inserted")
        .when(col("written"), "updated")
        .otherwise("kept")
    )
    return USERS.upsert(stored, events, buckets).select(
        *USERS.columns, action.alias("action")
    )


def upsert_page_catalog(
    spark: SparkSession,
    data_dir: str,
    storage: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Upsert events into the stored page catalogue, keeping each page's latest title."""
    table = BucketedTable(
        spark,
        f"{resolve_storage_dir(spark, storage)}/merged_pages",
        PAGES.keys,
        buckets,
    )
    stored = table.read_or(read_table(spark, data_dir, "stored_pages"))
    return table.write(merge_pages(stored, read_events(spark, data_dir), table.buckets))


def merge_pages(
    stored: DataFrame, events: DataFrame, buckets: int | None = None
) -> DataFrame:
    """Merge events into the page catalogue. ``action`` is ``updated`` only if the title changed."""
    is_title_unchanged = col("page_title").eqNullSafe(col("stored.page_title"))
    action = (
        when(col("stored").isNull(), "inserted")
        .when(is_title_unchanged, "kept")
        .otherwise("updated")
    )
    return PAGES.upsert(stored, events, buckets).select(
        *PAGES.columns, action.alias("action")
    )


def upsert_hourly_stats(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Backfill the stored rollup: recompute every hour that has events and upsert its all-user and bot-only rows."""
    table = SnapshotTable(
        spark,
        f"{resolve_storage_dir(spark, storage)}/merged_hours",
        sort_by=["time_start"],
    )
    stored = table.read_or(read_table(spark, data_dir, "stored_hours"))
    return with_statistics_as_list(
        table.write(upsert_hourly_counts(stored, read_events(spark, data_dir)))
    )


def upsert_hourly_counts(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Upsert recomputed hourly counts into the rollup, replacing all stored rows with the same ``time_start``."""
    columns = ["time_start", "time_end", "bots_only", "statistics"]
    recomputed = pack_hourly_counts(count_by_hour(events)).withColumn(
        "is_new", lit(True)
    )
    combined = recomputed.unionByName(
        stored.select(*columns, lit(False).alias("is_new"))
    )
    hour_window = Window.partitionBy("time_start")
    flagged = combined.withColumns(
        {
            "has_new": bool_or("is_new").over(hour_window),
            "all_new": bool_and("is_new").over(hour_window),
        }
    )
    action = (
        when(~col("is_new"), "kept")
        .when(col("all_new"), "inserted")
        .otherwise("replaced")
    )
    return flagged.filter(col("is_new") | ~col("has_new")).select(
        *columns, action.alias("action")
    )


def unnest_stored_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the stored domain-to-count maps into rows, with total and bot counts in separate columns."""
    return unpack_hourly_counts(read_table(spark, data_dir, "stored_hours"))


def encode_flat_events(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Re-encode all decoded events, valid or not, as unkeyed records to replay onto the flat topic."""
    records = to_topic_records(encode_flat(read_table(spark, data_dir, "page_events")))
    written = SnapshotTable(
        spark, f"{resolve_storage_dir(spark, storage)}/flat_records"
    ).write(records)
    return written.select(
        "seq", col("record_key").cast("string"), col("payload").cast("string")
    )
