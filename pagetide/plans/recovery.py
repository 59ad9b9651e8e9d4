"""Jobs for migrating from a legacy system: recover rejected events and measure data loss in its rollup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, coalesce, col, lag, struct, when

from pagetide.functions.times import HOUR, floor_to_hour
from pagetide.operators.joins import prefilter_by_keys
from pagetide.operators.keyed import sum_by_key
from pagetide.operators.ordered import (
    SLICE_COLUMN,
    as_of_join,
    running_last,
    with_running_aggregates,
    with_range_slice,
)
from pagetide.schemas import EVENT_COLUMNS
from pagetide.session import truncate_lineage, resolve_storage_dir
from pagetide.sources.inputs import read_events, read_table
from pagetide.sources.tables import SnapshotTable
from pagetide.sources.topics import to_topic_records
from pagetide.transforms.events import encode_flat, is_complete, is_registered
from pagetide.transforms.rollups import pack_hourly_counts, page_and_bot_count_aggs
from pagetide.transforms.views import PAGES


def recover_incomplete_events(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Impute missing event fields from earlier events and the stored tables, so the events can be replayed.

    Events flagged as ``recovered`` are written as flat records to ``<storage>/replay``. The rest
    are written unchanged to ``<storage>/unrecovered``.
    """
    storage = resolve_storage_dir(spark, storage)
    events = read_table(spark, data_dir, "page_events")
    stored_tables = (
        read_table(spark, data_dir, name) for name in ("stored_users", "stored_pages")
    )
    imputed = truncate_lineage(impute_missing_fields(events, *stored_tables))
    SnapshotTable(spark, f"{storage}/replay").write(
        to_topic_records(encode_flat(imputed.filter("recovered")))
    )
    unrecovered = events.filter(~is_complete()).join(
        imputed.filter(~col("recovered")), "seq", "left_semi"
    )
    SnapshotTable(spark, f"{storage}/unrecovered").write(unrecovered)
    return imputed


def impute_missing_fields(
    events: DataFrame, stored_users: DataFrame, stored_pages: DataFrame
) -> DataFrame:
    """Return the incomplete events, with missing fields imputed from the data available when they arrived.

    A missing event time defaults to the arrival time. User names and bot flags are forward-filled per
    user (except user 0), and titles per page. The stored tables are the final fallback.
    """
    incomplete = truncate_lineage(events.filter(~is_complete()))
    incomplete = _forward_fill(
        incomplete,
        events.filter(is_registered()),
        ["user_id"],
        ["user_name", "user_is_bot"],
    )
    incomplete = _forward_fill(incomplete, events, PAGES.keys, ["page_title"])
    stored_names = stored_users.filter(is_registered()).select(
        "user_id", col("user_name").alias("stored_name")
    )
    stored_titles = stored_pages.select(
        *PAGES.keys, col("page_title").alias("stored_title")
    )
    for keys, lookup in (
        (["user_id"], stored_names),
        (list(PAGES.keys), stored_titles),
    ):
        incomplete = incomplete.join(
            prefilter_by_keys(lookup, incomplete.select(*keys), keys), keys, "left"
        )
    fallbacks = {
        "event_time": "broker_time",
        "user_name": "stored_name",
        "page_title": "stored_title",
    }
    imputed = incomplete.withColumns(
        {name: coalesce(name, fallback) for name, fallback in fallbacks.items()}
    )
    return imputed.select("seq", *EVENT_COLUMNS, is_complete().alias("recovered"))


def replay_hour_change_rollup(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Simulate a rollup that flushes whenever the event hour changes, and count reported, stranded and lost pages.

    A run is a sequence of consecutive events in the same hour. The writer keys each run by its hour
    and the next run's hour, overwriting any earlier run with that key, and never flushes the last run.
    Reports read only spans of exactly one hour, so other spans are stranded (stored but never read).
    The runs that would be retained are written to ``<storage>/replayed_hours``.
    """
    runs = truncate_lineage(count_hour_runs(read_events(spark, data_dir)))
    span_keys = ["time_start", "time_end"]
    latest_runs = runs.groupBy(*span_keys).agg(F.max("ended_by").alias("survivor"))
    runs = runs.join(latest_runs, span_keys, "left")
    is_retained = col("survivor").isNotNull() & (col("ended_by") == col("survivor"))
    SnapshotTable(spark, f"{resolve_storage_dir(spark, storage)}/replayed_hours").write(
        pack_hourly_counts(runs.filter(is_retained))
    )
    is_reported = is_retained & (col("time_end") == col("time_start") + HOUR)

    def sum_if(count_column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(count_column)).otherwise(0))

    return runs.groupBy("time_start", "domain").agg(
        F.sum("page_count").alias("page_count"),
        F.sum("bot_count").alias("bot_count"),
        sum_if("page_count", is_reported).alias("reported_count"),
        sum_if("bot_count", is_reported).alias("reported_bots"),
        sum_if("page_count", is_retained & ~is_reported).alias("stranded_count"),
        sum_if("page_count", ~is_retained).alias("lost_count"),
    )


def count_hour_runs(events: DataFrame) -> DataFrame:
    """Count pages per run and domain, with the next event's hour (``time_end``) and ``seq`` (``ended_by``).

    Events are sorted once and pre-aggregated within each range slice, so only the resulting run
    segments need to be merged across slices.
    """
    hourly_events = events.select(
        "seq", floor_to_hour("event_time").alias("time_start"), "domain", "user_is_bot"
    )
    slice_window = Window.partitionBy(SLICE_COLUMN).orderBy("seq")
    is_segment_start = ~col("time_start").eqNullSafe(
        lag("time_start").over(slice_window)
    )
    sliced = with_range_slice(hourly_events, [], ["seq"]).withColumn(
        "opened_by", when(is_segment_start, col("seq"))
    )
    by_segment = sliced.withColumn(
        "seq", F.max("opened_by").over(slice_window)
    ).groupBy(SLICE_COLUMN, "seq", "time_start", "domain")
    segment_counts = truncate_lineage(by_segment.agg(*page_and_bot_count_aggs()))
    segments = segment_counts.select("seq", "time_start").distinct()
    with_previous_hour = with_running_aggregates(
        segments, [], ["seq"], previous=running_last("time_start")
    )
    run_boundary = struct(
        col("time_start").alias("time_end"), col("seq").alias("ended_by")
    )
    with_boundaries = with_previous_hour.withColumns(
        {
            "opening": when(col("time_start") != col("previous"), run_boundary),
            "reversed": bitwise_not("seq"),
        }
    )
    with_next_run = with_running_aggregates(
        with_boundaries, [], ["reversed"], next_run=running_last("opening")
    )
    run_keys = ["time_start", "time_end", "ended_by", "domain"]
    counts_with_run_end = segment_counts.join(
        with_next_run.select("seq", "next_run.*"), "seq"
    )
    return sum_by_key(
        counts_with_run_end.select(*run_keys, "page_count", "bot_count"), run_keys
    )


def _forward_fill(
    incomplete: DataFrame, events: DataFrame, keys: Sequence[str], fields: Sequence[str]
) -> DataFrame:
    """Fill each field with the last earlier non-null value for its key. Only keys in ``incomplete`` are sorted."""
    order_columns = {"time": col("seq"), "id": col("seq")}
    history = prefilter_by_keys(
        events.select("seq", *keys, *fields).dropna(subset=list(keys)),
        incomplete.select(*keys),
        keys,
    )
    last_value_aggs = {f"known_{name}": running_last(name) for name in fields}
    joined = as_of_join(
        incomplete.withColumns(order_columns),
        history.withColumns(order_columns),
        keys,
        **last_value_aggs,
    )
    return joined.withColumns(
        {name: coalesce(name, f"known_{name}") for name in fields}
    ).select(*incomplete.columns)
