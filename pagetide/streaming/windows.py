"""Windowed streaming jobs: closed hourly windows, late-event detection and rolling reports."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, unix_micros, window

from pagetide.functions.times import HOUR, floor_to_hour
from pagetide.operators.joins import broadcast_if_small
from pagetide.operators.keyed import sum_by_key
from pagetide.operators.ordered import as_of_join, running_max, running_min
from pagetide.operators.ranking import top_k
from pagetide.session import truncate_lineage, resolve_storage_dir
from pagetide.sources.files import HadoopDirectory
from pagetide.sources.inputs import SOURCE_FILE_COLUMN, stream_backlog, stream_events
from pagetide.sources.tables import BatchTable, SnapshotTable
from pagetide.streaming.backlog import Backlog
from pagetide.streaming.counts import StreamMetricsRecorder, observe_counts
from pagetide.streaming.history import MaxEventTimeTracker
from pagetide.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    TableBackedJob,
    start,
    await_any_termination,
)
from pagetide.transforms import reports
from pagetide.transforms.events import filter_complete_events
from pagetide.transforms.rollups import (
    ALLOWED_LATENESS,
    HOUR_KEYS,
    count_by_hour,
    page_and_bot_count_aggs,
)

# Spark's watermark starts at the Unix epoch and would silently drop older events, so shift timestamps past it.
_EPOCH_SHIFT = timedelta(days=720_000)


def stream_closed_hours(
    spark: SparkSession,
    data_dir: str,
    storage: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Emit each hour's final domain counts once, ten minutes after the hour ends, with bounded state.

    Pending files are first ordered by ``seq`` so that no window closes before its on-time events are processed.
    """
    storage = resolve_storage_dir(spark, storage)
    output_dir = HadoopDirectory(spark, f"{storage}/closed_hours")
    output_dir.create()

    def write_closed_hours(ordered_events: DataFrame) -> None:
        hourly_df = closed_hours(
            observe_counts(ordered_events, "closed_hours", events=lit(True))
        )
        writer = (
            hourly_df.writeStream.outputMode("append")
            .format("parquet")
            .option("path", output_dir.path)
        )
        await_any_termination(
            start(writer, f"{storage}/checkpoints/closed_hours"),
            counts=StreamMetricsRecorder(spark, storage),
        )

    events = _stream_event_backlog(
        spark, data_dir, "event_time", "domain", "user_is_bot"
    )
    Backlog(spark, storage, "closed_hours", write_closed_hours).run(events, pace)
    return spark.read.schema(closed_hours(events).schema).parquet(output_dir.path)


def closed_hours(
    events: DataFrame, allowed_lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Aggregate hourly counts with a watermark. Spark keeps state only for open hours and drops events for closed ones."""
    counts_df = (
        events.withColumn("shifted_time", col("event_time") + _EPOCH_SHIFT)
        .withWatermark(
            "shifted_time", f"{int(allowed_lateness.total_seconds())} seconds"
        )
        .groupBy(window("shifted_time", "1 hour"), "domain")
        .agg(*page_and_bot_count_aggs())
    )
    window_bounds = (
        (col(f"window.{bound}") - _EPOCH_SHIFT).alias(f"time_{bound}")
        for bound in ("start", "end")
    )
    return counts_df.select(*window_bounds, "domain", "page_count", "bot_count")


def stream_late_events(
    spark: SparkSession,
    data_dir: str,
    storage: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Route events that arrive after their hourly window has closed to a side table for reprocessing.

    Pending files are first ordered by ``seq``, so the result does not depend on their number or order.
    """
    job = LateEventDetector(spark, storage)
    Backlog(spark, job.storage, job.name, job.run).run(
        _stream_event_backlog(spark, data_dir, "domain", "event_time"), pace
    )
    return job.read()


def _stream_event_backlog(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return filter_complete_events(
        stream_backlog(spark, data_dir, "page_events")
    ).select(SOURCE_FILE_COLUMN, "seq", *columns)


class LateEventDetector(TableBackedJob):
    """Detects events whose hourly window was closed by an earlier arrival. Batches must arrive in ``seq`` order.

    Spark's watermark advances only between micro-batches. Here ``frontier``, the maximum event time seen
    so far, is updated per event, so the result does not depend on batch boundaries.
    """

    name = "late_events"

    def __init__(
        self,
        spark: SparkSession,
        storage: str | None = None,
        allowed_lateness: timedelta = ALLOWED_LATENESS,
    ):
        super().__init__(spark, storage)
        self.lateness = allowed_lateness
        self.clock = MaxEventTimeTracker(spark, f"{self.storage}/late_events_clock")
        self.late = BatchTable(spark, f"{self.storage}/late_events").create(
            "seq bigint, domain string, event_time timestamp, time_start timestamp, frontier timestamp"
        )

    def start(self, stream_df: DataFrame, pace: TriggerConfig = AVAILABLE_NOW):
        """Start the streaming query on the required event columns."""
        return super().start(stream_df.select("seq", "domain", "event_time"), pace)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Flag late events using each hour's closing ``seq``, so only late events are sorted to compute ``frontier``."""
        max_event_time = self.clock.time(before=batch_id)
        # Among events with the same timestamp, only the first to arrive can close an hour or advance the frontier.
        first_arrivals_df = truncate_lineage(
            batch_df.groupBy("event_time").agg(F.min("seq").alias("seq"))
        )
        closing_seqs_df = broadcast_if_small(self._closings(first_arrivals_df))
        events = batch_df.withColumn("time_start", floor_to_hour("event_time")).join(
            closing_seqs_df, "time_start"
        )
        flagged_df = events.withColumn(
            "is_late",
            (col("seq") > col("closed_by")) | (max_event_time >= self._deadline()),
        )
        with self.counting(
            flagged_df, batch_id, events=lit(True), late=col("is_late")
        ) as flagged_df:
            order_cols = {"time": col("seq"), "id": col("seq")}
            join_inputs = (
                df.withColumns(order_cols)
                for df in (flagged_df.filter("is_late"), first_arrivals_df)
            )
            late_df = as_of_join(*join_inputs, [], frontier=running_max("event_time"))
            self.late.append(
                late_df.withColumn("frontier", greatest("frontier", max_event_time)),
                batch_id,
            )
        self.clock.advance(first_arrivals_df, batch_id)

    def read(self) -> DataFrame:
        """Return the late events detected so far."""
        return self.late.read()

    def _deadline(self) -> Column:
        return col("time_start") + (HOUR + self.lateness)

    def _closings(self, first_arrivals_df: DataFrame) -> DataFrame:
        """Return each hour with ``closed_by``, the lowest ``seq`` whose event time is at or after the hour's deadline."""
        hours_df = first_arrivals_df.select(
            floor_to_hour("event_time").alias("time_start")
        ).distinct()
        # Negate the timestamps so that the as-of join looks forward instead of backward.
        deadlines_df = hours_df.withColumns(
            {"time": -unix_micros(self._deadline()), "id": lit(0)}
        )
        arrivals_df = first_arrivals_df.withColumns(
            {"time": -unix_micros("event_time"), "id": lit(0)}
        )
        closing_seqs_df = as_of_join(
            deadlines_df, arrivals_df, [], closed_by=running_min("seq")
        )
        return truncate_lineage(closing_seqs_df.select("time_start", "closed_by"))


def stream_sliding_bot_pages(
    spark: SparkSession,
    data_dir: str,
    storage: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally maintain the six-hour bot report for every hour from the event stream."""
    return (
        SlidingBotPages(spark, storage)
        .run(stream_events(spark, data_dir, pace.files_per_batch), pace)
        .read()
    )


class SlidingBotPages(TableBackedJob):
    """Counts bot-created pages per domain in six-hour windows that slide hourly. Late events are never dropped."""

    name = "sliding_bot_pages"

    def __init__(
        self,
        spark: SparkSession,
        storage: str | None = None,
        hours: int = reports.REPORT_HOURS,
    ):
        super().__init__(spark, storage)
        self.hours = hours
        self.windows = BatchTable(
            spark,
            f"{self.storage}/bot_windows",
            merge=partial(sum_by_key, keys=HOUR_KEYS),
            sort_by=HOUR_KEYS,
        ).create(
            "time_start timestamp, time_end timestamp, domain string, created_by_bots bigint"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Pre-aggregate by hour so that counts, rather than raw events, are replicated across overlapping windows."""
        hourly_df = count_by_hour(batch_df.filter("user_is_bot"))
        grouped = hourly_df.groupBy(
            window("time_start", f"{self.hours} hours", "1 hour"), "domain"
        )
        increments_df = grouped.agg(
            F.sum("bot_count").alias("created_by_bots")
        ).withColumns(
            {"time_start": col("window.start"), "time_end": col("window.end")}
        )
        self.windows.append(increments_df, batch_id)

    def read(self) -> DataFrame:
        """Return the count for each window and domain."""
        return self.windows.read()


def stream_top_users(
    spark: SparkSession,
    data_dir: str,
    storage: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally maintain the top-20 user report, using the maximum event time as the report time."""
    return (
        TopUsers(spark, storage)
        .run(stream_events(spark, data_dir, pace.files_per_batch), pace)
        .read()
    )


class TopUsers(TableBackedJob):
    """Refreshes the user ranking after every micro-batch from per-user hourly counts."""

    name = "top_users"

    def __init__(
        self,
        spark: SparkSession,
        storage: str | None = None,
        k: int = reports.TOP_USERS_LIMIT,
    ):
        super().__init__(spark, storage)
        self.k = k
        self.clock = MaxEventTimeTracker(spark, f"{self.storage}/top_users_clock")
        self.hours = BatchTable(
            spark, f"{self.storage}/user_hours", sort_by=["time_start"]
        ).create(
            "time_start timestamp, on_the_hour boolean, user_id bigint, user_name string, seq bigint, page_count bigint"
        )
        self.report = SnapshotTable(spark, f"{self.storage}/top_users").create(
            "position int, user_id bigint, user_name string, time_start timestamp, time_end timestamp, "
            "page_count bigint"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Advance the maximum event time, append the batch's counts and rank users over the current report window."""
        self.clock.advance(batch_df, batch_id)
        window_start, window_end = reports.report_window(
            self.clock.time(batch_id + 1), lag_hours=reports.TOP_USERS_LAG_HOURS
        )
        # The maximum event time never decreases, so events before the window start can never count again.
        self.hours.append(
            reports.user_hours(batch_df.filter(col("event_time") >= window_start)),
            batch_id,
        )
        hour = col("time_start")
        in_window_df = self.hours.read().filter(
            hour.between(window_start, window_end)
            & ((hour < window_end) | col("on_the_hour"))
        )
        ranked_df = top_k(
            reports.merge_user_hours(in_window_df), reports.user_ranking_order(), self.k
        )
        report_df = ranked_df.withColumns(
            {"time_start": window_start, "time_end": window_end}
        )
        self.report.write(report_df.select(*self.report.schema.names), version=batch_id)

    def read(self) -> DataFrame:
        """Return the current report."""
        return self.report.read()
