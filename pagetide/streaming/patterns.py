"""Streaming jobs that detect event-time patterns: sessions, inactivity gaps, bursts and talk page pairs.

Late events are applied in event-time order and correct the stored results, however late they arrive.
"""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    flatten,
    lead,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from pagetide.functions.times import HOUR, floor_time, millis_between
from pagetide.functions.titles import is_talk_page, subject_title
from pagetide.operators.joins import MAX_BROADCAST_ROWS, prefilter_by_keys
from pagetide.operators.keyed import (
    SIGN_COLUMN,
    compute_signed_diff,
    latest_by_key,
    net_changes,
)
from pagetide.operators.ordered import as_of_join, running_last
from pagetide.schemas import ANONYMOUS_USER_ID
from pagetide.session import truncate_lineage, run_concurrently
from pagetide.sources.inputs import stream_events
from pagetide.sources.tables import BatchTable, RunningTotalsTable
from pagetide.streaming.history import AffectedHours, max_time_literal
from pagetide.streaming.runner import AVAILABLE_NOW, TriggerConfig, TableBackedJob
from pagetide.streaming.store import EventLog
from pagetide.transforms.events import is_human, is_registered
from pagetide.transforms.rollups import page_and_bot_count_aggs

SESSION_GAP = timedelta(minutes=30)
SILENCE_THRESHOLD = HOUR
BURST_WINDOW = timedelta(minutes=5)
BURST_MIN_PAGES = 8
TALK_PAGE_WINDOW = HOUR


def stream_user_sessions(
    spark: SparkSession,
    data_dir: str,
    storage: str | None = None,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize the stream of page creation events for each registered user."""
    return (
        UserSessionizer(spark, storage)
        .run(
            stream_events(spark, data_dir, trigger_config.files_per_batch),
            trigger_config,
        )
        .read()
    )


class UserSessionizer(TableBackedJob):
    """Builds sessions that end after more than ``gap`` of inactivity. The session table is the only state.

    Spark's ``session_window`` would require a watermark and send all of a user's events through one task.
    Instead, events are pre-aggregated into one partial session per user, domain and ``gap``-sized time bucket.
    """

    name = "user_sessions"

    def __init__(
        self,
        spark: SparkSession,
        storage: str | None = None,
        gap: timedelta = SESSION_GAP,
    ):
        super().__init__(spark, storage)
        self.gap = gap
        path = f"{self.storage}/sessions"
        self.sessions = BatchTable(
            spark, path, merge=net_changes, sort_by=["session_end"]
        ).create(
            "user_id bigint, session_start timestamp, session_end timestamp, page_count bigint, bot_count bigint, "
            f"domains array<string>, {SIGN_COLUMN} bigint"
        )

    def start(
        self, stream_df: DataFrame, trigger_config: TriggerConfig = AVAILABLE_NOW
    ):
        """Start the streaming query on events from registered users."""
        events = stream_df.filter(is_registered()).select(
            "user_id", "event_time", "domain", "user_is_bot"
        )
        return super().start(events, trigger_config)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge the batch with its users' nearby sessions, retracting those that were extended or merged."""
        buckets = batch_df.groupBy(
            "user_id", floor_time("event_time", self.gap).alias("stretch"), "domain"
        ).agg(
            F.min("event_time").alias("session_start"),
            F.max("event_time").alias("session_end"),
            *page_and_bot_count_aggs(),
        )
        partial_sessions = buckets.withColumn("domains", array("domain")).drop(
            "stretch", "domain"
        )
        affected_hours = (
            AffectedHours.of(batch_df, self.gap)
            if self.sessions.has_batches(before=batch_id)
            else AffectedHours()
        )
        stored_sessions = self.sessions.read(before=batch_id).filter(
            affected_hours.overlap("session_start", "session_end")
        )
        nearby_sessions = stored_sessions.join(
            batch_df.select("user_id").distinct(), "user_id", "left_semi"
        ).drop(SIGN_COLUMN)
        merged_sessions = self._merge(partial_sessions.unionByName(nearby_sessions))
        self.sessions.append(
            compute_signed_diff(nearby_sessions, merged_sessions), batch_id
        )

    def read(self) -> DataFrame:
        """Return the current sessions, including open ones."""
        sessions = self.sessions.read().withColumn(
            "domain_count", size("domains").cast("bigint")
        )
        return sessions.drop("domains", SIGN_COLUMN)

    def _merge(self, partial_sessions: DataFrame) -> DataFrame:
        user_window = Window.partitionBy("user_id").orderBy("session_start")
        prev_max_end = F.max("session_end").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged_df = partial_sessions.withColumn(
            "opens", col("session_start") > prev_max_end + self.gap
        )
        numbered_df = flagged_df.withColumn(
            "session", count_if("opens").over(user_window)
        )
        sessions = numbered_df.groupBy("user_id", "session").agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("page_count").alias("page_count"),
            F.sum("bot_count").alias("bot_count"),
            sort_array(array_distinct(flatten(collect_set("domains")))).alias(
                "domains"
            ),
        )
        return sessions.drop("session")


def stream_silent_domains(
    spark: SparkSession,
    data_dir: str,
    storage: str | None = None,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Detect when a domain has no page creations for more than an hour, and when activity resumes."""
    return (
        SilentDomainDetector(spark, storage)
        .run(
            stream_events(spark, data_dir, trigger_config.files_per_batch),
            trigger_config,
        )
        .read()
    )


class SilentDomainDetector(TableBackedJob):
    """Detects per-domain inactivity gaps longer than ``silence_threshold``. Ongoing gaps have a null ``resumed_at``.

    Such a gap cannot fit inside a time bucket of that length, so the only state needed is the first and
    last event time of each bucket. State size grows with elapsed time rather than event volume.
    """

    name = "silent_domains"

    def __init__(
        self,
        spark: SparkSession,
        storage: str | None = None,
        silence_threshold: timedelta = SILENCE_THRESHOLD,
    ):
        super().__init__(spark, storage)
        self.silence = silence_threshold
        self.activity = RunningTotalsTable(
            spark, f"{self.storage}/domain_activity", merge=self._stretches
        ).create("domain string, first_time timestamp, last_time timestamp")
        self.silences = RunningTotalsTable(
            spark, f"{self.storage}/silences", merge=net_changes
        ).create(
            f"domain string, silent_from timestamp, resumed_at timestamp, {SIGN_COLUMN} bigint"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the batch's activity, then write changes for gaps that started, ended, split or were filled."""
        intervals = batch_df.select(
            "domain",
            col("event_time").alias("first_time"),
            col("event_time").alias("last_time"),
        )
        self.activity.append(self._stretches(intervals), batch_id)
        activity = self.activity.read(before=batch_id + 1)
        resumed_at = lead("first_time").over(
            Window.partitionBy("domain").orderBy("first_time")
        )
        gaps = activity.select(
            "domain",
            col("last_time").alias("silent_from"),
            resumed_at.alias("resumed_at"),
        )
        gap_end = coalesce("resumed_at", max_time_literal(activity, "last_time"))
        current_gaps = gaps.filter(gap_end > col("silent_from") + self.silence)
        self.silences.append(
            compute_signed_diff(self.read(before=batch_id), current_gaps), batch_id
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Return the detected inactivity gaps, optionally using only batches earlier than ``before``."""
        return self.silences.read(before).drop(SIGN_COLUMN)

    def _stretches(self, intervals: DataFrame) -> DataFrame:
        return intervals.groupBy(
            "domain", floor_time("first_time", self.silence).alias("stretch")
        ).agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
        )


def stream_creation_bursts(
    spark: SparkSession,
    data_dir: str,
    storage: str | None = None,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Alert on accounts that are not flagged as bots but create pages at a bot-like rate."""
    return (
        CreationBurstDetector(spark, storage)
        .run(
            stream_events(spark, data_dir, trigger_config.files_per_batch),
            trigger_config,
        )
        .read()
    )


class CreationBurstDetector(TableBackedJob):
    """Emits one alert per human account and tumbling window with at least ``min_pages`` distinct pages."""

    name = "creation_bursts"
    _WINDOW_KEYS = ("user_id", "time_start")

    def __init__(
        self,
        spark: SparkSession,
        storage: str | None = None,
        window: timedelta = BURST_WINDOW,
        min_pages: int = BURST_MIN_PAGES,
    ):
        super().__init__(spark, storage)
        self.window = window
        self.min_pages = min_pages
        self.log = EventLog(spark, self.storage, "human_pages")
        merge_fn = partial(latest_by_key, keys=self._WINDOW_KEYS, order="batch_id")
        self.alerts = BatchTable(
            spark, f"{self.storage}/burst_alerts", merge=merge_fn
        ).create(
            "user_id bigint, time_start timestamp, user_name string, distinct_pages bigint, batch_id bigint"
        )

    def start(
        self, stream_df: DataFrame, trigger_config: TriggerConfig = AVAILABLE_NOW
    ):
        """Create the event log if it does not exist, then start the streaming query on events from human users."""
        pages = stream_df.filter(is_human()).select(
            "seq", "event_time", "user_id", "user_name", "domain", "page_id"
        )
        self.log.create(pages)
        return super().start(pages, trigger_config)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Recompute the windows affected by the batch. Counts never decrease, so alerts are never retracted."""
        keys = list(self._WINDOW_KEYS)
        time_start = floor_time("event_time", self.window)
        new_events = batch_df.withColumn("time_start", time_start)
        # A window that divides an hour evenly never crosses an hour boundary, so it needs no padding.
        padding = self.window if HOUR % self.window else timedelta(0)
        nearby_events = self.log.near(batch_df, batch_id, padding).withColumn(
            "time_start", time_start
        )
        window_events = new_events.unionByName(
            nearby_events.join(new_events.select(*keys).distinct(), keys, "left_semi")
        )
        pages = window_events.groupBy(*keys, "domain", "page_id").agg(
            F.max(struct("seq", "user_name")).alias("last")
        )
        window_counts = pages.groupBy(*keys).agg(
            F.max("last").alias("last"), count("*").alias("distinct_pages")
        )
        alerts = window_counts.filter(col("distinct_pages") >= self.min_pages).select(
            *keys,
            "last.user_name",
            "distinct_pages",
            lit(batch_id).cast("bigint").alias("batch_id"),
        )
        run_concurrently(
            self.spark,
            partial(self.alerts.append, alerts, batch_id),
            partial(self.log.write, batch_df, batch_id),
        )

    def read(self) -> DataFrame:
        """Return the current alerts."""
        return self.alerts.read().drop("batch_id")


def stream_talk_page_pairs(
    spark: SparkSession,
    data_dir: str,
    storage: str | None = None,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Match each new talk page to its subject page, if the subject was created within the preceding hour."""
    return (
        TalkPageMatcher(spark, storage)
        .run(
            stream_events(spark, data_dir, trigger_config.files_per_batch),
            trigger_config,
        )
        .read()
    )


class TalkPageMatcher(TableBackedJob):
    """Matches each talk page to the latest subject page created up to ``lookback`` earlier, in any arrival order.

    Each batch stores the best match it found for every affected talk page. Reads keep the best match
    across all batches, so a late-arriving subject page replaces an older or missing match.
    """

    name = "talk_page_pairs"
    _TITLE_KEYS = ["domain", "title"]

    def __init__(
        self,
        spark: SparkSession,
        storage: str | None = None,
        lookback: timedelta = TALK_PAGE_WINDOW,
    ):
        super().__init__(spark, storage)
        self.wait = lookback
        self.log = EventLog(spark, self.storage, "titles")
        merge_fn = partial(
            latest_by_key,
            keys=["talk_seq"],
            order=struct("subject_time", "subject_seq"),
        )
        self.pairs = BatchTable(
            spark, f"{self.storage}/talk_pairs", merge=merge_fn
        ).create(
            "talk_seq bigint, domain string, talk_page_id bigint, subject_page_id bigint, wait_ms bigint, "
            "same_user boolean, subject_time timestamp, subject_seq bigint"
        )

    def start(
        self, stream_df: DataFrame, trigger_config: TriggerConfig = AVAILABLE_NOW
    ):
        """Create the event log if it does not exist, then start the streaming query."""
        pages = stream_df.select(
            "seq", "event_time", "domain", "user_id", "page_id", "page_title"
        )
        self.log.create(pages)
        return super().start(pages, trigger_config)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Match the new talk pages, and rematch stored ones whose subject title appears in the batch."""
        keys = self._TITLE_KEYS
        # Each use of a micro-batch rereads all its columns. The logged copy supports column pruning and filter pushdown.
        self.log.write(batch_df, batch_id)
        new_events = self.log.written(batch_id)
        prior_events = self.log.near(new_events, batch_id, self.wait)
        talk_pages = truncate_lineage(
            self._talks(new_events).unionByName(
                prefilter_by_keys(
                    self._talks(prior_events), self._subjects(new_events), keys
                )
            )
        )
        pages = self._subjects(new_events.unionByName(prior_events))
        titles = talk_pages.select(*keys).distinct()
        # The talk page count is an upper bound on the title count, so only count titles above the broadcast limit.
        talk_count = talk_pages.count()
        subject_pages = prefilter_by_keys(
            pages,
            titles,
            keys,
            row_count=(
                talk_count if talk_count <= MAX_BROADCAST_ROWS else titles.count()
            ),
        )
        # Matching scans its input twice. Materializing is worthwhile for the small prefiltered set, but not for all pages.
        self.pairs.append(
            self._match(
                talk_pages,
                pages if subject_pages is pages else truncate_lineage(subject_pages),
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return every talk page processed so far with its subject page, or nulls if unmatched."""
        return self.pairs.read().drop("subject_time", "subject_seq")

    def _match(self, talk_pages: DataFrame, subject_pages: DataFrame) -> DataFrame:
        latest_subject = running_last(struct("time", "id", "page_id", "user_id"))
        joined_df = as_of_join(
            talk_pages, subject_pages, self._TITLE_KEYS, subject=latest_subject
        )
        within_lookback = col("subject.time") >= col("time") - self.wait
        pairs_df = joined_df.withColumn(
            "subject", when(within_lookback, col("subject"))
        )
        same_user = (col("subject.user_id") == col("user_id")) & (
            col("subject.user_id") != ANONYMOUS_USER_ID
        )
        return pairs_df.select(
            col("id").alias("talk_seq"),
            "domain",
            col("page_id").alias("talk_page_id"),
            col("subject.page_id").alias("subject_page_id"),
            millis_between("subject.time", "time").alias("wait_ms"),
            same_user.alias("same_user"),
            col("subject.time").alias("subject_time"),
            col("subject.id").alias("subject_seq"),
        )

    @staticmethod
    def _subjects(events: DataFrame) -> DataFrame:
        column_mapping = {"page_title": "title", "event_time": "time", "seq": "id"}
        return events.withColumnsRenamed(column_mapping).select(
            "domain", "title", "time", "id", "page_id", "user_id"
        )

    @classmethod
    def _talks(cls, events: DataFrame) -> DataFrame:
        title = col("title")
        return (
            cls._subjects(events)
            .filter(is_talk_page(title))
            .withColumn("title", subject_title(title))
        )
