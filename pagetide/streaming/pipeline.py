"""The ingest pipeline: feed -> raw topic -> flat topic -> event store -> reports.

``Publisher`` and the ``start_`` functions start a single stage on any topics, and ``flatten_topic`` and
``consume_topic`` run a single stage until it terminates. The remaining jobs run stages over a data
directory, using directories under ``storage`` as topics. A stage's checkpoint name is derived from its
topic identities, so any command that reruns it on the same storage processes only new input.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timezone
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from pagetide.functions.times import timestamp_literal
from pagetide.operators.keyed import sum_by_key
from pagetide.schemas import EVENT_COLUMNS
from pagetide.session import run_concurrently, resolve_storage_dir
from pagetide.sources.inputs import read_table, stream_events, stream_table
from pagetide.sources.tables import SnapshotTable
from pagetide.sources.topics import FolderTopic, Topic, subscribe
from pagetide.streaming.counts import StreamMetricsRecorder, observe_counts
from pagetide.streaming.history import max_time_literal
from pagetide.streaming.publisher import Publisher
from pagetide.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    TableBackedJob,
    run_stages,
    start,
    await_any_termination,
)
from pagetide.streaming.store import (
    BOOTSTRAP_TABLES,
    Consumer,
    EventLog,
    EventStore,
    HourlyCounts,
    HourlyStats,
    KeyedTables,
    StoreComponent,
)
from pagetide.transforms import reports
from pagetide.transforms.arrival import with_topic_seq
from pagetide.transforms.events import decode_flat, decode_raw, encode_flat
from pagetide.transforms.feed import FEED_SEQ_TYPE, extract_feed_messages
from pagetide.transforms.reports import DEFAULT_REPORT_TIME, Moment
from pagetide.transforms.rollups import (
    HOUR_KEYS,
    repair_hourly_counts,
    with_statistics_as_list,
)

# Default arrival-time cutoff for the first run of the restart simulation.
DEFAULT_STOP_TIME = datetime(2024, 1, 24, 12, 30, tzinfo=timezone.utc)


def start_flattening(
    spark: SparkSession,
    raw_topic: Topic,
    flat_topic: Topic,
    storage: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a query that flattens and publishes every raw record. Invalid records are left for the consumer to filter."""
    stream_name = (
        f"flatten-{subscribe(spark, raw_topic, storage)}-{flat_topic.identity(spark)}"
    )
    flat_topic.claim(spark, checkpoint := f"{storage}/checkpoints/{stream_name}")
    is_complete = col("reason").isNull()
    decoded_df = observe_counts(
        decode_raw(raw_topic.stream(spark)),
        stream_name,
        complete=is_complete,
        incomplete=~is_complete,
    )
    return start(flat_topic.writer(encode_flat(decoded_df)), checkpoint, pace)


def start_consuming(
    spark: SparkSession,
    flat_topic: Topic,
    storage: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    adopt_from: str | None = None,
) -> StreamingQuery:
    """Start a query that writes flat records to every component of the event store.

    A new store can be bootstrapped from a legacy system's ``stored_`` tables in the data directory ``adopt_from``.
    """
    store = EventStore(spark, storage)
    records_df = flat_topic.stream(spark)
    consumer = Consumer(
        spark, storage, decode_flat, store.parts, subscribe(spark, flat_topic, storage)
    )
    if adopt_from is not None:
        consumer.create(decode_flat(records_df))
        for name, source_table in BOOTSTRAP_TABLES.items():
            store.keyed.adopt(name, read_table(spark, adopt_from, source_table))
        store.hourly.adopt(
            repair_hourly_counts(read_table(spark, adopt_from, "stored_hours"))
        )
    return consumer.start(records_df, pace)


def flatten_topic(
    spark: SparkSession,
    raw_topic: Topic,
    flat_topic: Topic,
    storage: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Run only the flattening stage, checkpointing progress for this pair of topics under ``storage``."""
    await_any_termination(
        start_flattening(spark, raw_topic, flat_topic, storage, pace),
        counts=StreamMetricsRecorder(spark, storage),
    )


def consume_topic(
    spark: SparkSession,
    flat_topic: Topic,
    storage: str,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Run only the consumer. A store can consume several topics sequentially, with a checkpoint for each."""
    await_any_termination(start_consuming(spark, flat_topic, storage, pace))


def run_application(
    captures: DataFrame,
    storage: str,
    pace: TriggerConfig = AVAILABLE_NOW,
    topics: tuple[Topic, Topic] | None = None,
    adopt_from: str | None = None,
) -> None:
    """Run all three stages, from a stream of feed captures to the event store.

    ``topics`` holds the raw and flat topics; both default to directories under ``storage``.
    """
    spark = captures.sparkSession
    default_topics = (
        FolderTopic(f"{storage}/{name}_topic", FEED_SEQ_TYPE, pace.files_per_batch)
        for name in ("raw", "flat")
    )
    raw_topic, flat_topic = topics or default_topics
    run_stages(
        pace,
        lambda: Publisher(spark, storage, raw_topic).start(captures, pace),
        lambda: start_flattening(spark, raw_topic, flat_topic, storage, pace),
        lambda: start_consuming(spark, flat_topic, storage, pace, adopt_from),
        counts=StreamMetricsRecorder(spark, storage),
    )


def publish_feed_messages(
    spark: SparkSession,
    data_dir: str,
    storage: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Read captured feeds and publish every JSON message to the raw topic."""
    topic, _ = _publish_captures(spark, data_dir, storage, pace)
    return topic.read(spark).select("seq.*", col("payload").cast("string"))


def stream_producer_log(
    spark: SparkSession,
    data_dir: str,
    storage: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Publish the feed and return a log marking every message as sent or skipped, so none is silently dropped.

    The persisted log also includes the ``reason`` for each skipped message.
    """
    _, publisher = _publish_captures(spark, data_dir, storage, pace)
    return publisher.log.read().drop("reason")


def flatten_raw_topic(
    spark: SparkSession,
    data_dir: str,
    storage: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Flatten raw nested records into seven-field records and return them as read back from the flat topic."""
    storage = resolve_storage_dir(spark, storage)
    flat_topic = FolderTopic(f"{storage}/flat_topic")
    flatten_topic(
        spark,
        _open_recorded_topic(data_dir, "raw_topic", pace),
        flat_topic,
        storage,
        pace,
    )
    return decode_flat(flat_topic.read(spark)).select("seq", *EVENT_COLUMNS)


def consume_into_keyed_tables(
    spark: SparkSession,
    data_dir: str,
    storage: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Consume the flat topic and upsert every valid event into the five keyed tables."""
    storage = resolve_storage_dir(spark, storage)
    tables = KeyedTables(spark, storage)
    await_any_termination(
        _start_consumer(
            spark,
            _open_recorded_topic(data_dir, "flat_topic", pace),
            decode_flat,
            [tables],
            storage,
            pace,
        )
    )
    return tables.read_all()


def consume_topics_in_turn(
    spark: SparkSession,
    data_dir: str,
    storage: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Consume the flat topic, then the flattened raw topic, into one store and return the resulting keyed rows.

    The topics have independent sequence numbers. If both write the same key, the second topic takes precedence.
    """
    storage = resolve_storage_dir(spark, storage)
    pace = TriggerConfig(files_per_batch=files_per_batch)
    tables = KeyedTables(spark, storage)
    flattened_topic = FolderTopic(
        f"{storage}/flat_topic", files_per_batch=files_per_batch
    )
    flatten_topic(
        spark,
        _open_recorded_topic(data_dir, "raw_topic", pace),
        flattened_topic,
        storage,
    )
    for topic in (_open_recorded_topic(data_dir, "flat_topic", pace), flattened_topic):
        await_any_termination(
            _start_consumer(spark, topic, decode_flat, [tables], storage, pace)
        )
    return tables.read_all()


def consume_into_hourly_stats(
    spark: SparkSession,
    data_dir: str,
    storage: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Consume the flat topic and store total and bot counts per domain for each completed hour."""
    storage = resolve_storage_dir(spark, storage)
    stats = HourlyStats(spark, storage)
    await_any_termination(
        _start_consumer(
            spark,
            _open_recorded_topic(data_dir, "flat_topic", pace),
            decode_flat,
            [stats],
            storage,
            pace,
        )
    )
    return with_statistics_as_list(stats.read())


def ingest_event_log(
    spark: SparkSession,
    data_dir: str,
    storage: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Parse and validate the raw topic into the date-partitioned event log, quarantining invalid records."""
    storage = resolve_storage_dir(spark, storage)
    event_log = EventLog(spark, storage)
    await_any_termination(
        _start_consumer(
            spark,
            _open_recorded_topic(data_dir, "raw_topic", pace),
            decode_raw,
            [event_log],
            storage,
            pace,
        )
    )
    return with_topic_seq(event_log.read())


def adopt_stored_tables(
    spark: SparkSession,
    data_dir: str,
    storage: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Bootstrap an event store from a legacy system's tables, consume the flat topic, and return the keyed rows.

    The legacy rollup is repaired during import, so hourly reports also cover the period before the migration.
    """
    storage = resolve_storage_dir(spark, storage)
    await_any_termination(
        start_consuming(
            spark,
            _open_recorded_topic(data_dir, "flat_topic", pace),
            storage,
            pace,
            adopt_from=data_dir,
        )
    )
    return KeyedTables(spark, storage).read_all()


def compact_keyed_tables(
    spark: SparkSession,
    data_dir: str,
    storage: str | None = None,
    buckets: int | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Bootstrap bucketed tables from the legacy ones, merge in the flat topic's batches, and return the keyed rows.

    The bootstrap rows are shuffled once. Later merges, including those in subsequent calls, shuffle only new batches.
    """
    storage = resolve_storage_dir(spark, storage)
    tables = KeyedTables(spark, storage)
    topic = _open_recorded_topic(
        data_dir, "flat_topic", TriggerConfig(None, files_per_batch)
    )
    consumer = Consumer(
        spark, storage, decode_flat, [tables], subscribe(spark, topic, storage)
    )
    consumer.create(decode_flat(records_df := topic.stream(spark)))
    bootstrap_dfs = {
        name: read_table(spark, data_dir, source_table)
        for name, source_table in BOOTSTRAP_TABLES.items()
    }
    run_concurrently(
        spark, *(partial(tables.adopt, name, df) for name, df in bootstrap_dfs.items())
    )
    tables.compact(buckets)
    consumer.run(records_df)
    tables.compact(buckets)
    return tables.read_all()


def feed_to_stream_counts(
    spark: SparkSession,
    data_dir: str,
    storage: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Run all three streams and return their total record counts, showing at which stage records are dropped."""
    storage = resolve_storage_dir(spark, storage)
    run_application(
        stream_table(spark, data_dir, "feed_captures", pace.files_per_batch),
        storage,
        pace,
    )
    return StreamMetricsRecorder(spark, storage).totals().filter(col("count") > 0)


def feed_to_audited_store(
    spark: SparkSession,
    data_dir: str,
    storage: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Run all three streams from the feed to the event store, and reconcile each stored table against the event log."""
    storage = resolve_storage_dir(spark, storage)
    run_application(
        stream_table(spark, data_dir, "feed_captures", pace.files_per_batch),
        storage,
        pace,
    )
    return EventStore(spark, storage).audit()


def feed_to_domain_statistics(
    spark: SparkSession,
    data_dir: str,
    storage: str | None = None,
    as_of: Moment = DEFAULT_REPORT_TIME,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Run the whole application as one stream, from feed captures to the six-hour domain report."""
    storage = resolve_storage_dir(spark, storage)
    stats = HourlyStats(spark, storage)
    messages_df = extract_feed_messages(
        stream_table(spark, data_dir, "feed_captures", pace.files_per_batch)
    )
    Consumer(spark, storage, decode_raw, [KeyedTables(spark, storage), stats]).run(
        messages_df, pace
    )
    return reports.filter_recent_hours(stats.counts.read(), as_of).select(
        *HOUR_KEYS, "page_count", "bot_count"
    )


def raw_topic_to_top_users(
    spark: SparkSession,
    data_dir: str,
    storage: str | None = None,
    as_of: Moment = DEFAULT_REPORT_TIME,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Run the flattening stream and the consumer, connected through the flat topic, and report the top users."""
    storage = resolve_storage_dir(spark, storage)
    flat_topic = FolderTopic(
        f"{storage}/flat_topic", files_per_batch=pace.files_per_batch
    )
    event_log = EventLog(spark, storage)
    run_stages(
        pace,
        lambda: start_flattening(
            spark,
            _open_recorded_topic(data_dir, "raw_topic", pace),
            flat_topic,
            storage,
            pace,
        ),
        lambda: _start_consumer(
            spark, flat_topic, decode_flat, [event_log], storage, pace
        ),
        counts=StreamMetricsRecorder(spark, storage),
    )
    return reports.top_users(event_log.read(), as_of).drop("time_start", "time_end")


def run_stages_separately(
    spark: SparkSession,
    data_dir: str,
    storage: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Consume the flat topic, then flatten and consume the raw topic into the same store, and return per-domain counts."""
    storage = resolve_storage_dir(spark, storage)
    recorded_flat_topic, raw_topic, flattened_topic = (
        FolderTopic(path, files_per_batch=files_per_batch)
        for path in (
            f"{data_dir}/flat_topic.parquet",
            f"{data_dir}/raw_topic.parquet",
            f"{storage}/flat_topic",
        )
    )
    store = EventStore(spark, storage)
    consume_topic(spark, recorded_flat_topic, storage)
    first_run_df = (
        store.hourly.counts.read()
        .groupBy("domain")
        .agg(F.sum("page_count").alias("first_run_count"))
    )
    first_run_df = SnapshotTable(spark, f"{storage}/first_run_counts").write(
        first_run_df, version=0
    )
    flatten_topic(spark, raw_topic, flattened_topic, storage)
    consume_topic(spark, flattened_topic, storage)
    hourly_df = store.hourly.counts.read().select("domain", "page_count", "bot_count")
    articles_df = store.keyed.read("page_by_id").select(
        "domain", lit(1).alias("article_count")
    )
    combined_df = hourly_df.unionByName(
        articles_df, allowMissingColumns=True
    ).unionByName(first_run_df, allowMissingColumns=True)
    counts_df = (
        sum_by_key(combined_df, ["domain"])
        .dropna(subset=["page_count", "article_count"])
        .fillna({"first_run_count": 0})
    )
    return counts_df.select(
        "domain", "first_run_count", "page_count", "bot_count", "article_count"
    )


class HourlyCounter(TableBackedJob):
    """Counts a stream of events by hour and domain."""

    name = "hourly_counter"

    def __init__(
        self, spark: SparkSession, storage: str | None = None, source: str | None = None
    ):
        super().__init__(spark, storage, source)
        self.counts = HourlyCounts(spark, self.storage)

    def start(
        self, stream: DataFrame, pace: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Create the table if it does not exist, then start the streaming query."""
        self.counts.create(stream)
        return super().start(stream, pace)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Add a micro-batch's counts to the table."""
        self.counts.write(batch, batch_id)


def resume_after_stop(
    spark: SparkSession,
    data_dir: str,
    storage: str | None = None,
    stop_at: Moment = DEFAULT_STOP_TIME,
) -> DataFrame:
    """Simulate a restart of the hourly counter and return the counts at the stop and after resuming.

    The first run processes events that arrived before ``stop_at``. A file stream cannot stop mid-file,
    so the cutoff is persisted and the second run processes events at or after it. Both runs stream from
    the source table, so calling this again counts new files and leaves ``count_at_stop`` unchanged.
    """
    storage = resolve_storage_dir(spark, storage)
    cutoff_df = SnapshotTable(spark, f"{storage}/stopped_at").write(
        spark.range(1).select(timestamp_literal(stop_at).alias("time")), 0
    )
    is_before_cutoff = col("broker_time") < max_time_literal(cutoff_df, "time")
    events_df = stream_events(spark, data_dir)
    join_keys = ["time_start", "domain"]
    initial_job, resumed_job = (
        HourlyCounter(spark, storage, source)
        for source in ("before_stop", "after_stop")
    )
    if resumed_job.was_interrupted():
        resumed_job.run(events_df.filter(~is_before_cutoff))
    initial_job.run(events_df.filter(is_before_cutoff))
    first_run_df = initial_job.counts.read().select(
        *join_keys, col("page_count").alias("count_at_stop")
    )
    counts_at_stop_df = SnapshotTable(spark, f"{storage}/counts_at_stop").write(
        first_run_df, version=0
    )
    final_df = (
        resumed_job.run(events_df.filter(~is_before_cutoff))
        .counts.read()
        .join(counts_at_stop_df, join_keys, "left")
    )
    return final_df.select(
        *join_keys,
        zeroifnull("count_at_stop").alias("count_at_stop"),
        "page_count",
        "bot_count",
    )


def _open_recorded_topic(data_dir: str, name: str, pace: TriggerConfig) -> FolderTopic:
    return FolderTopic(
        f"{data_dir}/{name}.parquet", files_per_batch=pace.files_per_batch
    )


def _publish_captures(
    spark: SparkSession, data_dir: str, storage: str | None, pace: TriggerConfig
) -> tuple[FolderTopic, Publisher]:
    storage = resolve_storage_dir(spark, storage)
    topic = FolderTopic(f"{storage}/raw_topic", FEED_SEQ_TYPE)
    captures = stream_table(
        spark, data_dir, "feed_captures", pace.files_per_batch
    ).select("capture_id", "body")
    return topic, Publisher(spark, storage, topic).run(captures, pace)


def _start_consumer(
    spark: SparkSession,
    topic: Topic,
    decode: Callable[[DataFrame], DataFrame],
    components: Sequence[StoreComponent],
    storage: str,
    pace: TriggerConfig,
) -> StreamingQuery:
    return Consumer(
        spark, storage, decode, components, subscribe(spark, topic, storage)
    ).start(topic.stream(spark), pace)
