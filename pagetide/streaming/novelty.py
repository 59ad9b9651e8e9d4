"""Streaming jobs that detect the first occurrence of an event, a domain or a page.

Duplicates can arrive arbitrarily late, so state cannot be bounded by a watermark. The record with
the lowest ``seq`` is kept even across batches, so results do not depend on file processing order.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from pagetide.operators.joins import prefilter_by_keys
from pagetide.operators.keyed import earliest_by_key, sum_by_key
from pagetide.schemas import EVENT_COLUMNS
from pagetide.sources.files import HadoopDirectory
from pagetide.sources.inputs import read_table, stream_events, stream_parquet
from pagetide.sources.tables import RunningTotalsTable
from pagetide.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    TableBackedJob,
    await_any_termination,
)
from pagetide.streaming.store import EventLog
from pagetide.transforms.views import PAGES

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# Maximum number of pages per core in each batch of the initial catalogue load.
PAGES_PER_FILE = 2_000_000


def stream_drop_redeliveries(
    spark: SparkSession,
    data_dir: str,
    storage: str | None = None,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Deduplicate events redelivered by the topics, emitting each distinct event exactly once."""
    return (
        EventDeduplicator(spark, storage)
        .run(
            stream_events(spark, data_dir, trigger_config.files_per_batch),
            trigger_config,
        )
        .read()
    )


class EventDeduplicator(TableBackedJob):
    """Stores the first copy of each event. An out-of-order copy with a lower ``seq`` replaces the stored one."""

    name = "first_copies"

    def __init__(self, spark: SparkSession, storage: str | None = None):
        super().__init__(spark, storage)
        self.log = EventLog(
            spark, self.storage, "first_copies", merge=_deduplicate_events
        )

    def start(
        self, stream_df: DataFrame, trigger_config: TriggerConfig = AVAILABLE_NOW
    ):
        """Create the event log if it does not exist, then start the streaming query."""
        events = stream_df.select("seq", *EVENT_COLUMNS)
        self.log.create(events)
        return super().start(events, trigger_config)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate the batch against the log. Duplicates share an event time, so only the batch's hours are scanned."""
        seen_events = prefilter_by_keys(
            self.log.near(batch_df, batch_id), batch_df, EVENT_COLUMNS
        )
        self.log.write(
            _filter_new_or_earlier(
                seen_events, _deduplicate_events(batch_df), EVENT_COLUMNS
            ),
            batch_id,
        )

    def read(self) -> DataFrame:
        """Return the distinct events processed so far."""
        return self.log.read().drop("event_date")


def stream_new_domains(
    spark: SparkSession,
    data_dir: str,
    storage: str | None = None,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Emit one record per domain that is not in the store, with the first event received for it."""
    job = NewDomainDetector(
        spark, storage, read_table(spark, data_dir, "stored_domains")
    )
    return job.run(
        stream_events(spark, data_dir, trigger_config.files_per_batch), trigger_config
    ).read()


class NewDomainDetector(TableBackedJob):
    """Maintains a domain table seeded from ``stored_domains``. An event with a lower ``seq`` updates a new domain's record."""

    name = "new_domains"

    def __init__(
        self, spark: SparkSession, storage: str | None, stored_domains: DataFrame
    ):
        super().__init__(spark, storage)
        self.domains = RunningTotalsTable(
            spark, f"{self.storage}/known_domains"
        ).create("domain string")
        self.domains.seed(stored_domains)
        merge_fn = partial(earliest_by_key, keys=["domain"])
        self.announcements = RunningTotalsTable(
            spark, f"{self.storage}/new_domains", merge=merge_fn
        ).create(
            "domain string, seq bigint, event_time timestamp, user_id bigint, page_title string"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Record the first event of each new domain in the batch, then add those domains to the domain table."""
        new_domain_events = batch_df.join(
            self.domains.read(before=0), "domain", "left_anti"
        )
        first_events = earliest_by_key(
            new_domain_events.select(*self.announcements.schema.names), ["domain"]
        )
        existing_df = self.announcements.read(before=batch_id)
        appended_df = self.announcements.append(
            _filter_new_or_earlier(existing_df, first_events, ["domain"]), batch_id
        )
        self.domains.append(
            appended_df.join(existing_df, "domain", "left_anti"), batch_id
        )

    def read(self) -> DataFrame:
        """Return the new domains detected so far, each with its first event."""
        return self.announcements.read()


def stream_article_counts(
    spark: SparkSession,
    data_dir: str,
    storage: str | None = None,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
    pages_per_file: int = PAGES_PER_FILE,
) -> DataFrame:
    """Maintain a running count of distinct pages per domain, initialized from the stored catalogue."""
    job = ArticleCounter(
        spark, storage, read_table(spark, data_dir, "stored_pages"), pages_per_file
    )
    return job.run(
        stream_events(spark, data_dir, trigger_config.files_per_batch), trigger_config
    ).read()


class ArticleCounter(TableBackedJob):
    """Counts distinct pages per domain. Known pages are held in Spark's deduplication state, so batches scan no history.

    State is bootstrapped from a snapshot of ``catalogue`` taken on the first start. Its keys are copied into
    files of at most ``pages_per_file`` rows and loaded a few files per batch before any events. A failure
    therefore retries one bounded batch instead of the whole catalogue, however large its source files are.
    """

    name = "article_counts"

    def __init__(
        self,
        spark: SparkSession,
        storage: str | None,
        catalogue: DataFrame,
        pages_per_file: int = PAGES_PER_FILE,
    ):
        super().__init__(spark, storage)
        self.catalogue = catalogue.select(*PAGES.keys)
        self.pages_per_file = pages_per_file
        self.loading = HadoopDirectory(spark, f"{self.storage}/article_counts_loading")
        self.counts = RunningTotalsTable(
            spark,
            f"{self.storage}/article_counts",
            merge=partial(sum_by_key, keys=["domain"]),
        )
        self.counts.create("domain string, stored_count bigint, new_pages bigint")

    def start(
        self, stream_df: DataFrame, trigger_config: TriggerConfig = AVAILABLE_NOW
    ):
        """Finish loading the catalogue if necessary, then start the streaming query on the events."""
        if not self.loading.has("pages"):
            write_pages = self.catalogue.write.option(
                "maxRecordsPerFile", self.pages_per_file
            ).parquet
            self.loading.add_folder("pages", write_pages)
        if not self.loading.has("_done"):
            # A checkpoint requires the same sources in every run, so use an empty directory as a placeholder event source.
            (
                empty_dir := HadoopDirectory(
                    self.spark, self.loading.child("no_events")
                )
            ).create()
            placeholder_stream = stream_parquet(
                self.spark, empty_dir.path, self.catalogue.schema
            )
            await_any_termination(
                self._start(
                    placeholder_stream,
                    TriggerConfig(files_per_batch=trigger_config.files_per_batch),
                )
            )
            self.loading.add_text("_done", "")
        return self._start(stream_df.select(*PAGES.keys), trigger_config)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append per-domain counts of previously unseen pages."""
        conditions = {"stored_count": col("is_stored"), "new_pages": ~col("is_stored")}
        # Spark only commits state when the batch is evaluated, which `counting` forces even on a replay.
        with self.counting(batch_df, batch_id, **conditions) as pages:
            counts = pages.groupBy("domain").agg(
                *(
                    count_if(condition).alias(name)
                    for name, condition in conditions.items()
                )
            )
            self.counts.append(counts, batch_id)

    def read(self) -> DataFrame:
        """Return the stored, new and total page counts per domain."""
        return self.counts.read().withColumn(
            "article_count", col("stored_count") + col("new_pages")
        )

    def _start(self, pages: DataFrame, trigger_config: TriggerConfig):
        """Start the query with on-disk RocksDB state. It keeps its startup config after the session's is restored."""
        files_per_batch = (
            trigger_config.files_per_batch or self.spark.sparkContext.defaultParallelism
        )
        stored_pages = stream_parquet(
            self.spark,
            self.loading.child("pages"),
            self.catalogue.schema,
            files_per_batch,
        )
        all_pages = stored_pages.withColumn("is_stored", lit(True)).union(
            pages.withColumn("is_stored", lit(False))
        )
        previous_provider = self.spark.conf.get(_STATE_STORE_PROVIDER_KEY)
        self.spark.conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
        try:
            return super().start(
                all_pages.dropDuplicates(list(PAGES.keys)), trigger_config
            )
        finally:
            self.spark.conf.set(_STATE_STORE_PROVIDER_KEY, previous_provider)


def _deduplicate_events(events: DataFrame) -> DataFrame:
    return events.groupBy(*(name for name in events.columns if name != "seq")).agg(
        F.min("seq").alias("seq")
    )


def _filter_new_or_earlier(
    existing_df: DataFrame, incoming_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows that have a new key or a lower ``seq`` than the existing row."""
    joined_df = incoming_df.join(
        existing_df.select(*keys, col("seq").alias("known_seq")), list(keys), "left"
    )
    return joined_df.filter(
        col("known_seq").isNull() | (col("seq") < col("known_seq"))
    ).drop("known_seq")
