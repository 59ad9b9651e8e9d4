"""The event store and the streaming consumer that populates it from a topic.

A store has up to three components and a quarantine table, all under one storage directory:

- ``event_log``: every valid event, partitioned by date;
- ``domain``, ``hour``, ``users``, ``page_by_id`` and ``domains``: the keyed tables;
- ``compacted``: bucketed copies of the keyed tables' older batches, present after compaction;
- ``hourly_counts`` and ``hourly_domain_stats``: the hourly rollup, as rows and as maps;
- ``incomplete_hours``: the bootstrapped hours whose counts are only lower bounds.

A store can consume several topics sequentially. Its ``seq`` is prefixed with the topic's ordinal (``turn``),
so a write from a later topic takes precedence for a key regardless of its topic-level sequence number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from datetime import timedelta
from functools import partial, reduce
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, when
from pyspark.sql.streaming import StreamingQuery

from pagetide.functions.times import HOUR
from pagetide.operators.keyed import latest_by_key, sum_by_key
from pagetide.session import run_concurrently, resolve_storage_dir
from pagetide.sources.files import HadoopDirectory
from pagetide.sources.layouts import CompactedTable, LookupTable
from pagetide.sources.tables import BatchTable, RunningTotalsTable, SnapshotTable
from pagetide.streaming.history import AffectedHours
from pagetide.streaming.runner import AVAILABLE_NOW, TriggerConfig, TableBackedJob
from pagetide.transforms.arrival import with_store_seq
from pagetide.transforms.events import (
    event_date,
    filter_rejected_records,
    filter_valid_events,
)
from pagetide.transforms.rollups import HOUR_KEYS, count_by_hour, pack_hourly_counts
from pagetide.transforms.views import KEYED_TABLES

# The input table from which each keyed table can be bootstrapped.
BOOTSTRAP_TABLES = {
    "users": "stored_users",
    "page_by_id": "stored_pages",
    "domains": "stored_domains",
}

# The key column of each keyed table that supports point lookups.
_LOOKUP_KEYS = {"users": "user_id", "page_by_id": "page_id"}


class StoreComponent(Protocol):
    """A set of tables maintained incrementally from valid events."""

    def create(self, events: DataFrame) -> None:
        """Create the tables if they do not exist. ``events`` is used only for its schema."""

    def write(self, events: DataFrame, batch_id: int) -> None:
        """Write a micro-batch idempotently."""


class EventLog:
    """Log of all valid events, including redelivered and late ones, partitioned by ``event_date``."""

    def __init__(
        self,
        spark: SparkSession,
        storage: str,
        name: str = "event_log",
        key: str | None = None,
        **options,
    ):
        """Enable point lookups on ``key`` if it is given. Extra ``options`` are passed to ``BatchTable``."""
        layout = {"partition_by": ["event_date"], "sort_by": ["event_time"]}
        self.table = _create_batch_table(
            spark, f"{storage}/{name}", key, **layout, **options
        )

    def create(self, events: DataFrame) -> None:
        """Create the log table if it does not exist."""
        self.table.create(events.select("*", event_date()).schema)

    def write(self, events: DataFrame, batch_id: int) -> None:
        """Append a batch."""
        self.table.append(events.select("*", event_date()), batch_id)

    def read(self) -> DataFrame:
        """Return all logged events."""
        return self.table.read()

    def written(self, batch_id: int) -> DataFrame:
        """Return the events of one batch, without the partition column."""
        return self.table.written([batch_id]).drop("event_date")

    def look_up(self, key_value: int) -> DataFrame:
        """Return the logged events whose lookup key equals ``key_value``."""
        return self.table.look_up(key_value)

    def near(
        self, batch_df: DataFrame, batch_id: int, margin: timedelta = timedelta(0)
    ) -> DataFrame:
        """Return events from earlier batches that fall within ``margin`` of the hours this batch affects."""
        affected_hours = (
            AffectedHours.of(batch_df, margin)
            if self.table.has_batches(before=batch_id)
            else AffectedHours()
        )
        history_df = self.table.read(before=batch_id)
        return history_df.filter(
            affected_hours.include_date("event_date")
            & affected_hours.contain("event_time")
        ).drop("event_date")


class KeyedTables:
    """The five last-write-wins tables, or the subset in ``names``. Each batch stores only the rows it upserts."""

    def __init__(
        self,
        spark: SparkSession,
        storage: str,
        names: Iterable[str] = tuple(KEYED_TABLES),
    ):
        self.spark = spark
        self._compacted_folder = HadoopDirectory(spark, f"{storage}/compacted")
        self.tables = {
            name: _create_batch_table(
                spark,
                f"{storage}/{name}",
                _LOOKUP_KEYS.get(name),
                merge=view.merge,
                sort_by=view.keys,
            )
            for name, view in KEYED_TABLES.items()
            if name in names
        }

    def create(self, events: DataFrame) -> None:
        """Create the tables if they do not exist."""
        for name, table in self.tables.items():
            table.create(KEYED_TABLES[name].latest(events).schema)

    def write(self, events: DataFrame, batch_id: int) -> None:
        """Upsert a batch into all tables. The two timeline tables hold the same rows, so they share one deduplication."""

        def upsert(table_names: list[str]) -> None:
            latest_df = KEYED_TABLES[table_names[0]].latest(events)
            for name in table_names:
                latest_df = self.tables[name].append(latest_df, batch_id)

        tables_by_keys: dict[frozenset, list[str]] = {}
        for name in self.tables:
            tables_by_keys.setdefault(frozenset(KEYED_TABLES[name].keys), []).append(
                name
            )
        run_concurrently(
            self.spark,
            *(partial(upsert, table_names) for table_names in tables_by_keys.values()),
        )

    def adopt(self, name: str, rows: DataFrame) -> None:
        """Bootstrap a table with rows from another writer. Any event with the same key overwrites them."""
        table = self.tables[name]
        table.seed(table.empty().unionByName(rows, allowMissingColumns=True))

    def compact(self, num_buckets: int | None = None) -> dict[str, int]:
        """Merge each table's new batches into its bucketed copy and return the number merged per table.

        Subsequent reads start from that copy. Compaction is safe while a consumer is running and does not
        change any row. A different ``num_buckets`` takes effect only if there is a new batch.
        """
        refresh_tasks = (
            self._compacted(name, num_buckets).refresh for name in self.tables
        )
        return dict(zip(self.tables, run_concurrently(self.spark, *refresh_tasks)))

    def read(self, name: str) -> DataFrame:
        """Return the current rows of one table."""
        current_df = (
            self._compacted(name).current()
            if self._compacted_folder.has(name)
            else self.tables[name].read()
        )
        return current_df.select(*KEYED_TABLES[name].columns)

    def look_up(self, name: str, key_value: int) -> DataFrame:
        """Return the current rows for one user id in ``users``, or for one page id in ``page_by_id``."""
        table = (
            self._compacted(name)
            if self._compacted_folder.has(name)
            else self.tables[name]
        )
        return table.look_up(key_value).select(*KEYED_TABLES[name].columns)

    def writes(self, name: str, before: int) -> DataFrame:
        """Return all rows written to a table prior to batch ``before``, with ``seq`` and not yet merged by key."""
        table = self.tables[name]
        return table.written(table.batches(before=before))

    def read_all(self) -> DataFrame:
        """Union all five tables with a ``table_name`` column, filling missing columns with null."""
        labelled_dfs = (
            self.read(name).withColumn("table_name", lit(name)) for name in KEYED_TABLES
        )
        union_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs
        )
        return union_df.select(
            "table_name",
            "domain",
            "event_time",
            "user_id",
            "user_name",
            "user_is_bot",
            "page_id",
            "page_title",
        )

    def _compacted(self, name: str, num_buckets: int | None = None) -> CompactedTable:
        view = KEYED_TABLES[name]
        bucket_keys = [_LOOKUP_KEYS[name]] if name in _LOOKUP_KEYS else view.keys
        return CompactedTable(
            self.tables[name],
            self._compacted_folder.child(name),
            bucket_keys,
            view.merge,
            num_buckets,
        )


class HourlyCounts:
    """Counts per hour and domain, including the open hour. Each batch stores its own increments."""

    def __init__(self, spark: SparkSession, storage: str):
        merge = partial(sum_by_key, keys=HOUR_KEYS)
        self.table = RunningTotalsTable(
            spark, f"{storage}/hourly_counts", merge=merge, sort_by=HOUR_KEYS
        )

    def create(self, events: DataFrame) -> None:
        """Create the table if it does not exist."""
        self.table.create(count_by_hour(events).schema)

    def write(self, events: DataFrame, batch_id: int) -> None:
        """Aggregate a batch by event-time hour and append the counts."""
        self.table.append(count_by_hour(events), batch_id)

    def read(self, before: int | None = None) -> DataFrame:
        """Return the accumulated counts, optionally limited to batches prior to ``before``."""
        return self.table.read(before)


class HourlyStats:
    """Two domain-to-count maps per finished hour, meaning every hour except that of the latest event.

    An hour is written when a later one opens, and rewritten whenever a late event changes its counts.
    """

    def __init__(self, spark: SparkSession, storage: str):
        self.counts = HourlyCounts(spark, storage)
        merge = partial(
            latest_by_key,
            keys=["time_start", "time_end", "bots_only"],
            order="batch_id",
        )
        self.table = BatchTable(
            spark, f"{storage}/hourly_domain_stats", merge=merge, sort_by=["time_start"]
        )
        self.incomplete_hours = SnapshotTable(spark, f"{storage}/incomplete_hours")

    def create(self, events: DataFrame) -> None:
        """Create the tables if they do not exist."""
        self.counts.create(events)
        self.table.create(self._rows(self.counts.table.empty(), 0).schema)

    def write(self, events: DataFrame, batch_id: int) -> None:
        """Append a batch's counts and upsert the finished hours it affects."""
        increments_df = self.counts.table.append(count_by_hour(events), batch_id)
        prev_open_hour_df = self.counts.read(before=batch_id).agg(
            F.max("time_start").alias("time_start")
        )
        affected_hours = AffectedHours.of(
            increments_df.select("time_start").union(prev_open_hour_df),
            time="time_start",
        )
        is_finished = col("time_start") < affected_hours.end - HOUR
        counts = self.counts.read(before=batch_id + 1).filter(
            affected_hours.contain("time_start") & is_finished
        )
        self.table.append(self._rows(counts, batch_id), batch_id)

    def adopt(self, counts: DataFrame) -> None:
        """Bootstrap from another writer's repaired counts and record the incomplete hours. New events add to the counts."""
        self.incomplete_hours.write(
            counts.filter(~col("is_complete")).select("time_start").distinct(),
            version=0,
        )
        self.counts.table.seed(counts)
        self.table.seed(self._rows(self.counts.read(before=0), BatchTable.SEED))

    def read(self) -> DataFrame:
        """Return the statistics for all finished hours."""
        return self.table.read().drop("batch_id")

    @staticmethod
    def _rows(counts: DataFrame, batch_id: int) -> DataFrame:
        return pack_hourly_counts(counts).withColumn(
            "batch_id", lit(batch_id).cast("bigint")
        )


class EventStore:
    """The event log, keyed tables and hourly statistics that together serve the eight reports."""

    def __init__(self, spark: SparkSession, storage: str):
        storage = resolve_storage_dir(spark, storage)
        self.log = EventLog(spark, storage, key="user_id")
        self.keyed = KeyedTables(spark, storage)
        self.hourly = HourlyStats(spark, storage)
        self.parts: tuple[StoreComponent, ...] = (self.log, self.keyed, self.hourly)

    def audit(self) -> DataFrame:
        """Recompute each derived table from the log and count the missing and unexpected stored rows.

        Run this only while nothing is writing to the store. Bootstrapped rows have no events in the log,
        so they count as unexpected.
        """
        events = self.log.read()
        comparisons = {
            name: (view.of(events), self.keyed.read(name))
            for name, view in KEYED_TABLES.items()
        }
        comparisons["hourly_counts"] = count_by_hour(events), self.hourly.counts.read()
        return reduce(
            DataFrame.unionByName,
            (_reconcile_table(name, *dfs) for name, dfs in comparisons.items()),
        )


def _create_batch_table(
    spark: SparkSession, path: str, key: str | None, **options
) -> BatchTable:
    return (
        LookupTable(spark, path, key, **options)
        if key
        else BatchTable(spark, path, **options)
    )


def _reconcile_table(
    name: str, expected_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    union_df = expected_df.withColumn("is_stored", lit(False)).unionByName(
        stored_df.withColumn("is_stored", lit(True))
    )
    row_counts_df = union_df.groupBy(*expected_df.columns).agg(
        count_if("is_stored").alias("stored"),
        count_if(~col("is_stored")).alias("expected"),
    )
    count_diff = col("stored") - col("expected")
    return row_counts_df.groupBy(lit(name).alias("table_name")).agg(
        F.sum("stored").alias("row_count"),
        F.sum(greatest(-count_diff, lit(0))).alias("missing_rows"),
        F.sum(greatest(count_diff, lit(0))).alias("unexpected_rows"),
    )


class Consumer(TableBackedJob):
    """Decodes topic records, writes valid events to the given store components and quarantines the rest."""

    name = "consumer"

    def __init__(
        self,
        spark: SparkSession,
        storage: str,
        decode: Callable[[DataFrame], DataFrame],
        components: Sequence[StoreComponent],
        source: str | None = None,
    ):
        super().__init__(spark, storage, source)
        self.decode = decode
        self.parts = components
        self.quarantine = BatchTable(spark, f"{self.storage}/quarantine")

    def create(self, decoded_df: DataFrame) -> None:
        """Create the tables if they do not exist. ``decoded_df`` is used only for its schema."""
        decoded_df = with_store_seq(decoded_df, self.turn)
        self.quarantine.create(filter_rejected_records(decoded_df).schema)
        for component in self.parts:
            component.create(filter_valid_events(decoded_df))

    def start(
        self, stream_df: DataFrame, pace: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Create any missing tables, then start the streaming query."""
        # Only the quarantine needs the payload, so null it out for valid events before caching.
        decoded_df = self.decode(stream_df).withColumn(
            "payload", when(col("reason").isNotNull(), col("payload"))
        )
        self.create(decoded_df)
        return super().start(decoded_df, pace)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a decoded micro-batch to the quarantine and all store components concurrently."""
        is_valid = col("reason").isNull()
        with self.counting(
            with_store_seq(batch_df, self.turn),
            batch_id,
            stored=is_valid,
            quarantined=~is_valid,
        ) as decoded_df:
            write_tasks = [
                partial(component.write, filter_valid_events(decoded_df), batch_id)
                for component in self.parts
            ]
            run_concurrently(
                self.spark,
                partial(
                    self.quarantine.append,
                    filter_rejected_records(decoded_df),
                    batch_id,
                ),
                *write_tasks,
            )
