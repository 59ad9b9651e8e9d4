"""Serves lookup requests while the consumer is still updating the underlying tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from pagetide.operators.keyed import latest_by_key, sum_by_key
from pagetide.schemas import INPUT_TABLE_SCHEMAS
from pagetide.session import truncate_lineage, run_concurrently
from pagetide.sources.inputs import SOURCE_FILE_COLUMN, read_table, stream_backlog
from pagetide.sources.tables import BatchTable, RunningTotalsTable
from pagetide.streaming.backlog import Backlog
from pagetide.streaming.runner import AVAILABLE_NOW, TriggerConfig, TableBackedJob
from pagetide.streaming.store import BOOTSTRAP_TABLES, KeyedTables
from pagetide.transforms.events import is_complete
from pagetide.transforms.lookups import (
    RESPONSE_COLUMNS,
    REQUEST_COLUMNS,
    ROUTES,
    StoredState,
    answer_calls,
    lookup_request_struct,
    new_pages,
)


def serve_while_consuming(
    spark: SparkSession,
    data_dir: str,
    storage: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update the stored users, pages and domains, and answer each lookup as of its request time."""
    server = LookupServer(spark, storage)
    server.adopt(
        **{
            name: read_table(spark, data_dir, source_table)
            for name, source_table in BOOTSTRAP_TABLES.items()
        }
    )
    server.serve(
        *(
            stream_backlog(spark, data_dir, source_table)
            for source_table in ("page_events", "report_requests")
        ),
        pace,
    )
    return server.read()


class LookupServer(TableBackedJob):
    """Processes events and requests as one time-ordered stream. A response reflects the events received by its request time.

    Each batch answers its requests from the previous state of the keyed tables plus its own events.
    Live streams can be skewed relative to each other, so events are also written to a journal. A late
    request is answered from an earlier version of the tables plus subsequent journal entries. A late
    event corrects the responses that should have included it. Each request ends up with exactly one response.
    """

    name = "lookup_server"

    def __init__(self, spark: SparkSession, storage: str | None = None):
        super().__init__(spark, storage)
        event_schema = INPUT_TABLE_SCHEMAS["page_events"]
        self.quarantine = BatchTable(spark, f"{self.storage}/incomplete_events").create(
            event_schema
        )
        self.journal = BatchTable(spark, f"{self.storage}/journal").create(
            f"{event_schema}, batch_id bigint"
        )
        self.keyed = KeyedTables(spark, self.storage, BOOTSTRAP_TABLES)
        self.keyed.create(self.journal.empty())
        sum_by_domain = partial(sum_by_key, keys=["domain"])
        self.page_counts = RunningTotalsTable(
            spark, f"{self.storage}/page_counts", sum_by_domain
        )
        self.page_counts.create("domain string, pages bigint")
        deduplicate_responses = partial(
            latest_by_key, keys=["request_id", "requested_at"], order="batch_id"
        )
        self.answers = BatchTable(
            spark, f"{self.storage}/answers", deduplicate_responses
        ).create(
            "request_id bigint, requested_at timestamp, route string, asked_id bigint, scope string, status string, "
            "domains array<string>, article_count bigint, domain string, page_id bigint, page_title string, "
            "event_time timestamp, batch_id bigint"
        )

    def adopt(self, **tables: DataFrame) -> None:
        """Bootstrap from existing ``users``, ``page_by_id`` and ``domains`` tables. This is idempotent."""
        run_concurrently(
            self.spark,
            *(partial(self.keyed.adopt, name, df) for name, df in tables.items()),
        )
        self.page_counts.seed(_count_pages(self.keyed.writes("page_by_id", before=0)))

    def serve(
        self,
        events: DataFrame,
        requests: DataFrame,
        pace: TriggerConfig = AVAILABLE_NOW,
    ) -> None:
        """Process both ``stream_backlog`` streams until their input is exhausted or the job is stopped."""
        event_struct = struct(*self.quarantine.schema.names).alias("event")
        events = events.select(
            SOURCE_FILE_COLUMN, unix_micros("broker_time").alias("moment"), event_struct
        )
        lookups_df = requests.filter(col("route").isin(*ROUTES))
        calls = lookups_df.select(
            SOURCE_FILE_COLUMN,
            unix_micros("requested_at").alias("moment"),
            lookup_request_struct().alias("call"),
        )
        combined_df = events.unionByName(calls, allowMissingColumns=True)
        Backlog(
            self.spark, self.storage, self.name, self.run, order="moment", strict=False
        ).run(combined_df, pace)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Concurrently journal and upsert the batch's events and answer its requests, reading the batch only once."""
        # The cache is read a whole column at a time, so give each field and filter flag its own top-level column.
        flattened_df = batch.select(
            "moment", "call", "event.*", col("event").isNotNull().alias("is_event")
        )
        flattened_df = flattened_df.withColumn("is_valid", is_complete())
        is_event = col("is_event")
        is_valid = col("is_valid")
        is_request = col("call").isNotNull()
        with self.counting(
            flattened_df, batch_id, events=is_event, calls=is_request
        ) as batch:
            min_time_micros, event_count = batch.agg(
                F.min("moment"), count_if(is_valid)
            ).first()
            opening = timestamp_micros(lit(min_time_micros))
            records_df = batch.withColumn("batch_id", lit(batch_id).cast("bigint"))
            events = records_df.filter(is_valid).select(*self.journal.schema.names)
            new_pages_df = truncate_lineage(
                new_pages(
                    events,
                    self.keyed.writes("page_by_id", before=batch_id),
                    event_count,
                )
            )
            run_concurrently(
                self.spark,
                partial(self.journal.append, events, batch_id),
                partial(
                    self.quarantine.append,
                    records_df.filter(is_event & ~is_valid),
                    batch_id,
                ),
                partial(self.keyed.write, events, batch_id),
                partial(self.page_counts.append, _count_pages(new_pages_df), batch_id),
                partial(
                    self._answer,
                    batch.filter(is_request).select("call.*"),
                    events,
                    new_pages_df,
                    opening,
                    batch_id,
                ),
            )

    def read(self) -> DataFrame:
        """Return the latest response for each request processed so far."""
        return self.answers.read().select("request_id", "route", *RESPONSE_COLUMNS)

    def _answer(
        self,
        calls: DataFrame,
        events: DataFrame,
        new_pages_df: DataFrame,
        opening: Column,
        batch_id: int,
    ) -> None:
        """Answer requests, reprocessing earlier batches' data (normally none) from this batch's start time, ``opening``, onward."""
        prior_responses_df = (
            self.answers.read(before=batch_id)
            .filter(col("requested_at") >= opening)
            .drop("batch_id")
        )
        later_events_df = self.journal.read(before=batch_id).filter(
            col("broker_time") > opening
        )
        base_batch_id = (
            later_events_df.agg(coalesce(F.min("batch_id"), lit(batch_id))).first()[0]
            if batch_id
            else 0
        )
        keyed_dfs = (
            self.keyed.writes(name, before=base_batch_id)
            for name in ("users", "page_by_id", "domains")
        )
        stored_state = StoredState(
            *keyed_dfs, self.page_counts.read(before=base_batch_id)
        )
        calls = truncate_lineage(
            calls.unionByName(prior_responses_df.select(*REQUEST_COLUMNS)).distinct()
        )
        events = events.unionByName(
            self.journal.written(
                self.journal.batches(since=base_batch_id, before=batch_id)
            )
        )
        responses_df = answer_calls(
            calls,
            stored_state,
            events,
            new_pages_df if base_batch_id == batch_id else None,
        )
        if not prior_responses_df.isEmpty():
            responses_df = responses_df.subtract(prior_responses_df)
        self.answers.append(
            responses_df.withColumn("batch_id", lit(batch_id).cast("bigint")), batch_id
        )


def _count_pages(pages: DataFrame) -> DataFrame:
    return pages.groupBy("domain").agg(count("*").alias("pages"))
