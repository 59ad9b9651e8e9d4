"""Incrementally updates the hourly rollup of an event log without rescanning the log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from pagetide.operators.keyed import sum_by_key
from pagetide.session import truncate_lineage
from pagetide.sources.layouts import DatePartitionedTable
from pagetide.streaming.history import AffectedHours
from pagetide.streaming.runner import AVAILABLE_NOW, TriggerConfig, TableBackedJob
from pagetide.transforms.rollups import HOUR_KEYS, count_by_hour


class IncrementalRollup(TableBackedJob):
    """Counts per hour and domain, partitioned by date. A run reads only new files and rewrites only affected partitions.

    The log must be append-only: a file rewritten under a new name would be double-counted.
    """

    name = "dated_rollup"

    def __init__(self, spark: SparkSession, storage: str | None = None):
        super().__init__(spark, storage)
        self.table = DatePartitionedTable(
            spark, f"{self.storage}/dated_rollup", sort_by=HOUR_KEYS
        ).create(
            "time_start timestamp, time_end timestamp, domain string, page_count bigint, bot_count bigint, "
            "event_date date"
        )

    def start(self, stream: DataFrame, trigger_config: TriggerConfig = AVAILABLE_NOW):
        """Start the streaming query, selecting only the columns the rollup needs."""
        return super().start(
            stream.select("event_time", "domain", "user_is_bot"), trigger_config
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Merge the micro-batch's counts with the stored counts for the same dates."""
        counts_df = count_by_hour(batch).withColumn("event_date", to_date("time_start"))
        if self.table.has_batches(before=batch_id):
            counts_df = truncate_lineage(counts_df)
            partition_filter = AffectedHours.of(
                counts_df, time="time_start"
            ).include_date("event_date")
            stored_df = self.table.read(before=batch_id).filter(partition_filter)
            affected_df = stored_df.join(
                counts_df.select("event_date").distinct(), "event_date", "left_semi"
            )
            counts_df = sum_by_key(
                counts_df.unionByName(affected_df), ["event_date", *HOUR_KEYS]
            )
        self.table.append(counts_df, batch_id)

    def read(self) -> DataFrame:
        """Return the rollup. Filtering on ``event_date`` enables partition pruning."""
        return self.table.read()
