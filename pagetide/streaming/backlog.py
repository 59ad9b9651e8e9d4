"""Feed a stream in order of a given column, regardless of the order of its source files."""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, spark_partition_id, zeroifnull

from pagetide.functions.columns import floor_divide
from pagetide.sources.files import HadoopDirectory
from pagetide.sources.inputs import (
    ALL_FILES,
    SOURCE_FILE_COLUMN,
    get_max_batch_bytes,
    stream_parquet,
)
from pagetide.streaming.runner import AVAILABLE_NOW, TriggerConfig, TableBackedJob

_RANGE_COLUMN = "range"


class Backlog(TableBackedJob):
    """Range-partitions all pending files by ``order`` and passes the ranges to ``drain`` sequentially.

    Spark's file source reads files by modification time, but any file may contain any rows. Here a
    micro-batch is the entire backlog, which one stateless job range-partitions into a staging
    directory, with one range per batch that the trigger config would have produced. Each range is
    then moved to the ``released`` directory, and ``drain`` streams that directory to completion
    before the next range is moved. Ordering is therefore independent of file timestamps, and a
    restart resumes from the unfinished range.

    Rows that arrive after a later range was released cannot be reordered. If ``strict``, they fail the job.
    """

    def __init__(
        self,
        spark: SparkSession,
        storage: str,
        name: str,
        drain: Callable[[DataFrame], object],
        order: str = "seq",
        strict: bool = True,
    ):
        self.name = f"{name}_backlog"
        super().__init__(spark, storage)
        self.drain = drain
        self.order = order
        self.strict = strict
        self.folder = HadoopDirectory(spark, f"{self.storage}/{self.name}")
        self.files_per_range: int | None = None

    def start(
        self, stream_df: DataFrame, trigger_config: TriggerConfig = AVAILABLE_NOW
    ):
        """Start the query on a stream from ``stream_backlog``. The ``order`` column must be an integer."""
        self.files_per_range = trigger_config.files_per_batch
        HadoopDirectory(self.spark, self.folder.child("released")).create()
        return super().start(stream_df, trigger_config)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Stage the backlog unless a previous run already did, then release its remaining ranges in order."""
        staging_dir = f"staged-{batch_id}"
        schema = batch_df.drop(SOURCE_FILE_COLUMN).schema
        released_stream = stream_parquet(
            self.spark, self.folder.child("released"), schema, ALL_FILES, nested=True
        )
        if self.folder.has(staging_dir):
            self.drain(released_stream)
        else:
            self.folder.add_folder(
                staging_dir, partial(self._stage, batch_df, batch_id)
            )
        for range_id in sorted(
            int(name.rpartition("=")[2])
            for name in self.folder.matching(f"{staging_dir}/{_RANGE_COLUMN}=*")
        ):
            self.folder.publish(
                f"{staging_dir}/{_RANGE_COLUMN}={range_id}",
                f"released/{batch_id}-{range_id}",
            )
            self.drain(released_stream)

    def _stage(self, batch_df: DataFrame, batch_id: int, path: str) -> None:
        """Write the batch partitioned by range. Scan it first only in strict mode or if it may need multiple ranges."""
        if self.strict or not self._fits_one_range(batch_df):
            estimated_ranges, min_order, max_order = self._measure(batch_df)
            self._check_turn(min_order, max_order, batch_id)
            self._cut(batch_df, estimated_ranges).write.partitionBy(
                _RANGE_COLUMN
            ).parquet(path)
        else:
            observation = Observation()
            observed_df = batch_df.observe(
                observation,
                F.min(self.order).alias("first"),
                F.max(self.order).alias("last"),
            )
            self._cut(observed_df, 1).write.partitionBy(_RANGE_COLUMN).parquet(path)
            self._check_turn(
                observation.get["first"], observation.get["last"], batch_id
            )

    def _fits_one_range(self, batch_df: DataFrame) -> bool:
        """Return whether the batch fits in one range even if every scan partition is full. Triggers no Spark job."""
        if self.files_per_range or self.spark.conf.get(
            "spark.sql.files.maxPartitionNum", None
        ):
            return False
        max_partition_bytes = (
            batch_df.sparkSession._jsparkSession.sessionState()
            .conf()
            .filesMaxPartitionBytes()
        )
        return (
            batch_df.rdd.getNumPartitions() * max_partition_bytes
            <= get_max_batch_bytes(self.spark)
        )

    def _measure(self, batch_df: DataFrame) -> tuple[float, int | None, int | None]:
        """Return the fractional number of ranges the batch needs, and its minimum and maximum ``order`` values."""
        file_stats = batch_df.groupBy(SOURCE_FILE_COLUMN).agg(
            F.min(self.order).alias("first"), F.max(self.order).alias("last")
        )
        batch_stats = file_stats.agg(
            count("*"),
            zeroifnull(F.sum(f"{SOURCE_FILE_COLUMN}.file_size")),
            F.min("first"),
            F.max("last"),
        )
        file_count, total_bytes, min_order, max_order = batch_stats.first()
        estimated_ranges = (
            file_count / self.files_per_range
            if self.files_per_range
            else total_bytes / get_max_batch_bytes(self.spark)
        )
        return estimated_ranges, min_order, max_order

    def _cut(self, batch_df: DataFrame, estimated_ranges: float) -> DataFrame:
        """Assign a range ID to each row. Rows with the same ``order`` value get the same ID."""
        df = batch_df.drop(SOURCE_FILE_COLUMN)
        parallelism = self.spark.sparkContext.defaultParallelism
        if estimated_ranges <= 1:
            return df.withColumn(_RANGE_COLUMN, lit(0))
        partitioned_df = df.repartitionByRange(
            math.ceil(estimated_ranges) * parallelism, self.order
        )
        return partitioned_df.withColumn(
            _RANGE_COLUMN, floor_divide(spark_partition_id(), parallelism)
        )

    def _check_turn(
        self, min_order: int | None, max_order: int | None, batch_id: int
    ) -> None:
        high_water_mark = (
            json.loads(self.folder.read_text(f"reached-{batch_id - 1}"))
            if batch_id
            else None
        )
        if (
            self.strict
            and None not in (min_order, high_water_mark)
            and min_order < high_water_mark
        ):
            raise ValueError(
                f"Rows are out of order: {self.order} {min_order} came after {high_water_mark} had been passed on. "
                "Start again on a new storage, which sorts all the files that are there by then."
            )
        self.folder.settle(
            f"reached-{batch_id}",
            json.dumps(max({high_water_mark, max_order} - {None}, default=None)),
        )
