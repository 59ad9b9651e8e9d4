"""Per-batch counts of input, skipped and late rows, collected with Spark's observed metrics."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, explode, substring_index
from pyspark.sql.streaming import StreamingQuery

from pagetide.sources.files import HadoopDirectory

_log = logging.getLogger(__name__)


def observe_counts(
    rows: DataFrame, observation: Observation | str, **conditions: Column
) -> DataFrame:
    """Attach metrics that count the rows matching each condition. For a stream, pass its name as ``observation``."""
    return rows.observe(
        observation,
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
    )


class StreamMetricsRecorder:
    """Logs each batch's counts and persists them as a single JSON line under ``<storage>/stream_counts``."""

    def __init__(self, spark: SparkSession, storage: str):
        self.spark = spark
        self.folder = HadoopDirectory(spark, f"{storage}/stream_counts")
        self._followed: dict[str, str] = {}

    def record(
        self, stream_name: str, batch_id: int, counts: Mapping[str, int]
    ) -> None:
        """Log and persist a batch's counts. Batches that are already recorded are skipped on replay."""
        if not self.folder.has(file_name := f"{stream_name}-{batch_id}.json"):
            _log.info(
                "%s, batch %d: %s",
                stream_name,
                batch_id,
                ", ".join(f"{count} {metric}" for metric, count in counts.items()),
            )
            self.folder.add_text(
                file_name,
                json.dumps(
                    {
                        "stream": stream_name,
                        "batch_id": batch_id,
                        "counts": dict(counts),
                    }
                ),
            )

    def follow(self, query: StreamingQuery) -> None:
        """Record the completed batches of a query that uses ``observe_counts`` and writes to a built-in sink.

        Query progress is only held in memory, so a batch that completes just before a crash is not recorded.
        Stateful queries also record the number of rows dropped by the watermark, counted after partial aggregation.
        """
        last_progress = query.lastProgress
        if last_progress is None or last_progress.timestamp == (
            last_seen_timestamp := self._followed.get(query.runId, "")
        ):
            return
        self._followed[query.runId] = last_progress.timestamp
        for progress in query.recentProgress:
            if progress.timestamp > last_seen_timestamp and progress.numInputRows:
                dropped_counts = [
                    operator.numRowsDroppedByWatermark
                    for operator in progress.stateOperators
                ]
                state_metrics = (
                    {"dropped_by_watermark": sum(dropped_counts)}
                    if dropped_counts
                    else {}
                )
                for stream_name, counts in progress.observedMetrics.items():
                    self.record(
                        stream_name, progress.batchId, counts.asDict() | state_metrics
                    )

    def read(self) -> DataFrame:
        """Return one row per ``stream``, ``batch_id`` and ``metric``, with its ``count``."""
        self.folder.create()
        batch_metrics = self.spark.read.json(
            self.folder.path,
            "stream string, batch_id bigint, counts map<string,bigint>",
        )
        return batch_metrics.select(
            "stream", "batch_id", explode("counts").alias("metric", "count")
        )

    def totals(self) -> DataFrame:
        """Return the total ``count`` per ``stage`` and ``metric`` across all batches and topics."""
        stage = substring_index("stream", "-", 1).alias("stage")
        return self.read().groupBy(stage, "metric").agg(F.sum("count").alias("count"))
