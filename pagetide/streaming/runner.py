"""Helpers for running streaming queries, and the base class for jobs that incrementally update stored tables."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pagetide.session import configure, resolve_storage_dir
from pagetide.sources.files import HadoopDirectory
from pagetide.streaming.counts import StreamMetricsRecorder, observe_counts


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and batch size settings for a streaming query.

    Without an ``interval`` the query stops after processing all available input; with one, such as
    ``"30 seconds"``, it runs until stopped. ``files_per_batch`` limits the files per micro-batch for
    every file source; if unset, batches are limited by size in bytes.
    """

    interval: str | None = None
    files_per_batch: int | None = None

    @property
    def continuous(self) -> bool:
        """Whether the query keeps running after processing all available input."""
        return self.interval is not None


AVAILABLE_NOW = TriggerConfig()


def start(
    writer: DataStreamWriter,
    checkpoint: str,
    trigger_config: TriggerConfig = AVAILABLE_NOW,
) -> StreamingQuery:
    """Start a streaming query that resumes from ``checkpoint``."""
    trigger_options = (
        {"processingTime": trigger_config.interval}
        if trigger_config.continuous
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", checkpoint)
        .trigger(**trigger_options)
        .start()
    )


def await_any_termination(
    *queries: StreamingQuery, counts: StreamMetricsRecorder | None = None
) -> None:
    """Block until any query terminates, stop the others, and raise if it failed.

    While waiting, record the queries' observed metrics in ``counts``.
    """
    try:
        has_terminated = False
        while not has_terminated:
            has_terminated = any(query.awaitTermination(1) for query in queries)
            for query in queries if counts else ():
                counts.follow(query)
    finally:
        for query in queries:
            query.stop()


def run_stages(
    trigger_config: TriggerConfig,
    *stages: Callable[[], StreamingQuery],
    counts: StreamMetricsRecorder | None = None,
) -> None:
    """Run chained streaming stages: concurrently if continuous, otherwise sequentially to completion."""
    if not trigger_config.continuous:
        for stage in stages:
            await_any_termination(stage(), counts=counts)
        return
    with ExitStack() as stack:
        active_queries = []
        for stage in stages:
            active_queries.append(stage())
            stack.callback(active_queries[-1].stop)
        await_any_termination(*active_queries, counts=counts)


class BatchLedger:
    """Assigns global batch IDs across streams that write to a job's tables one at a time. Each stream's own IDs start at 0."""

    def __init__(self, spark: SparkSession, storage: str, job_name: str):
        self._entries = HadoopDirectory(spark, f"{storage}/ledgers/{job_name}")
        self._checkpoints = HadoopDirectory(spark, f"{storage}/checkpoints")
        # Maps each stream name to its latest (batch ID, global batch ID).
        self._last: dict[str, tuple[int, int]] = {}
        for entry_name in self._entries.names():
            if not entry_name.startswith(("_", ".")):
                global_id, batch_id, stream_name = entry_name.split(".", 2)
                self._last[stream_name] = max(
                    self._last.get(stream_name, (-1, -1)),
                    (int(batch_id), int(global_id)),
                )

    def interrupted(self) -> str | None:
        """Return the name of the stream whose latest batch is uncommitted, if any."""
        for stream_name, (batch_id, _) in self._last.items():
            if not self._checkpoints.has(f"{stream_name}/commits/{batch_id}"):
                return stream_name
        return None

    def turn(self, stream_name: str) -> int:
        """Return the global ID of the first batch this stream wrote, or will write, since another stream last wrote."""
        return (
            max(
                (
                    global_id
                    for other_stream, (_, global_id) in self._last.items()
                    if other_stream != stream_name
                ),
                default=-1,
            )
            + 1
        )

    def number(self, stream_name: str, batch_id: int) -> int:
        """Return the batch's global ID, assigning one if needed. A replayed batch gets the same ID."""
        last_batch_id, global_id = self._last.get(stream_name, (-1, -1))
        if batch_id < last_batch_id:
            raise ValueError(
                f"The tables are beyond batch {batch_id} of {stream_name}; they must stay with its checkpoint."
            )
        if batch_id > last_batch_id:
            if (interrupted_stream := self.interrupted()) not in (None, stream_name):
                raise ValueError(
                    f"{interrupted_stream} stopped in the middle of a batch. Run it again before {stream_name}."
                )
            global_id = (
                max((global_id for _, global_id in self._last.values()), default=-1) + 1
            )
            if self._entries.settle(f"_{global_id}", stream_name) != stream_name:
                raise ValueError(
                    f"Another stream has written since {stream_name} started. They must take turns."
                )
            self._entries.add_text(f"{global_id}.{batch_id}.{stream_name}", "")
            self._last[stream_name] = batch_id, global_id
        return global_id


class TableBackedJob(ABC):
    """Base class for streaming jobs that keep their state in stored tables rather than on the executors.

    This suits results that arbitrarily late events can change: the tables can grow without
    limit, each batch reads only the data it affects, and other readers can query them.
    ``process`` must be idempotent, writing the same rows when a batch is replayed after a failure.
    """

    # Used to name the job's checkpoint.
    name: str

    def __init__(
        self, spark: SparkSession, storage: str | None = None, source: str | None = None
    ):
        """Jobs with different ``source`` names have separate checkpoints and may share storage if run one at a time."""
        self.spark = configure(spark)
        self.storage = resolve_storage_dir(spark, storage)
        self.stream_name = f"{self.name}-{source}" if source else self.name
        self.checkpoint = f"{self.storage}/checkpoints/{self.stream_name}"
        self.stream_counts = StreamMetricsRecorder(spark, self.storage)
        # Writer epoch, set on each start. It increases whenever another source has written since the last run.
        self.turn = 0

    @abstractmethod
    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the tables."""

    def start(
        self, stream: DataFrame, trigger_config: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Start processing ``stream``, resuming from the job's checkpoint."""
        ledger = BatchLedger(self.spark, self.storage, self.name)
        self.turn = ledger.turn(self.stream_name)

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            self.process(batch, ledger.number(self.stream_name, batch_id))

        return start(
            stream.writeStream.foreachBatch(process_batch),
            self.checkpoint,
            trigger_config,
        )

    @contextmanager
    def counting(
        self, rows: DataFrame, batch_id: int, **conditions: Column
    ) -> Iterator[DataFrame]:
        """Cache a batch's rows while they are written, then record how many matched each condition.

        Rows are counted in the single Spark job that materializes the cache. Observing the stream itself
        would recount them for every output. The source limits the batch size, which also bounds the cache.
        """
        observation = Observation()
        try:
            observe_counts(rows.persist(), observation, **conditions).write.format(
                "noop"
            ).mode("append").save()
            yield rows
        finally:
            rows.unpersist()
        self.stream_counts.record(self.stream_name, batch_id, observation.get)

    def was_interrupted(self) -> bool:
        """Return whether this source has an uncommitted batch, which must complete before another source can write."""
        return (
            BatchLedger(self.spark, self.storage, self.name).interrupted()
            == self.stream_name
        )

    def run(self, stream: DataFrame, trigger_config: TriggerConfig = AVAILABLE_NOW):
        """Process ``stream`` until the query finishes or is stopped, then return this job."""
        await_any_termination(self.start(stream, trigger_config))
        return self
