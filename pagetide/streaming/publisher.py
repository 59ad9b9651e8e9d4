"""Publishes feed messages to the raw topic and logs the outcome of each one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from pagetide.sources.tables import BatchTable
from pagetide.sources.topics import Topic
from pagetide.streaming.runner import AVAILABLE_NOW, TriggerConfig, TableBackedJob
from pagetide.transforms.feed import (
    OUTCOMES,
    SKIPPED,
    assemble_frames,
    classify_messages,
    to_message_records,
    split_frames,
)


class Publisher(TableBackedJob):
    """Publishes each JSON message unmodified and without a key, and logs all messages as sent or skipped in ``producer_log``.

    Accepts a stream of whole captures (``capture_id``, ``body``) or of lines from ``stream_capture_lines``.
    """

    name = "publish"

    def __init__(self, spark: SparkSession, storage: str, topic: Topic):
        super().__init__(spark, storage)
        self.topic = topic
        self.log = BatchTable(spark, f"{self.storage}/producer_log").create(
            "capture_id bigint, frame_no int, outcome string, meta_dt string, meta_request_id string, "
            "skipped_payload string, reason string"
        )

    def start(
        self, stream: DataFrame, trigger_config: TriggerConfig = AVAILABLE_NOW
    ) -> StreamingQuery:
        """Register this job as the topic's writer, then start the streaming query."""
        self.topic.claim(self.spark, self.checkpoint)
        return super().start(stream, trigger_config)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Publish a micro-batch before logging it, so the log never marks an unpublished message as sent."""
        frames_df = (
            split_frames(batch) if "body" in batch.columns else assemble_frames(batch)
        )
        outcome_conditions = {
            outcome: col("outcome") == outcome for outcome in OUTCOMES
        }
        with self.counting(
            classify_messages(frames_df), batch_id, **outcome_conditions
        ) as messages_df:
            self.topic.publish(
                to_message_records(messages_df.filter(~outcome_conditions[SKIPPED])),
                batch_id,
            )
            skipped_payload = when(outcome_conditions[SKIPPED], col("payload"))
            self.log.append(
                messages_df.withColumn("skipped_payload", skipped_payload), batch_id
            )
