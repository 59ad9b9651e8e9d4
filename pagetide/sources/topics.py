"""Kafka and Parquet-backed topics: unkeyed streams of UTF-8 JSON records.

Each record has a ``payload`` and a ``seq`` that defines its arrival order. ``seq`` is an integer, a
timestamp or a struct of those. Jobs accept either topic type, so they run with or without a broker.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.streaming import DataStreamWriter

from pagetide.session import configure
from pagetide.sources.files import HadoopDirectory
from pagetide.sources.inputs import stream_parquet

# Default maximum number of Kafka records per micro-batch. Can be overridden per topic.
KAFKA_BATCH_RECORDS = 10_000_000

_TOPIC_ID_FILE = "_topic_id"


class Topic(Protocol):
    """Interface for reading from and writing to a topic."""

    def address(self, spark: SparkSession) -> str:
        """Return the canonical location of the topic."""

    def identity(self, spark: SparkSession) -> str:
        """Return a short, stable topic ID under which consumers checkpoint their progress."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all records, starting from the earliest and tolerating data loss."""

    def claim(self, spark: SparkSession, checkpoint: str) -> None:
        """Prepare the topic for writes from the streaming query that uses this checkpoint."""

    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Return a stream writer that publishes records with a null key."""

    def publish(self, records: DataFrame, batch_id: int) -> None:
        """Publish a single micro-batch, for queries that write to multiple sinks."""


def subscribe(spark: SparkSession, topic: Topic, storage: str) -> str:
    """Register the topic's address in ``storage`` and return the topic ID.

    Spark tracks processed files by path, so a moved or copied topic would be reprocessed.
    Raises ``ValueError`` if the topic is already registered at a different address.
    """
    registry_dir = HadoopDirectory(spark, f"{storage}/topics")
    topic_id = topic.identity(spark)
    address = topic.address(spark)
    if (registered_address := registry_dir.settle(topic_id, address)) != address:
        raise ValueError(
            f"{storage} already follows this topic at {registered_address}; reading {address} would repeat it."
        )
    return topic_id


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by a Parquet directory, with a single writer and exactly-once delivery."""

    path: str
    seq_type: str = "bigint"
    files_per_batch: int | None = None

    @classmethod
    def existing(
        cls, spark: SparkSession, path: str, files_per_batch: int | None = None
    ) -> FolderTopic:
        """Open the existing topic at ``path``, inferring the type of ``seq`` from its files."""
        column_types = dict(
            configure(spark).read.parquet(path, recursiveFileLookup=True).dtypes
        )
        return cls(path, column_types["seq"], files_per_batch)

    @property
    def schema(self) -> str:
        """The record schema. The three columns after ``seq`` are only populated in data captured from a broker."""
        broker_columns = "partition_no int, offset_no bigint, broker_time timestamp"
        return (
            f"seq {self.seq_type}, {broker_columns}, record_key binary, payload binary"
        )

    def address(self, spark: SparkSession) -> str:
        """Return the absolute path with symlinks resolved."""
        return HadoopDirectory(spark, self.path).address()

    def identity(self, spark: SparkSession) -> str:
        """Return the topic ID stored by the writer, or else a hash of the address. Readers never write the ID file."""
        topic_dir = HadoopDirectory(spark, self.path)
        return (
            topic_dir.read_text(_TOPIC_ID_FILE)
            if topic_dir.has(_TOPIC_ID_FILE)
            else _hash_address(topic_dir.address())
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all records, starting from the earliest. The directory exists once a writer has called ``claim``."""
        return stream_parquet(
            spark, self.path, self.schema, self.files_per_batch, nested=True
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the records published so far as a batch DataFrame."""
        return (
            configure(spark)
            .read.schema(self.schema)
            .parquet(self.path, recursiveFileLookup=True)
        )

    def claim(self, spark: SparkSession, checkpoint: str) -> None:
        """Persist the topic ID. A second writer is rejected because its batches would be mistaken for replays."""
        topic_dir = HadoopDirectory(spark, self.path)
        checkpoint_dir = HadoopDirectory(spark, checkpoint)
        if not checkpoint_dir.exists() and topic_dir.names():
            raise ValueError(
                f"{self.path} already has another writer; choose a new folder."
            )
        checkpoint_dir.create()
        topic_dir.settle(_TOPIC_ID_FILE, self.identity(spark))

    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends records and preserves their ``seq``."""
        return (
            to_topic_records(records)
            .writeStream.format("parquet")
            .option("path", self.address(records.sparkSession))
        )

    def publish(self, records: DataFrame, batch_id: int) -> None:
        """Atomically write a batch to its own subdirectory. Idempotent for a given ``batch_id``."""
        topic_dir = HadoopDirectory(records.sparkSession, self.path)
        if not topic_dir.has(batch_dir_name := f"batch-{batch_id}"):
            topic_dir.add_folder(
                batch_dir_name, to_topic_records(records).write.parquet
            )


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic with at-least-once delivery. Requires Spark's ``spark-sql-kafka`` package."""

    bootstrap_servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)
    records_per_batch: int = KAFKA_BATCH_RECORDS

    def address(self, spark: SparkSession) -> str:
        """Return an address based only on the topic name, so it is stable across broker changes."""
        return f"kafka:{self.name}"

    def identity(self, spark: SparkSession) -> str:
        """Return a short hash of the address."""
        return _hash_address(self.address(spark))

    def read_options(self) -> dict[str, str]:
        """Return the Kafka source options. By default, start at the earliest offset and tolerate data loss."""
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "maxOffsetsPerTrigger": str(self.records_per_batch),
            **self.options,
        }

    def write_options(self) -> dict[str, str]:
        """Return the Kafka sink options."""
        return {
            "kafka.bootstrap.servers": self.bootstrap_servers,
            "topic": self.name,
            **self.options,
        }

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all records, starting from the earliest offset."""
        return from_kafka(
            configure(spark)
            .readStream.format("kafka")
            .options(**self.read_options())
            .load()
        )

    def claim(self, spark: SparkSession, checkpoint: str) -> None:
        """Do nothing, since Kafka supports multiple producers."""

    def writer(self, records: DataFrame) -> DataStreamWriter:
        """Return a stream writer that publishes records with a null key."""
        return (
            to_kafka(records)
            .writeStream.format("kafka")
            .options(**self.write_options())
        )

    def publish(self, records: DataFrame, batch_id: int) -> None:
        """Write a batch to Kafka. Not idempotent: a replayed batch is sent again."""
        to_kafka(records).write.format("kafka").options(**self.write_options()).save()


def to_topic_records(df: DataFrame) -> DataFrame:
    """Convert rows with a ``seq`` and a string ``payload`` to unkeyed UTF-8 records."""
    return df.select(
        "seq",
        lit(None).cast("binary").alias("record_key"),
        col("payload").cast("binary"),
    )


def from_kafka(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka source rows to topic records, using the broker timestamp for ordering across partitions."""
    return kafka_df.select(
        struct("timestamp", "partition", "offset").alias("seq"),
        col("partition").alias("partition_no"),
        col("offset").alias("offset_no"),
        col("timestamp").alias("broker_time"),
        col("key").alias("record_key"),
        col("value").alias("payload"),
    )


def to_kafka(records: DataFrame) -> DataFrame:
    """Convert records to the key/value schema expected by the Kafka sink."""
    return to_topic_records(records).select(
        col("record_key").alias("key"), col("payload").alias("value")
    )


def _hash_address(address: str) -> str:
    return hashlib.sha256(address.encode()).hexdigest()[:12]
