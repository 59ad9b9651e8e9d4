"""Readers for a data directory, which contains one ``<table>.parquet`` file or directory per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from pagetide.schemas import INPUT_TABLE_SCHEMAS
from pagetide.session import configure
from pagetide.sources.files import HadoopDirectory
from pagetide.transforms.events import filter_complete_events

# Maximum micro-batch input size per cluster core, used when no file limit is given.
BATCH_BYTES_PER_CORE = 256 << 20

# Effectively unlimited number of files per micro-batch.
ALL_FILES = 2**31 - 1

SOURCE_FILE_COLUMN = "source_file"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return (
        configure(spark)
        .read.schema(INPUT_TABLE_SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a stream, oldest file first."""
    return stream_parquet(
        spark, f"{data_dir}/{name}.parquet", INPUT_TABLE_SCHEMAS[name], files_per_batch
    )


def stream_backlog(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream for backlog processing.

    Each micro-batch includes all new files, and ``SOURCE_FILE_COLUMN`` holds each row's file path and size.
    """
    source_file = struct("_metadata.file_path", "_metadata.file_size")
    return stream_table(spark, data_dir, name, ALL_FILES).withColumn(
        SOURCE_FILE_COLUMN, source_file
    )


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
    nested: bool = False,
) -> DataFrame:
    """Read a Parquet file or directory as a stream. If ``nested``, read recursively without partition discovery."""
    # The file source tracks processed files by path, so canonicalise the path supplied by the caller.
    path = HadoopDirectory(spark, path).address()
    parent, _, basename = path.rpartition("/")
    if HadoopDirectory(spark, f"{parent}/.").has_file(basename):
        # The file source accepts a directory or a glob, but not a plain file path.
        path = f"{parent}/{{{basename}}}"
    return (
        file_stream_reader(spark, files_per_batch)
        .schema(schema)
        .parquet(path, recursiveFileLookup=nested)
    )


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create an oldest-first file stream reader, rate-limited by file count if given and otherwise by bytes."""
    # By default, the source skips files more than a week older than the newest file it has seen.
    reader = configure(spark).readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", get_max_batch_bytes(spark))


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the maximum input bytes per micro-batch for this cluster."""
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``page_events`` event log, dropping rows with missing fields."""
    return filter_complete_events(read_table(spark, data_dir, "page_events"))


def stream_events(
    spark: SparkSession, data_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read the event log as a stream, dropping rows with missing fields."""
    return filter_complete_events(
        stream_table(spark, data_dir, "page_events", files_per_batch)
    )


def read_requests(spark: SparkSession, data_dir: str, *routes: str) -> DataFrame:
    """Read the logged report requests for the given routes. The result may contain duplicates."""
    return read_table(spark, data_dir, "report_requests").filter(
        col("route").isin(*routes)
    )
