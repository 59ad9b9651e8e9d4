"""Readers for feed captures: one text file per connection, as written by ``curl`` or another feed recorder.

Files are read line by line so that Spark can split a large capture across tasks. Blank lines cannot be the
record delimiter: they may end in LF or CRLF, and consecutive blank lines make the split point ambiguous.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, left, length, pmod, unix_millis, when, xxhash64

from pagetide.session import configure
from pagetide.sources.files import HadoopDirectory
from pagetide.sources.inputs import file_stream_reader

# Number of file name hash buckets used to disambiguate ids of files with the same modification time.
_NAME_BUCKETS = 2**20


def read_capture_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files under ``path`` as input lines for ``assemble_frames``. Newer files get higher capture ids."""
    return _to_capture_lines(configure(spark).read.text(path, lineSep="\n"))


def stream_capture_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read capture lines as a stream. Each file is read once, so move it into ``path`` only when it is complete."""
    return _to_capture_lines(
        file_stream_reader(spark, files_per_batch).text(
            HadoopDirectory(spark, path).address(), lineSep="\n"
        )
    )


def _to_capture_lines(text_df: DataFrame) -> DataFrame:
    name_hash = xxhash64("_metadata.file_name")
    capture_id = unix_millis("_metadata.file_modification_time") * _NAME_BUCKETS + pmod(
        name_hash, _NAME_BUCKETS
    )
    line = col("value")
    return text_df.select(
        capture_id.alias("capture_id"),
        name_hash.alias("file"),
        col("_metadata.file_block_start").alias("block"),
        when(line.endswith("\r"), left(line, length(line) - 1))
        .otherwise(line)
        .alias("line"),
    )
