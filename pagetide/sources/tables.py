"""Parquet tables with atomic, retry-safe writes.

Rows are written to a hidden staging directory and committed with an atomic rename, the same file system
guarantee that streaming checkpoints require. Committed directories are immutable and never deleted.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, regexp_replace, struct
from pyspark.sql.types import StructType

from pagetide.functions.strict_json import to_json_document
from pagetide.session import configure
from pagetide.sources.files import HadoopDirectory

_SCHEMA_FILE = "_schema.json"

# Number of batches between full snapshots of the running totals.
TOTALS_EVERY = 16


class _StoredTable:
    """Base class for Parquet tables partitioned by ``partition_by`` and sorted within files by ``sort_by``.

    Columns in ``lookup_by`` get Parquet Bloom filters, so point lookups skip row groups that
    do not contain the value.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
        lookup_by: Sequence[str] = (),
    ):
        self.spark = configure(spark)
        self.folder = HadoopDirectory(spark, path)
        self.partition_by = list(partition_by)
        self.sort_by = list(sort_by)
        self.lookup_by = list(lookup_by)
        self._schema: StructType | None = None

    @property
    def schema(self) -> StructType:
        """The schema that the table was created with."""
        if self._schema is None:
            if not self.folder.has(_SCHEMA_FILE):
                raise FileNotFoundError(f"There is no table at {self.folder.path}.")
            self._schema = StructType.fromJson(
                json.loads(self.folder.read_text(_SCHEMA_FILE))
            )
        return self._schema

    def create(self, schema: StructType | str):
        """Create the table if it does not exist. Raise ``ValueError`` if it exists with a different schema."""
        schema = (
            StructType.fromDDL(schema) if isinstance(schema, str) else schema
        ).toNullable()
        if self._schema is None and not self.folder.has(_SCHEMA_FILE):
            self.folder.add_text(_SCHEMA_FILE, schema.json())
            self._schema = schema
        if self.schema.simpleString() != schema.simpleString():
            raise ValueError(
                f"{self.folder.path} holds {self.schema.simpleString()}, not {schema.simpleString()}."
            )
        return self

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema, which the optimiser recognises as an empty relation."""
        null_columns = [
            lit(None).cast(field.dataType).alias(field.name) for field in self.schema
        ]
        return self.spark.range(1).select(*null_columns).limit(0)

    def _publish(self, rows: DataFrame, name: str) -> None:
        self.folder.add_folder(
            name, partial(self._write, rows.select(*self.schema.names))
        )

    def _write(self, rows: DataFrame, path: str) -> None:
        if self.partition_by:
            # Rebalance to avoid small files and split skewed partitions.
            rows = rows.hint("rebalance", *self.partition_by)
        if self.sort_by:
            rows = rows.sortWithinPartitions(*self.partition_by, *self.sort_by)
        writer = rows.write.partitionBy(*self.partition_by).option(
            "parquet.bloom.filter.adaptive.enabled", True
        )
        for column in self.lookup_by:
            writer = writer.option(f"parquet.bloom.filter.enabled#{column}", True)
        writer.parquet(path)

    def _scan(self, names: Sequence[str]) -> DataFrame:
        if not names:
            return self.empty()
        reader = self.spark.read.schema(self.schema).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*map(self.folder.child, names)).select(*self.schema.names)


class SnapshotTable(_StoredTable):
    """A table written as full snapshots. Readers see the latest committed ``version=N`` directory."""

    def write(self, rows: DataFrame, version: int | None = None) -> DataFrame:
        """Commit ``rows`` as the next version and return them read back from storage.

        Streams pass their batch id as ``version`` so that replaying a batch is a no-op.
        """
        self.create(rows.schema)
        if version is None:
            version = max(self.versions(), default=-1) + 1
        if not self.folder.has(f"version={version}"):
            self._publish(rows, f"version={version}")
        return self._scan([f"version={version}"])

    def read(self) -> DataFrame:
        """Read the latest version, or return an empty DataFrame if none exists."""
        return self._scan([f"version={version}" for version in self.versions()[-1:]])

    def versions(self) -> list[int]:
        """List the committed versions in ascending order."""
        return _list_partition_numbers(self.folder, "version")

    def read_or(self, initial: DataFrame) -> DataFrame:
        """Read the latest version projected to the columns of ``initial``, or return ``initial`` if none exists."""
        return self.read().select(*initial.columns) if self.versions() else initial

    def superseded(self) -> list[str]:
        """List the directories of older versions, which a retention job may delete."""
        return [
            self.folder.child(f"version={version}") for version in self.versions()[:-1]
        ]


class BatchTable(_StoredTable):
    """An append-only streaming table with one directory per micro-batch.

    Writes need no directory listing, so their cost depends only on the batch size. Without ``merge``
    the table is a plain log. With it, each batch holds upserts or increments already reduced to one
    row per key, and ``merge`` applies the same reduction across batches on read.
    """

    # Batch id reserved for initial rows loaded before the stream starts.
    SEED = -1

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        **layout: Sequence[str],
    ):
        super().__init__(spark, path, **layout)
        self._merge = merge

    def seed(self, rows: DataFrame) -> None:
        """Load the initial rows into a new table. Subsequent calls are no-ops."""
        if self.folder.has(f"batch={self.SEED}"):
            return
        if self.folder.has("batch=0"):
            raise ValueError(
                f"{self.folder.path} is already in use, so it cannot be given initial rows."
            )
        self._publish(rows, f"batch={self.SEED}")

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch and return it read back from storage. Replaying the latest batch is a no-op."""
        if self.folder.has(f"batch={batch_id + 1}"):
            raise ValueError(
                f"{self.folder.path} is beyond batch {batch_id}. "
                "A table must stay with the checkpoint that it was written from."
            )
        if not self.folder.has(f"batch={batch_id}"):
            self._publish(rows, f"batch={batch_id}")
        return self._scan([f"batch={batch_id}"])

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table, optionally limited to batches ``before`` a batch id.

        A job that reads its own earlier output passes its current batch id, so replays are deterministic.
        """
        batch_ids = self.batches(before=before)
        return self._merged(self.written(batch_ids), len(batch_ids))

    def batches(self, since: int = SEED, before: int | None = None) -> list[int]:
        """List the committed batch ids in ``[since, before)``, in ascending order."""
        committed_ids = _list_partition_numbers(self.folder, "batch")
        return [
            batch_id
            for batch_id in committed_ids
            if batch_id >= since and (before is None or batch_id < before)
        ]

    def written(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the unmerged rows of the given batches."""
        return self._scan([f"batch={batch_id}" for batch_id in batch_ids])

    def has_batches(self, before: int) -> bool:
        """Return whether any batch precedes the given batch id. Does not trigger a Spark job."""
        return before > 0 or self.folder.has(f"batch={self.SEED}")

    def _merged(self, rows: DataFrame, num_dirs: int) -> DataFrame:
        return (
            self._merge(rows).select(*self.schema.names)
            if self._merge and num_dirs > 1
            else rows
        )


class RunningTotalsTable(BatchTable):
    """Running totals that a stream reads in every batch. Size grows with the time range at most, not data volume.

    The merged rows are snapshotted every ``TOTALS_EVERY`` batches, so a read with ``before`` opens
    a few known directories and needs no table listing.
    """

    def append(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch, snapshot the totals if due, and return the batch read back from storage."""
        appended_rows = super().append(rows, batch_id)
        if (batch_id + 1) % TOTALS_EVERY == 0 and not self.folder.has(
            f"totals={batch_id + 1}"
        ):
            self._publish(
                self._since(batch_id + 1 - TOTALS_EVERY, batch_id + 1),
                f"totals={batch_id + 1}",
            )
        return appended_rows

    def read(self, before: int | None = None) -> DataFrame:
        """Read the totals, optionally limited to batches ``before`` a batch id."""
        if before is None:
            before = max(_list_partition_numbers(self.folder, "batch"), default=-1) + 1
        start = before - before % TOTALS_EVERY
        # A read can occur between a batch commit and its totals snapshot; fall back to the previous snapshot.
        return self._since(
            (
                start - TOTALS_EVERY
                if start and not self.folder.has(f"totals={start}")
                else start
            ),
            before,
        )

    def _since(self, start: int, before: int) -> DataFrame:
        first_batch_id = (
            self.SEED if start == 0 and self.has_batches(before=0) else start
        )
        rows = self._scan(
            [f"batch={batch_id}" for batch_id in range(first_batch_id, before)]
        )
        if start == 0:
            return self._merged(rows, before - first_batch_id)
        return self._merged(
            rows.union(self._scan([f"totals={start}"])), before - first_batch_id + 1
        )


def write_documents(documents: DataFrame, path: str) -> str:
    """Write documents as JSON Lines to a new ``version=N`` directory and return its path.

    If there are columns besides ``document``, each line is an object with those fields followed by ``document``.
    """
    line = col("document")
    if extra_columns := [name for name in documents.columns if name != "document"]:
        json_prefix = regexp_replace(
            to_json_document(struct(*extra_columns)), r"\}\z", ","
        )
        line = concat(json_prefix, lit('"document":'), line, lit("}"))
    return write_lines(documents.select(line), path)


def write_lines(lines: DataFrame, path: str) -> str:
    """Write a single string column as text to a new ``version=N`` directory and return its path."""
    output_dir = HadoopDirectory(lines.sparkSession, path)
    version_dir = (
        f"version={max(_list_partition_numbers(output_dir, 'version'), default=-1) + 1}"
    )
    output_dir.add_folder(version_dir, lines.write.text)
    return output_dir.child(version_dir)


def _list_partition_numbers(directory: HadoopDirectory, kind: str) -> list[int]:
    """List the values of N for the ``<kind>=N`` entries, in ascending order."""
    matches = (re.fullmatch(rf"{kind}=(-?\d+)", name) for name in directory.names())
    return sorted(int(match[1]) for match in matches if match)
