"""Bucketed and partitioned table layouts that reduce shuffles and scans during merges and lookups."""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32
from pyspark.sql.types import StructType

from pagetide.sources.files import HadoopDirectory
from pagetide.sources.tables import BatchTable, SnapshotTable

# Config key and default value for the bucket count of a new ``LookupTable``.
LOOKUP_BUCKETS_SETTING = "spark.pagetide.lookupBuckets"
LOOKUP_BUCKETS = 8

_BUCKETS_FILE = "_buckets"


class BucketedTable(SnapshotTable):
    """A snapshot table bucketed and sorted by ``keys``, so joins on those keys do not shuffle it.

    Unless ``buckets`` is given, an existing table keeps its bucket count and a new table uses the session's
    shuffle partition count. Spark only supports bucketing through its catalog, so a temporary entry is
    registered for each read or write. The directory is self-contained and can be used from any session.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        buckets: int | None = None,
    ):
        super().__init__(spark, HadoopDirectory(spark, path).address())
        self.keys = list(keys)
        self.buckets = (
            buckets
            or self._stored_buckets()
            or int(spark.conf.get("spark.sql.shuffle.partitions"))
        )

    def read_or(self, initial: DataFrame) -> DataFrame:
        """Return the latest version, or ``initial`` if none exists, partitioned to match the next version's buckets."""
        rows = super().read_or(initial)
        return (
            rows
            if self._stored_buckets() == self.buckets
            else rows.repartition(self.buckets, *self.keys)
        )

    def _stored_buckets(self) -> int | None:
        versions = self.versions()
        return self._buckets_of(f"version={versions[-1]}") if versions else None

    def _buckets_of(self, version_dir: str) -> int:
        return int(self.folder.read_text(f"{version_dir}/{_BUCKETS_FILE}"))

    def _write(self, rows: DataFrame, path: str) -> None:
        writer = (
            rows.write.bucketBy(self.buckets, *self.keys)
            .sortBy(*self.keys)
            .option("path", path)
        )
        with self._catalog_entry() as table_name:
            writer.saveAsTable(table_name, "parquet")
        HadoopDirectory(self.spark, path).add_text(_BUCKETS_FILE, str(self.buckets))

    def _scan(self, names: Sequence[str]) -> DataFrame:
        if not names:
            return self.empty()
        (version_dir,), key_list = names, ", ".join(self.keys)
        bucket_spec = f"CLUSTERED BY ({key_list}) SORTED BY ({key_list}) INTO {self._buckets_of(version_dir)} BUCKETS"
        with self._catalog_entry() as table_name:
            statement = f"CREATE TABLE {table_name} ({self.schema.toDDL()}) USING parquet {bucket_spec} LOCATION :path"
            self.spark.sql(statement, {"path": self.folder.child(version_dir)})
            return self.spark.table(table_name)

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a unique session catalog table name and drop it on exit. The table is external, so its files remain."""
        table_name = f"spark_catalog.default.pagetide_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")


class LookupTable(BatchTable):
    """A batch table hash-partitioned by the integer ``key``, so a point lookup reads only one bucket.

    Within the bucket, Bloom filters skip row groups that do not contain the key. A hot key only makes
    its bucket larger: adaptive query execution splits it across multiple tasks and files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        partition_by: Sequence[str] = (),
        **options,
    ):
        super().__init__(
            spark,
            path,
            partition_by=["bucket", *partition_by],
            lookup_by=[key],
            **options,
        )
        self.key = key

    def create(self, schema: StructType | str):
        """Create the table if it does not exist. The bucket count is fixed at creation."""
        self.folder.settle(
            _BUCKETS_FILE,
            self.spark.conf.get(LOOKUP_BUCKETS_SETTING, str(LOOKUP_BUCKETS)),
        )
        return super().create(schema)

    def look_up(self, key_value: int) -> DataFrame:
        """Return the rows for a key, without listing files in other buckets."""
        bucket_dirs = self._folders_of(key_value)
        return self._merged(
            self._scan(bucket_dirs).filter(col(self.key) == key_value), len(bucket_dirs)
        )

    def written_for(self, key_value: int, since: int) -> DataFrame:
        """Return the unmerged rows for a key from batch ``since`` onwards."""
        return self._scan(self._folders_of(key_value, since)).filter(
            col(self.key) == key_value
        )

    def _folders_of(self, key_value: int, since: int = BatchTable.SEED) -> list[str]:
        bucket = zlib.crc32(str(key_value).encode()) % self._buckets()
        if since == self.SEED:
            return self.folder.matching(f"batch=*/bucket={bucket}")
        return list(
            filter(
                self.folder.has,
                (
                    f"batch={batch_id}/bucket={bucket}"
                    for batch_id in self.batches(since)
                ),
            )
        )

    def _buckets(self) -> int:
        if not self.folder.has(_BUCKETS_FILE):
            raise FileNotFoundError(
                f"There is no table with lookup buckets at {self.folder.path}."
            )
        return int(self.folder.read_text(_BUCKETS_FILE))

    def _write(self, rows: DataFrame, path: str) -> None:
        bucket = crc32(col(self.key).cast("string").cast("binary")) % self._buckets()
        super()._write(rows.withColumn("bucket", bucket), path)


class CompactedTable(BucketedTable):
    """A compacted snapshot of ``source``, bucketed by ``keys``, a subset of its merge keys.

    Version N covers all batches before N. A read shuffles only rows from newer batches and merges them into
    the buckets, so compacted batches are neither reread nor reshuffled. The source is never modified and
    may be written to concurrently.
    """

    def __init__(
        self,
        source: BatchTable,
        path: str,
        keys: Sequence[str],
        merge: Callable[[DataFrame], DataFrame],
        buckets: int | None = None,
    ):
        super().__init__(source.spark, path, keys, buckets)
        self.source, self._merge = source, merge

    def refresh(self) -> int:
        """Compact the batches committed since the latest version and return their count."""
        new_batch_ids = self.source.batches(self._newest()[1])
        if new_batch_ids:
            # A listing can miss a concurrent commit. ``current`` lists again and sees every batch up to the last id.
            self.write(
                self.current(before=new_batch_ids[-1] + 1),
                version=new_batch_ids[-1] + 1,
            )
        return len(new_batch_ids)

    def current(self, before: int | None = None) -> DataFrame:
        """Return the merged source rows, optionally limited to batches ``before`` an uncompacted batch id."""
        snapshot, next_batch_id = self._newest()
        new_batch_ids = self.source.batches(next_batch_id, before)
        if not new_batch_ids:
            return snapshot
        new_rows = self.source.written(new_batch_ids)
        if (
            next_batch_id == BatchTable.SEED
            or self._buckets_of(f"version={next_batch_id}") != self.buckets
        ):
            return self._merged(
                snapshot.union(new_rows).repartition(self.buckets, *self.keys)
            )
        # A union of co-partitioned inputs preserves their partitioning, so the merge needs no extra shuffle.
        return self._merged(
            snapshot.union(new_rows.repartition(self.buckets, *self.keys))
        )

    def look_up(self, key_value: int) -> DataFrame:
        """Look up a key of a ``LookupTable`` source, reading one snapshot bucket and one bucket per newer batch."""
        snapshot, next_batch_id = self._newest()
        return self._merged(
            snapshot.filter(col(self.source.key) == key_value).union(
                self.source.written_for(key_value, next_batch_id)
            )
        )

    def _newest(self) -> tuple[DataFrame, int]:
        """Return the latest snapshot and the id of the first uncompacted batch."""
        versions = self.versions()
        if not versions:
            return self.source.empty(), BatchTable.SEED
        return self._scan([f"version={versions[-1]}"]), versions[-1]

    def _merged(self, rows: DataFrame) -> DataFrame:
        return self._merge(rows).select(*rows.columns)


class DatePartitionedTable(BatchTable):
    """A table partitioned by ``event_date``. Each batch replaces only the date partitions it has rows for."""

    def __init__(self, spark: SparkSession, path: str, sort_by: Sequence[str] = ()):
        super().__init__(spark, path, partition_by=["event_date"], sort_by=sort_by)

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest version of each date partition, optionally limited to batches ``before`` a batch id."""
        path_parts = (
            name.removeprefix("batch=").split("/")
            for name in self.folder.matching("batch=*/event_date=*")
        )
        partitions = sorted((int(batch_id), date) for batch_id, date in path_parts)
        latest_batch_by_date = {
            date: batch_id
            for batch_id, date in partitions
            if before is None or batch_id < before
        }
        return self._scan(
            [
                f"batch={batch_id}/{date}"
                for date, batch_id in latest_batch_by_date.items()
            ]
        )
