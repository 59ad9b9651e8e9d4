"""Spark session configuration and shared storage for intermediate data."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Required for correct results, so these are applied to every session passed to a job.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # A JSON object with duplicate keys is still valid; the last value wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Parse a field with a type mismatch as null and keep the rest of the record.
    "spark.sql.json.enablePartialResults": "true",
}

# Performance tuning only, so these never override a value set by the caller.
PREFERRED_SETTINGS = {
    # The default, INT96, has no min/max statistics, which prevents data skipping on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Skip the sort in a sort-merge join when each bucket is a single sorted file.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}


def build_session(
    app_name: str = "pagetide", master: str | None = None, **settings: str
) -> SparkSession:
    """Get or create a configured session. Leave ``master`` unset under ``spark-submit``."""
    builder = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Long-running streams checkpoint in every batch; let Spark clean up unreferenced checkpoints.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Capturing the Python call site costs about a dozen JVM calls per column, repeated in every batch.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=settings)
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to ``spark``. Every reader calls this."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    defaults = dict(PREFERRED_SETTINGS)
    if _is_local(spark):
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, named by ``spark.checkpoint.dir``.

    Only a single-machine session may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local(spark):
            raise RuntimeError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="pagetide-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_storage_dir(spark: SparkSession, storage: str | None) -> str:
    """Return the root path for a job's tables: ``storage`` if given, else a unique path in the shared directory."""
    if storage is not None:
        return str(storage).rstrip("/")
    return f"{get_shared_dir(spark)}/pagetide-{uuid.uuid4().hex}"


def truncate_lineage(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_iteration(rows: DataFrame) -> DataFrame:
    """Truncate lineage in an iterative job by writing ``rows`` to the shared directory and reading them back.

    A checkpoint retains Spark's size estimate, which compounds with every join until, after about a dozen
    iterations, planning takes longer than execution. A Parquet round trip resets the estimate to the actual size.
    """
    path = resolve_storage_dir(rows.sparkSession, None)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results, or raise the first failure.

    The actions inherit the caller's job group, so stopping a stream also cancels them.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
