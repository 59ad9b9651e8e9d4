"""Logging and storage of evaluation metrics for the machine learning jobs."""

from __future__ import annotations

import json
import logging

from pyspark.sql import SparkSession
from pyspark.sql.functions import lit

from pagetide.session import resolve_storage_dir
from pagetide.sources.tables import SnapshotTable

logger = logging.getLogger(__name__)


def report_metrics(
    spark: SparkSession, storage: str | None, job_name: str, metrics: dict
) -> None:
    """Log a job's holdout metrics and write them as the next version of ``<storage>/metrics/<job_name>``."""
    logger.info("%s: %s", job_name, json.dumps(metrics))
    metric_columns = (
        lit(value).cast("double").alias(name) for name, value in metrics.items()
    )
    metrics_df = spark.range(1, numPartitions=1).select(*metric_columns)
    _get_metrics_table(spark, resolve_storage_dir(spark, storage), job_name).write(
        metrics_df
    )


def read_metrics(spark: SparkSession, storage: str, job_name: str) -> dict:
    """Read the metrics of a job's latest run from ``storage``."""
    return _get_metrics_table(spark, storage, job_name).read().first().asDict()


def _get_metrics_table(
    spark: SparkSession, storage: str, job_name: str
) -> SnapshotTable:
    return SnapshotTable(spark, f"{storage}/metrics/{job_name}")
