"""Tests for stored tables under retried, failed and multi-batch writes, and for the shared directory."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from pagetide import session
from pagetide.operators.keyed import sum_by_key
from pagetide.sources import tables
from pagetide.sources.files import HadoopDirectory
from pagetide.sources.tables import (
    BatchTable,
    RunningTotalsTable,
    SnapshotTable,
    write_documents,
)
from tests.support import collect_tuples


def counts(spark, *rows):
    return spark.createDataFrame(list(rows), "key string, n bigint")


def make_failing_df(spark):
    """Return a DataFrame whose last partition fails after the others have been written."""
    return spark.range(0, 8, numPartitions=8).select(
        lit("a").alias("key"),
        when(col("id") == 7, raise_error("disk on fire"))
        .otherwise(col("id"))
        .alias("n"),
    )


def create_sum_table(spark, path):
    return BatchTable(spark, path, merge=partial(sum_by_key, keys=["key"])).create(
        "key string, n bigint"
    )


def test_snapshot_overwrite_is_atomic(spark, tmp_path):
    table = SnapshotTable(spark, tmp_path, partition_by=["key"])
    first_snapshot_df = table.write(counts(spark, ("a", 1), ("b", 2)))
    with pytest.raises(PySparkException):
        table.write(make_failing_df(spark))
    assert sorted(collect_tuples(table.read())) == [("a", 1), ("b", 2)]
    table.write(counts(spark, ("a", 3)))
    assert collect_tuples(SnapshotTable(spark, tmp_path).read()) == [("a", 3)]
    assert first_snapshot_df.count() == 2 and table.superseded() == [
        f"{tmp_path}/version=0"
    ]


def test_batch_append_is_idempotent_across_retries_and_failures(spark, tmp_path):
    table = create_sum_table(spark, tmp_path)
    assert collect_tuples(table.read()) == []
    table.seed(counts(spark, ("a", 100)))
    table.append(counts(spark, ("a", 1)), 0)
    with pytest.raises(PySparkException):
        table.append(make_failing_df(spark), 1)
    reopened_table = create_sum_table(spark, tmp_path)
    reopened_table.seed(counts(spark, ("a", 100)))
    for _ in range(2):
        reopened_table.append(counts(spark, ("a", 10), ("b", 5)), 1)
    assert sorted(collect_tuples(table.read())) == [("a", 111), ("b", 5)]
    assert collect_tuples(table.read(before=1)) == [("a", 101)]


def test_running_totals_read_from_latest_rollup_without_listing_directories(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "TOTALS_EVERY", 3)
    table = RunningTotalsTable(
        spark, tmp_path, merge=partial(sum_by_key, keys=["key"])
    ).create("key string, n bigint")
    with monkeypatch.context() as patch:
        patch.delattr(HadoopDirectory, "names")
        table.seed(counts(spark, ("a", 1)))
        for batch_id in range(7):
            table.append(counts(spark, ("a", 2**batch_id)), batch_id)
            assert collect_tuples(table.read(before=batch_id + 1)) == [
                ("a", 2 ** (batch_id + 1))
            ]
    assert collect_tuples(table.read(before=2)) == [("a", 4)]
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "totals=6",
        "batch=6",
    }
    (tmp_path / "totals=6").rename(tmp_path / "_not_yet_published")
    assert collect_tuples(table.read()) == [("a", 128)]


def test_directory_listing_preserves_special_characters(spark, tmp_path):
    directory = HadoopDirectory(spark, tmp_path / "a, b c")
    assert directory.names() == []
    directory.create()
    assert directory.names() == []
    for name in ("x, y", "z]"):
        directory.add_text(name, "")
    assert sorted(directory.names()) == ["x, y", "z]"]


def test_table_rejects_mismatched_checkpoint_or_schema(spark, tmp_path):
    table = create_sum_table(spark, tmp_path)
    table.append(counts(spark, ("a", 1)), 0)
    table.append(counts(spark, ("a", 1)), 1)
    with pytest.raises(ValueError, match="checkpoint"):
        table.append(counts(spark, ("a", 1)), 0)
    with pytest.raises(ValueError, match="in use"):
        table.seed(counts(spark, ("a", 1)))
    with pytest.raises(ValueError, match="holds"):
        BatchTable(spark, tmp_path).create("key string")
    with pytest.raises(FileNotFoundError):
        BatchTable(spark, tmp_path / "missing").read()


def test_documents_are_wrapped_with_label_columns(spark, tmp_path):
    df = spark.createDataFrame(
        [("a}", None, "[1]")], "key string, part int, document string"
    )
    output_dir = Path(write_documents(df.coalesce(1), tmp_path))
    assert (
        next(output_dir.glob("part-*")).read_text()
        == '{"key":"a}","part":null,"document":[1]}\n'
    )


def test_storage_and_checkpoints_default_to_shared_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert session.resolve_storage_dir(spark, None).startswith(shared_dir)
    assert session.resolve_storage_dir(spark, None) != session.resolve_storage_dir(
        spark, None
    )
    assert shared_dir in spark.sparkContext.getCheckpointDir()


def test_cluster_without_shared_dir_raises(spark, monkeypatch):
    monkeypatch.setattr(session, "SHARED_FOLDER_SETTING", "pagetide.test.unset")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "spark://cluster.invalid:7077")
    with pytest.raises(RuntimeError, match="all executors share"):
        session.get_shared_dir(spark)
