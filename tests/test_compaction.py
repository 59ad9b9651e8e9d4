"""Tests that a compacted store matches one that merges all its batches on every read."""

import random
import re

import pytest

from pagetide.api import Reports
from pagetide.cli import main
from pagetide.schemas import EVENT_COLUMNS
from pagetide.sources.layouts import BucketedTable
from pagetide.streaming.pipeline import compact_keyed_tables
from pagetide.streaming.store import KeyedTables
from pagetide.transforms.arrival import with_store_seq
from pagetide.transforms.views import KEYED_TABLES
from tests.support import (
    to_row_multiset,
    append_table_file,
    event,
    flat,
    drop_last_commit,
    frame,
    get_query_plan,
    collect_tuples,
)


def write(tables, rows, batch_id):
    events_df = with_store_seq(
        frame(tables.spark, rows).select("seq", *EVENT_COLUMNS), 0
    )
    tables.create(events_df)
    tables.write(events_df, batch_id)


def corrupt_files(files):
    """Overwrite files with invalid Parquet so that any attempt to read them fails."""
    files = list(files)
    assert files
    for file in files:
        file.write_text("no longer Parquet")


def titles(df):
    return sorted(row.page_title for row in df.collect())


def test_compaction_after_any_batch_preserves_rows(spark, tmp_path, many_partitions):
    rng = random.Random(0)
    tables = KeyedTables(spark, str(tmp_path))
    written_rows = []
    # Randomize the sequence numbers so that older writes can arrive after a compaction.
    seqs = rng.sample(range(180), 180)
    for batch_id, num_buckets in enumerate((3, None, 2)):
        rows = [
            event(
                seq,
                f"06:0{rng.randrange(9)}",
                rng.choice("abc"),
                rng.randrange(30),
                page_id=rng.randrange(20),
            )
            for seq in seqs[batch_id::3]
        ]
        write(tables, rows, batch_id)
        written_rows += rows
        rows_before = to_row_multiset(tables.read_all().toArrow())
        assert tables.compact(num_buckets) == dict.fromkeys(KEYED_TABLES, 1)
        assert to_row_multiset(tables.read_all().toArrow()) == rows_before
        assert len(
            list(tmp_path.glob(f"compacted/users/version={batch_id + 1}/part-*"))
        ) == (num_buckets or 3)
    assert tables.compact() == dict.fromkeys(KEYED_TABLES, 0)
    for name, view in KEYED_TABLES.items():
        assert to_row_multiset(tables.read(name).toArrow()) == to_row_multiset(
            view.of(frame(spark, written_rows)).toArrow()
        )


def test_read_skips_compacted_batches_and_shuffles_only_newer_batches(spark, tmp_path):
    tables = KeyedTables(spark, str(tmp_path))
    write(tables, [event(seq, user_id=seq) for seq in range(40)], 0)
    tables.compact(4)
    assert "Exchange" not in get_query_plan(tables.read_all())
    corrupt_files(tmp_path.glob("*/batch=0/**/part-*"))
    write(
        tables,
        [
            event(50, user_id=7, page_id=7),
            event(51, domain="b.org", user_id=90, page_id=7),
        ],
        1,
    )
    for name in KEYED_TABLES:
        plan = get_query_plan(tables.read(name))
        assert plan.count("Exchange") == 1 and plan.index(
            "Bucketed: true"
        ) < plan.index("Exchange")
    assert tables.read("users").count() == tables.read("page_by_id").count() == 41
    assert re.search(
        r"\b40\b", Reports(spark, str(tmp_path)).article_count("a.org").first().document
    )


def test_lookup_reads_one_compacted_bucket_and_newer_batches(spark, tmp_path):
    tables = KeyedTables(spark, str(tmp_path), ["users", "page_by_id"])
    write(
        tables,
        [
            event(seq, domain=domain, user_id=seq)
            for seq in range(40)
            for domain in ("a.org", "c.org")
        ],
        0,
    )
    tables.compact(4)
    assert (
        titles(tables.look_up("users", 7)) == ["P7"]
        and titles(tables.look_up("page_by_id", 404)) == []
    )
    for name, key in (("users", "user_id"), ("page_by_id", "page_id")):
        version_dir = tmp_path / "compacted" / name / "version=1"
        (bucket_file_name,) = (
            spark.read.parquet(str(version_dir))
            .filter(f"{key} = 7")
            .select("_metadata.file_name")
            .first()
        )
        corrupt_files(
            file for file in version_dir.glob("part-*") if file.name != bucket_file_name
        )
    corrupt_files(tmp_path.glob("*/batch=0/**/part-*"))
    write(
        tables,
        [
            event(50, user_id=7, page_id=7),
            event(51, domain="b.org", user_id=90, page_id=7),
        ],
        1,
    )
    assert titles(tables.look_up("users", 7)) == ["P50"]
    assert titles(tables.look_up("page_by_id", 7)) == ["P50", "P51", "P7"]


def test_compaction_loses_no_rows_on_failure_or_concurrent_write(
    spark, tmp_path, monkeypatch
):
    tables = KeyedTables(spark, str(tmp_path), ["users"])
    original_write = BucketedTable._write
    write(tables, [event(1), event(2, user_id=2)], 0)

    def write_then_fail(table, df, path):
        original_write(table, df, path)
        raise OSError("storage went away")

    def write_with_concurrent_batch(table, df, path):
        write(tables, [event(3)], 1)
        original_write(table, df, path)

    monkeypatch.setattr(BucketedTable, "_write", write_then_fail)
    with pytest.raises(OSError, match="went away"):
        tables.compact()
    assert titles(tables.read("users")) == ["P1", "P2"] and titles(
        tables.look_up("users", 1)
    ) == ["P1"]
    monkeypatch.setattr(BucketedTable, "_write", write_with_concurrent_batch)
    assert tables.compact() == {"users": 1} and titles(tables.read("users")) == [
        "P2",
        "P3",
    ]


def test_consumer_resumes_after_compaction(spark, tmp_path, capsys):
    storage = tmp_path / "storage"
    for name in ("stored_users", "stored_pages", "stored_domains"):
        append_table_file(
            tmp_path,
            name,
            [
                event(1, page_title="adopted"),
                event(2, domain="b.org", user_id=2, page_title=None),
            ],
        )
    append_table_file(tmp_path, "flat_topic", [flat(event(5, page_id=1))])
    compact_keyed_tables(spark, str(tmp_path), str(storage))
    drop_last_commit(storage)
    append_table_file(
        tmp_path, "flat_topic", [flat(event(4, page_id=1)), flat(event(6))]
    )
    pages_df = compact_keyed_tables(spark, str(tmp_path), str(storage)).filter(
        "table_name = 'page_by_id'"
    )
    assert sorted(collect_tuples(pages_df.select("page_id", "page_title"))) == [
        (1, "P5"),
        (2, None),
        (6, "P6"),
    ]
    main(["compact", "--storage", str(storage)])
    assert capsys.readouterr().out.count(" 0 batches merged") == len(KEYED_TABLES)
    with pytest.raises(SystemExit, match="There is no table"):
        main(["compact", "--storage", str(tmp_path / "misspelt")])
