"""Tests for a store consuming one topic through different commands and paths, or several topics in sequence.

All messages are synthetic, including the deliberately malformed ones.
"""

import json
import os
import shutil
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from pagetide.api import Reports
from pagetide.cli import main
from pagetide.sources.captures import stream_capture_lines
from pagetide.sources.topics import FolderTopic, KafkaTopic, subscribe
from pagetide.streaming.counts import StreamMetricsRecorder
from pagetide.streaming.pipeline import consume_topic, run_application
from pagetide.streaming.runner import TriggerConfig
from pagetide.streaming.store import EventStore
from pagetide.transforms.arrival import with_store_seq
from pagetide.transforms.views import PAGES
from tests.support import (
    append_table_file,
    event,
    flat,
    frame,
    collect_tuples,
    write_tables,
)


def message(page_id, title="P"):
    performer = {"user_text": "Ann", "user_id": 1, "user_is_bot": False}
    fields = {
        "meta": {"dt": "2024-01-01T06:10:00Z", "domain": "a.org"},
        "performer": performer,
    }
    return f"data: {json.dumps(fields | {'page_id': page_id, 'page_title': title})}\n\n"


def totals(spark, storage_dir):
    store = EventStore(spark, str(storage_dir))
    return store.log.read().count(), sum(
        row.page_count for row in store.hourly.counts.read().collect()
    )


def titles(spark, storage_dir):
    return dict(
        collect_tuples(
            EventStore(spark, str(storage_dir))
            .keyed.read("page_by_id")
            .select("page_id", "page_title")
        )
    )


def test_all_commands_resume_from_shared_checkpoints(spark, tmp_path):
    captures_dir = tmp_path / "captures"
    storage_dir = tmp_path / "store"
    captures_dir.mkdir()
    (captures_dir / "one.txt").write_text(message(1) + message(2) + "data: {\n\n")
    (tmp_path / "link").symlink_to(captures_dir)
    storage_args = ["--storage", str(storage_dir)]
    topic_paths = {name: str(storage_dir / f"{name}_topic") for name in ("raw", "flat")}
    seed_dir = write_tables(
        tmp_path / "earlier", stored_domains=[{"domain": "gone.org"}]
    )
    main(
        [
            "ingest",
            "--captures",
            str(captures_dir),
            *storage_args,
            "--adopt-from",
            seed_dir,
        ]
    )
    main(["ingest", "--captures", str(tmp_path / "link"), *storage_args])
    main(
        [
            "flatten",
            "--raw-topic",
            topic_paths["raw"],
            "--flat-topic",
            topic_paths["flat"],
            *storage_args,
        ]
    )
    main(["consume", "--flat-topic", topic_paths["flat"], *storage_args])
    assert totals(spark, storage_dir) == (2, 2)
    assert {
        row.batch_id
        for row in StreamMetricsRecorder(spark, str(storage_dir)).read().collect()
    } == {0}

    # This topic's seq is a plain number, unlike that of the feed.
    append_table_file(
        tmp_path,
        "flat_topic",
        [flat(event(-1, page_id=1, page_title="Later")), {"seq": 0, "payload": b"{"}],
    )
    main(
        ["consume", "--flat-topic", str(tmp_path / "flat_topic.parquet"), *storage_args]
    )
    assert totals(spark, storage_dir) == (3, 3) and titles(spark, storage_dir) == {
        1: "Later",
        2: "P",
    }


def test_three_continuous_stages_consume_initially_empty_topics(spark, tmp_path):
    captures_dir = tmp_path / "captures"
    storage_dir = str(tmp_path / "store")
    captures_dir.mkdir()

    def wait_until(condition):
        deadline = time.monotonic() + 180
        while not condition() and not app_future.done() and time.monotonic() < deadline:
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        app_future = pool.submit(
            run_application,
            stream_capture_lines(spark, str(captures_dir)),
            storage_dir,
            TriggerConfig("1 second"),
        )
        try:
            wait_until(lambda: len(spark.streams.active) == 3)
            for file_index in range(2):
                (captures_dir / "_draft").write_text(
                    message(file_index) + "data: 42\n\ndata: {\n\n"
                )
                (captures_dir / "_draft").rename(captures_dir / f"{file_index}.txt")
                wait_until(
                    lambda: len(list(tmp_path.glob("store/stream_counts/*.json")))
                    == 3 * (file_index + 1)
                )
        finally:
            for query in spark.streams.active:
                query.stop()
        app_future.result()
    assert totals(spark, storage_dir) == (2, 2)
    assert {
        metric: count
        for _, metric, count in collect_tuples(
            StreamMetricsRecorder(spark, storage_dir).totals()
        )
    } == {
        "sent": 0,
        "sent_unlabelled": 4,
        "skipped": 2,
        "complete": 2,
        "incomplete": 2,
        "stored": 2,
        "quarantined": 2,
    }


def test_equivalent_topic_paths_do_not_create_duplicates(spark, tmp_path):
    append_table_file(tmp_path, "flat_topic", [flat(event(1)), flat(event(2))])
    path = tmp_path / "flat_topic.parquet"
    storage_dir = str(tmp_path / "store")
    (tmp_path / "link").symlink_to(path)
    relative_path = os.path.relpath(path, spark._jvm.System.getProperty("user.dir"))
    for path_variant in (
        path,
        relative_path,
        f"file://{path}/",
        tmp_path / "link",
        f"{path}/../{path.name}",
    ):
        consume_topic(spark, FolderTopic(str(path_variant)), storage_dir)
    assert totals(spark, storage_dir) == (2, 2)
    assert [file.name for file in path.iterdir()] == ["part-0.parquet"]


def test_copied_topic_keeps_identity_and_is_rejected_by_subscribed_store(
    spark, tmp_path
):
    topic, topic_copy = (
        FolderTopic(str(tmp_path / name)) for name in ("topic", "copy")
    )
    identity_before_claim = subscribe(spark, topic, str(tmp_path / "store"))
    topic.claim(spark, str(tmp_path / "checkpoint"))
    shutil.copytree(topic.path, topic_copy.path)
    assert topic.identity(spark) == topic_copy.identity(spark) == identity_before_claim
    with pytest.raises(ValueError, match="already follows this topic"):
        consume_topic(spark, topic_copy, str(tmp_path / "store"))
    assert (
        subscribe(spark, topic_copy, str(tmp_path / "other store"))
        == identity_before_claim
    )


def test_kafka_topic_keeps_identity_when_brokers_change(spark):
    topic = KafkaTopic("a:9092", "events")
    migrated_topic = KafkaTopic("b:9092", "events")
    other_topic = KafkaTopic("a:9092", "more")
    assert (
        topic.identity(spark)
        == migrated_topic.identity(spark)
        != other_topic.identity(spark)
    )


def test_last_consumed_topic_takes_precedence_regardless_of_seq(spark, tmp_path):
    storage_dir = str(tmp_path / "store")

    def append_and_consume(topic_name, *batches):
        for batch in batches:
            rows = [
                flat(event(seq, page_id=page_id, page_title=title))
                for seq, page_id, title in batch
            ]
            append_table_file(tmp_path / topic_name, "flat_topic", rows)
        consume_topic(
            spark,
            FolderTopic(
                str(tmp_path / topic_name / "flat_topic.parquet"), files_per_batch=1
            ),
            storage_dir,
        )
        return titles(spark, storage_dir)

    initial_titles = append_and_consume(
        "a", [(100, 1, "a100"), (7, 2, "a7"), (50, 3, "a50")], [(40, 3, "a40")]
    )
    assert initial_titles == {1: "a100", 2: "a7", 3: "a50"}
    assert append_and_consume("b", [(1, 1, "b1"), (7, 2, "B7")]) == {
        1: "b1",
        2: "B7",
        3: "a50",
    }
    assert append_and_consume("a", [(101, 2, "a101")]) == {1: "b1", 2: "a101", 3: "a50"}
    pages = json.loads(Reports(spark, storage_dir).pages_by_user(1).first().document)[
        "pages"
    ]
    assert [page["page_title"] for page in pages] == [
        "a7",
        "a40",
        "a50",
        "a100",
        "b1",
        "B7",
        "a101",
    ]
    assert {
        row[2:] for row in collect_tuples(EventStore(spark, storage_dir).audit())
    } == {(0, 0)}


def test_seq_ties_within_topic_are_broken_deterministically(spark):
    rows = [event(1, page_title=title) for title in ("b", "c", "a")]
    for ordered_rows in (rows, rows[::-1]):
        assert collect_tuples(
            PAGES.of(with_store_seq(frame(spark, ordered_rows), 0))
        ) == [("a.org", 1, "c")]
    with pytest.raises(TypeError, match="not of string"):
        with_store_seq(spark.createDataFrame([("1",)], "seq string"), 0)
