"""Tests for per-batch streaming metrics and the producer log of sent and skipped messages."""

import logging
import re
from collections import defaultdict

import pytest
from pyspark.errors import StreamingQueryException

from pagetide.cli import main
from pagetide.sources.tables import BatchTable, RunningTotalsTable
from pagetide.sources.topics import FolderTopic
from pagetide.streaming.counts import StreamMetricsRecorder
from pagetide.streaming.novelty import stream_article_counts
from pagetide.streaming.pipeline import stream_producer_log
from pagetide.streaming.runner import TriggerConfig
from pagetide.streaming.windows import stream_closed_hours, stream_late_events
from pagetide.transforms.feed import classify_messages
from tests.support import append_table_file, event, drop_last_commit, collect_tuples

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


def read_batch_metrics(spark, storage_dir):
    metrics_by_batch = defaultdict(dict)
    for _, batch_id, metric, count in collect_tuples(
        StreamMetricsRecorder(spark, str(storage_dir)).read()
    ):
        metrics_by_batch[batch_id][metric] = count
    return [metrics_by_batch[batch_id] for batch_id in sorted(metrics_by_batch)]


def make_capture(capture_id, *payloads):
    return {
        "capture_id": capture_id,
        "body": "".join(f"data: {payload}\n\n" for payload in payloads) + ":ping\n",
    }


def test_every_message_is_logged_once_with_its_outcome(spark, tmp_path, caplog, capsys):
    caplog.set_level(logging.INFO, "pagetide")
    storage_dir = tmp_path / "storage"
    # Synthetic messages; the last three are deliberately malformed.
    labelled_payloads = [
        '{"meta": {"dt": "\\u0078", "request_id": "r"}}',
        '{"meta": {"dt": null, "request_id": 7}}',
    ]
    append_table_file(
        tmp_path,
        "feed_captures",
        [make_capture(1, *labelled_payloads, '{"meta": {"dt": "y"}}', "null")],
    )
    stream_producer_log(spark, str(tmp_path), str(storage_dir))
    drop_last_commit(storage_dir)
    append_table_file(
        tmp_path, "feed_captures", [make_capture(2, "42", "", '{"a": 1} x', '{"meta":')]
    )
    assert sorted(
        collect_tuples(stream_producer_log(spark, str(tmp_path), str(storage_dir)))
    ) == [
        (1, 1, "sent", "x", "r", None),
        (1, 2, "sent", None, None, None),
        (1, 3, "sent_unlabelled", "y", None, None),
        (1, 4, "sent_unlabelled", None, None, None),
        (2, 1, "sent_unlabelled", None, None, None),
        (2, 2, "skipped", None, None, ""),
        (2, 3, "skipped", None, None, '{"a": 1} x'),
        (2, 4, "skipped", None, None, '{"meta":'),
    ]
    reasons_df = (
        BatchTable(spark, storage_dir / "producer_log")
        .read()
        .select("frame_no", "reason")
        .dropna()
    )
    assert dict(collect_tuples(reasons_df)) == {
        2: "empty",
        3: "trailing_text",
        4: "not_json",
    }
    assert (
        FolderTopic.existing(spark, str(storage_dir / "raw_topic")).read(spark).count()
        == 5
    )
    assert read_batch_metrics(spark, storage_dir) == [
        {"sent": 2, "sent_unlabelled": 2, "skipped": 0},
        {"sent": 0, "sent_unlabelled": 1, "skipped": 3},
    ]
    assert (
        caplog.text.count("publish, batch 0") == 1
        and "batch 1: 0 sent, 1 sent_unlabelled, 3 skipped" in caplog.text
    )
    main(["counts", "--storage", str(storage_dir)])
    assert re.search(r"publish\| +skipped\| +3\|", capsys.readouterr().out)


def test_invalid_utf8_message_is_skipped(spark):
    columns = (
        "1 AS capture_id",
        "1 AS frame_no",
        "'message' AS frame_type",
        "CAST(X'22FF22' AS STRING) AS payload",
    )
    classified_df = classify_messages(spark.range(1).selectExpr(*columns))
    assert collect_tuples(classified_df.select("outcome", "reason")) == [
        ("skipped", "not_utf8")
    ]


def test_late_events_are_counted_per_batch(spark, tmp_path):
    first_batch = [event(1, "06:00"), event(2, "08:00"), event(3, "06:30")]
    for rows in (
        first_batch,
        [event(4, "06:40"), event(5, "05:00"), event(6, "07:59"), event(7, "09:00")],
    ):
        append_table_file(tmp_path, "page_events", rows)
        stream_late_events(spark, str(tmp_path), str(tmp_path / "late"))
        stream_closed_hours(spark, str(tmp_path), str(tmp_path / "closed"))
    assert read_batch_metrics(spark, tmp_path / "late") == [
        {"events": 3, "late": 1},
        {"events": 4, "late": 2},
    ]
    assert [
        tuple(metrics.values())
        for metrics in read_batch_metrics(spark, tmp_path / "closed")
    ] == [(3, 0), (4, 2)]


def test_catalogue_is_loaded_in_bounded_batches_before_events(
    spark, tmp_path, monkeypatch
):
    append_table_file(
        tmp_path, "page_events", [event(1, page_id=5), event(2, page_id=9)]
    )
    append_table_file(
        tmp_path,
        "page_events",
        [event(3, page_id=9), event(4, domain="b.org", page_id=0)],
    )
    for first_page_id in (0, 2, 4):
        append_table_file(
            tmp_path,
            "stored_pages",
            [
                event(0, page_id=page_id)
                for page_id in (first_page_id, first_page_id + 1)
            ],
        )
    original_append = RunningTotalsTable.append
    storage_dir = str(tmp_path / "storage")

    def fail_on_last_catalogue_batch(table, df, batch_id):
        if batch_id == 2:
            raise OSError("storage went away")
        return original_append(table, df, batch_id)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(RunningTotalsTable, "append", fail_on_last_catalogue_batch)
        stream_article_counts(spark, str(tmp_path), storage_dir, ONE_FILE_PER_BATCH)
    assert len(read_batch_metrics(spark, storage_dir)) == 2
    counts_df = stream_article_counts(
        spark, str(tmp_path), storage_dir, ONE_FILE_PER_BATCH
    )
    assert sorted(collect_tuples(counts_df)) == [("a.org", 6, 1, 7), ("b.org", 0, 1, 1)]
    assert [
        tuple(metrics.values()) for metrics in read_batch_metrics(spark, storage_dir)
    ] == [(2, 0)] * 3 + [(0, 1)] * 2


def test_large_catalogue_file_is_loaded_once_in_bounded_batches(spark, tmp_path):
    append_table_file(
        tmp_path, "stored_pages", [event(0, page_id=page_id) for page_id in range(10)]
    )
    append_table_file(
        tmp_path, "page_events", [event(1, page_id=9), event(2, page_id=10)]
    )
    storage_dir = str(tmp_path / "storage")
    assert collect_tuples(
        stream_article_counts(spark, str(tmp_path), storage_dir, ONE_FILE_PER_BATCH, 4)
    ) == [("a.org", 10, 1, 11)]
    assert sorted(
        tuple(metrics.values()) for metrics in read_batch_metrics(spark, storage_dir)
    ) == [(0, 1), (2, 0), (4, 0), (4, 0)]
    # Corrupt the file so that any attempt to read it again fails.
    (tmp_path / "stored_pages.parquet/part-0.parquet").write_text("no longer Parquet")
    append_table_file(
        tmp_path, "page_events", [event(3, page_id=0), event(4, page_id=11)]
    )
    assert collect_tuples(stream_article_counts(spark, str(tmp_path), storage_dir)) == [
        ("a.org", 10, 2, 12)
    ]
