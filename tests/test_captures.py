"""Test that capture files split across tasks produce the same frames as the unsplit text."""

import random

import pytest
from pyspark.sql.functions import count_distinct, spark_partition_id

from pagetide.sources.captures import read_capture_lines, stream_capture_lines
from pagetide.sources.topics import FolderTopic
from pagetide.streaming.publisher import Publisher
from pagetide.transforms.feed import FEED_SEQ_TYPE, assemble_frames, split_frames
from tests.support import frame, collect_tuples

# Synthetic feed lines, some of them intentionally malformed.
LINES = [
    "",
    "",
    "",
    "event: ping",
    "event: message",
    ": ok",
    'data: {"a":',
    "data: 1}",
    "data:é\r😀",
]
LONG_LINE = "data: " + "7" * 400


def parse_unsplit_capture(spark, text):
    frames_df = split_frames(
        frame(spark, [{"capture_id": 1, "body": text}], "feed_captures")
    )
    return collect_tuples(frames_df.select("frame_no", "frame_type", "payload"))


@pytest.mark.parametrize(("lines", "split_bytes"), [(3000, 1009), (150, 37), (25, 3)])
def test_frames_are_independent_of_split_size(
    spark, tmp_path, setting, lines, split_bytes
):
    setting("spark.sql.files.maxPartitionBytes", split_bytes)
    setting("spark.sql.files.maxPartitionNum", 12)
    rng, texts = random.Random(lines), []
    for line_endings in (["\n"], ["\r\n"], ["\n", "\r\n"]):
        sampled_lines = rng.choices(
            [*LINES, LONG_LINE] if split_bytes > 3 else LINES, k=lines
        )
        texts.append(
            "".join(line + rng.choice(line_endings) for line in sampled_lines)
            + rng.choice(["", "data: cut off"])
        )
        (tmp_path / f"{len(texts)}.txt").write_bytes(texts[-1].encode())
    (tmp_path / "empty.txt").touch()
    lines_df = read_capture_lines(spark, str(tmp_path))
    task_counts_df = (
        lines_df.withColumn("task", spark_partition_id())
        .groupBy("file")
        .agg(count_distinct("task"))
    )
    assert min(count for _, count in collect_tuples(task_counts_df)) > 1
    frames_by_capture = {}
    for capture_id, *row in sorted(collect_tuples(assemble_frames(lines_df))):
        frames_by_capture.setdefault(capture_id, []).append(tuple(row))
    assert sorted(frames_by_capture.values(), key=repr) == sorted(
        (parse_unsplit_capture(spark, text) for text in texts), key=repr
    )


def test_publishes_large_capture_spanning_multiple_blocks(spark, tmp_path, setting):
    setting("spark.sql.files.maxPartitionBytes", 10_000)
    (tmp_path / "captures").mkdir()
    text = "".join(
        f"event: message\r\ndata: [{frame_no},\r\ndata: 0]\r\n\r\n"
        for frame_no in range(1, 2001)
    )
    (tmp_path / "captures/long.txt").write_bytes(text.encode())
    assert (
        read_capture_lines(spark, str(tmp_path / "captures"))
        .select("block")
        .distinct()
        .count()
        > 5
    )
    topic = FolderTopic(str(tmp_path / "raw"), FEED_SEQ_TYPE)
    Publisher(spark, str(tmp_path / "storage"), topic).run(
        stream_capture_lines(spark, str(tmp_path / "captures"))
    )
    published_rows = sorted(
        collect_tuples(
            topic.read(spark).select("seq.frame_no", "record_key", "payload")
        )
    )
    assert published_rows == [
        (frame_no, None, f"[{frame_no},\n0]".encode()) for frame_no in range(1, 2001)
    ]
