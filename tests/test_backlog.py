"""Test streams that require arrival order when their input files are out of order."""

import time
from datetime import timedelta
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pagetide.sources import inputs
from pagetide.sources.inputs import stream_backlog
from pagetide.streaming.backlog import Backlog
from pagetide.streaming.runner import TriggerConfig, TableBackedJob
from pagetide.streaming.windows import stream_closed_hours, stream_late_events
from tests.support import (
    assert_matches_sql,
    append_table_file,
    event,
    query_rows,
    collect_tuples,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)

# Total and on-time event counts per hour and domain, for hours ending at least ten minutes before the latest event.
COUNT_BOUNDS_SQL = """
    WITH placed AS (
        SELECT *, date_trunc('hour', event_time) AS time_start,
               max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS frontier
        FROM events
    )
    SELECT time_start, domain, count(*),
           count(*) FILTER (frontier IS NULL OR frontier < time_start + INTERVAL 70 MINUTE)
    FROM placed
    WHERE time_start + INTERVAL 70 MINUTE <= (SELECT max(event_time) FROM events)
    GROUP BY ALL
"""


class BatchRecorder(TableBackedJob):
    """Test job that records each micro-batch's ``seq`` values and optionally fails once on ``failing_batch``."""

    name = "recorder"

    def __init__(self, spark, data_dir, failing_batch=None):
        super().__init__(spark, str(data_dir / "storage"))
        self.stream = stream_backlog(spark, str(data_dir), "page_events")
        self.failing_batch = failing_batch
        self.batches = []

    def process(self, batch_df, batch_id):
        if batch_id == self.failing_batch:
            self.failing_batch = None
            raise OSError("storage went away")
        self.batches.append(sorted(row.seq for row in batch_df.collect()))

    def backlog(self, **options):
        return Backlog(self.spark, self.storage, self.name, self.run, **options)


def write_interleaved_files(data_dir, rows, num_files):
    """Distribute rows round-robin across files so that each file spans the full ``seq`` range."""
    for file_index in range(num_files):
        append_table_file(data_dir, "page_events", rows[file_index::num_files])
    return str(data_dir)


@pytest.fixture(scope="module")
def dealt_sample(sample_dir, tmp_path_factory):
    return write_interleaved_files(
        tmp_path_factory.mktemp("dealt"),
        pq.read_table(f"{sample_dir}/page_events.parquet").to_pylist(),
        3,
    )


def test_late_events_match_sql_when_file_ranges_overlap(
    spark, tmp_path, sample_dir, dealt_sample
):
    late_events_df = stream_late_events(
        spark, dealt_sample, str(tmp_path), ONE_FILE_PER_BATCH
    )
    assert_matches_sql(late_events_df, "stream_late_events", sample_dir)
    assert len(list(tmp_path.glob("late_events/batch=*"))) == 3


def test_closed_hours_count_all_on_time_events(
    spark, tmp_path, sample_dir, dealt_sample
):
    closed_hours = collect_tuples(
        stream_closed_hours(spark, dealt_sample, str(tmp_path), ONE_FILE_PER_BATCH)
    )
    counts = {
        (start, domain): pages
        for start, end, domain, pages, _ in closed_hours
        if end - start == timedelta(hours=1)
    }
    bounds = {
        (start, domain): limits
        for start, domain, *limits in query_rows(sample_dir, COUNT_BOUNDS_SQL)
    }
    assert len(counts) == len(closed_hours) and counts.keys() <= bounds.keys()
    assert all(
        on_time_count <= counts.get(key, 0) <= total_count
        for key, (total_count, on_time_count) in bounds.items()
    )
    assert len(list(tmp_path.glob("closed_hours_backlog/released/*"))) == 3


def test_large_file_is_split_by_size_into_balanced_ranges(spark, tmp_path, monkeypatch):
    append_table_file(
        tmp_path, "page_events", [event(seq * 7919 % 4000) for seq in range(4000)]
    )
    file_size = next(tmp_path.glob("page_events.parquet/*")).stat().st_size
    monkeypatch.setattr(
        inputs,
        "BATCH_BYTES_PER_CORE",
        file_size // (4 * spark.sparkContext.defaultParallelism) + 1,
    )
    job = BatchRecorder(spark, tmp_path)
    job.backlog().run(job.stream)
    assert sum(job.batches, []) == list(range(4000))
    assert len(job.batches) == 4 and max(map(len, job.batches)) < 1200


def test_restart_resumes_from_unfinished_range(spark, tmp_path):
    write_interleaved_files(tmp_path, [event(seq) for seq in range(300)], 3)
    job = BatchRecorder(spark, tmp_path, failing_batch=1)
    with pytest.raises(StreamingQueryException, match="storage went away"):
        job.backlog().run(job.stream, ONE_FILE_PER_BATCH)
    write_interleaved_files(tmp_path, [event(seq) for seq in range(300, 500)], 2)
    for _ in range(2):
        job.backlog().run(job.stream, ONE_FILE_PER_BATCH)
    assert sum(job.batches, []) == list(range(500)) and len(job.batches) == 5


def test_rows_with_equal_sort_keys_stay_in_same_range(spark, tmp_path):
    write_interleaved_files(tmp_path, [event(i // 9) for i in range(900)], 3)
    job = BatchRecorder(spark, tmp_path)
    job.backlog().run(job.stream, ONE_FILE_PER_BATCH)
    assert len(job.batches) == 3 and all(
        prev_batch[-1] < next_batch[0]
        for prev_batch, next_batch in pairwise(job.batches)
    )


def test_out_of_order_file_fails_only_in_strict_mode(spark, tmp_path):
    append_table_file(tmp_path, "page_events", [event(5)])
    job = BatchRecorder(spark, tmp_path)
    for rows in ([], [event(3), event(9)]):
        job.backlog().run(job.stream)
        append_table_file(tmp_path, "page_events", rows)
    with pytest.raises(StreamingQueryException, match="seq 3 came after 5"):
        job.backlog().run(job.stream)
    assert job.batches == [[5]]
    job.backlog(strict=False).run(job.stream)
    assert job.batches == [[5], [3, 9]]


def test_non_strict_mode_tracks_high_water_mark_and_splits_large_backlog(
    spark, tmp_path, monkeypatch
):
    append_table_file(tmp_path, "page_events", [])
    job = BatchRecorder(spark, tmp_path)
    for rows in ([event(5)], [event(seq) for seq in range(400)]):
        job.backlog(strict=False).run(job.stream)
        append_table_file(tmp_path, "page_events", rows)
    with pytest.raises(StreamingQueryException, match="seq 0 came after 5"):
        job.backlog().run(job.stream)
    file_size = (tmp_path / "page_events.parquet/part-2.parquet").stat().st_size
    monkeypatch.setattr(
        inputs,
        "BATCH_BYTES_PER_CORE",
        file_size // (2 * spark.sparkContext.defaultParallelism) + 1,
    )
    job.backlog(strict=False).run(job.stream)
    assert sum(job.batches, []) == [5, *range(400)] and len(job.batches) == 3


def test_continuous_job_drains_backlog_then_processes_new_files(spark, tmp_path):
    write_interleaved_files(tmp_path, [event(seq) for seq in range(100)], 2)
    job = BatchRecorder(spark, tmp_path)
    query = job.backlog().start(job.stream, TriggerConfig("100 milliseconds", 1))

    def wait_for_batches(count):
        deadline = time.monotonic() + 120
        while (
            len(job.batches) < count and query.isActive and time.monotonic() < deadline
        ):
            time.sleep(0.1)

    try:
        wait_for_batches(2)
        append_table_file(tmp_path, "page_events", [event(100)])
        wait_for_batches(3)
        query.processAllAvailable()
        assert query.isActive and sum(job.batches, []) == list(range(101))
    finally:
        query.stop()
