"""Tests for serving lookups during event ingestion and detecting user rows overwritten by late events."""

import random
from datetime import timedelta

import pytest

from pagetide.plans.delivery import find_stale_users
from pagetide.sources.inputs import stream_backlog
from pagetide.sources.tables import BatchTable
from pagetide.streaming import serving
from pagetide.streaming.serving import LookupServer, serve_while_consuming
from pagetide.transforms import lookups
from tests.support import (
    assert_matches_sql,
    parse_utc,
    append_table_file,
    event,
    drop_last_commit,
    frame,
    records,
    collect_tuples,
    with_read_counter,
    write_tables,
)


def call(request_id, time, route, **arguments):
    return {
        "request_id": request_id,
        "requested_at": parse_utc(time),
        "route": route,
    } | arguments


def test_lookups_are_point_in_time_regardless_of_stream_progress(spark, tmp_path):
    storage = tmp_path / "storage"
    append_table_file(
        tmp_path, "stored_users", [event(0, "01:00", page_id=None, page_title="Stored")]
    )
    append_table_file(
        tmp_path, "stored_pages", [event(0, domain="b.org", page_id=1, page_title=None)]
    )
    append_table_file(tmp_path, "stored_domains", [{"domain": "b.org"}])

    def serve(events, requests):
        append_table_file(tmp_path, "page_events", events)
        append_table_file(tmp_path, "report_requests", requests)
        responses = collect_tuples(
            serve_while_consuming(spark, str(tmp_path), str(storage))
        )
        assert len({row[0] for row in responses}) == len(responses)
        return {
            row[0]: [value for value in row[2:] if value is not None]
            for row in responses
        }

    requests = [
        call(1, "05:59", "pages_by_user", user_id=1),
        call(2, "06:00", "pages_by_user", user_id=1),
        call(3, "05:59", "page_by_id", page_id=1),
        call(4, "06:00", "page_by_id", page_id=1),
        call(5, "05:59", "page_by_id", page_id=1, domain="a.org"),
        call(6, "05:59", "domains"),
        call(7, "09:00", "article_count", domain="a.org"),
        call(8, "09:00", "article_count"),
        call(9, "09:00", "top_users"),
    ]
    expected = {
        1: ["ok", "Stored", parse_utc("01:00")],
        2: ["ok", 1, "P1", parse_utc("06:00")],
        3: ["ok", "b.org", 1],
        4: ["ok", "a.org", 1, "P1"],
        5: ["not_found"],
        6: ["ok", ["b.org"]],
        7: ["ok", 2],
        8: ["error"],
    }
    events = [event(1, "06:00"), event(2, "07:00"), event(3, "05:00", user_name=None)]
    assert serve(events, requests + requests[:2]) == expected

    drop_last_commit(storage)
    late_requests = [
        call(10, "06:30", "pages_by_user", user_id=1),
        call(11, "06:30", "article_count", domain="a.org"),
    ]
    expected |= {7: ["ok", 3], 10: ["ok", 1, "P1", parse_utc("06:00")], 11: ["ok", 1]}
    assert serve([event(4, "08:00")], [*late_requests, requests[7]]) == expected

    written = BatchTable(spark, storage / "answers").read().filter("batch_id = 1")
    assert sorted(row.request_id for row in written.collect()) == [7, 10, 11]
    server = LookupServer(spark, str(storage))
    assert [row["seq"] for row in records(server.quarantine.read())] == [3]
    assert collect_tuples(server.keyed.read("users").select("user_id", "page_id")) == [
        (1, 4)
    ]
    assert (
        server.keyed.read("page_by_id").count() == 4
        and server.keyed.read("domains").count() == 2
    )


def test_reads_events_once_and_journal_only_for_late_requests(
    spark, tmp_path, monkeypatch
):
    scanned_partitions = []
    answer_calls = serving.answer_calls

    def spy_answer_calls(calls, stored, events, added):
        scanned_partitions.append({path.split("/")[-2] for path in events.inputFiles()})
        return answer_calls(calls, stored, events, added)

    monkeypatch.setattr(serving, "answer_calls", spy_answer_calls)
    server = LookupServer(spark, str(tmp_path / "storage"))
    read_counts = []
    for seq, arrived_at, requested_at in (
        (1, "06:00", "06:30"),
        (2, "07:00", "07:30"),
        (3, "08:00", "06:45"),
    ):
        append_table_file(tmp_path, "page_events", [event(seq, arrived_at)])
        append_table_file(
            tmp_path,
            "report_requests",
            [call(seq, requested_at, "article_count", domain="a.org")],
        )
        events, read_counter = with_read_counter(
            stream_backlog(spark, str(tmp_path), "page_events")
        )
        server.serve(events, stream_backlog(spark, str(tmp_path), "report_requests"))
        read_counts.append(read_counter.value)
    assert (read_counts, scanned_partitions) == ([1, 1, 1], [set(), set(), {"batch=1"}])
    assert dict(
        collect_tuples(server.read().select("request_id", "article_count"))
    ) == {1: 1, 2: 2, 3: 1}
    assert dict(collect_tuples(server.journal.read().select("seq", "batch_id"))) == {
        1: 0,
        2: 1,
        3: 2,
    }


def test_blank_and_duplicate_events_are_separated_from_requests(spark, tmp_path):
    events = [
        event(1),
        event(1),
        event(2, domain="", page_title=""),
        event(3, domain=None),
        {},
    ]
    requests = [
        call(1, "07:00", "domains"),
        call(1, "07:00", "domains"),
        call(2, "07:00", "article_count", domain="a.org"),
        call(3, "07:00", "page_by_id", page_id=2, domain=""),
        call(4, "07:00", "pages_by_user"),
    ]
    data_dir = write_tables(
        tmp_path / "data", page_events=events, report_requests=requests
    )
    storage = str(tmp_path / "storage")
    assert_matches_sql(
        serve_while_consuming(spark, data_dir, storage),
        "serve_while_consuming",
        data_dir,
    )
    server = LookupServer(spark, storage)
    assert collect_tuples(server.journal.read().select("seq").orderBy("seq")) == [
        (1,),
        (1,),
        (2,),
    ]
    assert collect_tuples(server.quarantine.read().select("seq").orderBy("seq")) == [
        (None,),
        (3,),
    ]
    assert dict(
        collect_tuples(server.stream_counts.read().select("metric", "count"))
    ) == {"events": 5, "calls": 5}


@pytest.mark.parametrize("asked", [["06:30"], ["06:10", "06:50"], ["05:00", "09:00"]])
def test_writes_between_requests_are_preaggregated_before_as_of_join(
    spark, tmp_path, monkeypatch, asked
):
    fact_counts, as_of_join = [], lookups.as_of_join

    def spy_as_of_join(probes, facts, keys, **aggregates):
        fact_counts.append(facts.count())
        return as_of_join(probes, facts, keys, **aggregates)

    monkeypatch.setattr(lookups, "as_of_join", spy_as_of_join)
    events = [
        event(seq, parse_utc("06:00") + timedelta(seconds=seq)) for seq in range(3600)
    ]
    requests = [
        call(1, asked[0], "pages_by_user", user_id=1),
        call(2, asked[-1], "article_count", domain="a.org"),
    ]
    data_dir = write_tables(tmp_path, page_events=events, report_requests=requests)
    assert_matches_sql(
        serve_while_consuming(spark, data_dir), "serve_while_consuming", data_dir
    )
    assert len(fact_counts) == 1 and fact_counts[0] <= 4


@pytest.mark.parametrize("step", [timedelta(microseconds=1), timedelta(minutes=20)])
def test_lookups_handle_tied_timestamps_and_time_bucket_boundaries(
    spark, tmp_path, many_partitions, step
):
    rng = random.Random(0)

    def random_time():
        return parse_utc("06:00") + rng.randrange(100) * step

    def random_keys():
        return {
            "domain": rng.choice(["a.org", "b.org"]),
            "user_id": rng.randrange(3),
            "page_id": rng.randrange(200),
        }

    events = [event(seq, random_time(), **random_keys()) for seq in range(400)]
    requests = [
        call(i, random_time().isoformat(), rng.choice(lookups.ROUTES), **random_keys())
        for i in range(200)
    ]
    data_dir = write_tables(tmp_path, page_events=events, report_requests=requests)
    assert_matches_sql(
        serve_while_consuming(spark, data_dir), "serve_while_consuming", data_dir
    )


def test_events_and_requests_with_null_timestamps_sort_first(spark, tmp_path):
    null_time_request = call(1, "07:00", "article_count", domain="a.org") | {
        "requested_at": None
    }
    requests = [
        null_time_request,
        *(
            call(hour, f"0{hour}:00", "article_count", domain="a.org")
            for hour in (5, 7)
        ),
    ]
    data_dir = write_tables(
        tmp_path,
        page_events=[event(1, broker_time=None), event(2)],
        report_requests=requests,
    )
    responses = serve_while_consuming(spark, data_dir).select(
        "request_id", "article_count"
    )
    assert dict(collect_tuples(responses)) == {1: 1, 5: 1, 7: 2}


def test_user_is_stale_only_if_a_strictly_newer_record_was_overwritten(spark):
    stored = [
        event(0, "09:00", user_id=1, page_title=None),
        event(0, "07:00", user_id=2),
        event(0, user_id=5),
    ]
    stored.append(event(0, user_id=3, event_time=None))
    events = [
        event(1, "06:00", user_id=1),
        *(
            event(seq, time, user_id=2)
            for seq, time in ((2, "07:00"), (3, "07:00"), (4, "06:00"))
        ),
        *(event(seq, "06:00", user_id=3) for seq in (5, 6)),
    ]
    assert sorted(
        collect_tuples(
            find_stale_users(frame(spark, stored, "stored_users"), frame(spark, events))
        )
    ) == [
        (1, 1, parse_utc("06:00"), 1, "P1", None, parse_utc("09:00"), 0, None),
        (2, 4, parse_utc("06:00"), 4, "P4", 3, parse_utc("07:00"), 3, "P3"),
    ]
