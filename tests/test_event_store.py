"""Tests for the event store: legacy table migration, consistency audits and scan pruning in reports."""

import json
import re

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from pagetide.api import Reports
from pagetide.cli import main
from pagetide.schemas import EVENT_COLUMNS
from pagetide.sources import tables
from pagetide.sources.files import HadoopDirectory
from pagetide.streaming import history
from pagetide.streaming.pipeline import adopt_stored_tables, run_stages_separately
from pagetide.streaming.store import EventStore
from pagetide.transforms import reports
from pagetide.transforms.rollups import repair_hourly_counts
from tests.support import (
    parse_utc,
    event,
    flat,
    frame,
    get_query_plan,
    records,
    collect_tuples,
    write_tables,
)

AS_OF = "2024-01-01T12:30:00"


def span(start, end, total_counts, bot_counts=()):
    """Build the stored rows for one time span. ``bot_counts=None`` omits the bot row."""
    bounds = {"time_start": parse_utc(start), "time_end": parse_utc(end)}
    counts = {False: total_counts, True: bot_counts}
    return [
        bounds | {"bots_only": bots_only, "statistics": list(counts[bots_only])}
        for bots_only in counts
        if counts[bots_only] is not None
    ]


# Output of a writer that flushes whenever the hour changes, given a late event and two hours with no events.
STORED_HOURS = [
    *span("06:00", "07:00", [("a.org", 1)]),
    *span("07:00", "06:00", [("a.org", 2)], [("a.org", 2)]),
    *span("07:00", "10:00", [("a.org", 30), ("b.org", 4)], [("a.org", 1)]),
    *span("10:00", "11:00", [("b.org", 5)], None),
]


def document(report_df):
    return json.loads(report_df.first().document)


def columns_with_bloom_filter(file):
    sql = "SELECT path_in_schema FROM parquet_metadata(?) WHERE bloom_filter_offset IS NOT NULL"
    return [name for (name,) in duckdb.execute(sql, [str(file)]).fetchall()]


def make_populated_store(spark, storage, *batches):
    store = EventStore(spark, str(storage))
    for batch_id, batch in enumerate(batches):
        events_df = frame(spark, batch).select("seq", *EVENT_COLUMNS)
        for sink in store.parts:
            sink.create(events_df)
            sink.write(events_df, batch_id)
    return store


@pytest.fixture(scope="module")
def storage(spark, tmp_path_factory):
    storage_dir = tmp_path_factory.mktemp("two-batches")
    make_populated_store(
        spark,
        storage_dir,
        [event(1), event(2, "2024-01-05 06:00", user_id=2)],
        [event(3, "07:00", page_id=1)],
    )
    return str(storage_dir)


def test_repair_sums_spans_by_hour_and_flags_lost_counts(spark):
    repaired = records(
        repair_hourly_counts(frame(spark, STORED_HOURS, "stored_hours")).orderBy(
            "time_start", "domain"
        )
    )
    assert [
        (row["time_start"].hour, row["time_end"].hour, *list(row.values())[2:])
        for row in repaired
    ] == [
        (6, 7, "a.org", 1, 0, False),
        (7, 8, "a.org", 32, 3, True),
        (7, 8, "b.org", 4, 0, True),
        (10, 11, "b.org", 5, 0, False),
    ]


def test_reports_combine_migrated_tables_with_new_events(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        flat_topic=[
            flat(event(-9, "10:30", "b.org", page_id=1, page_title="New")),
            flat(event(5, "11:00", "c.org")),
        ],
        stored_users=[event(0, user_id=1), event(0, user_id=2, page_id=8)],
        stored_pages=[
            event(0, domain="b.org", page_id=page_id, page_title="Old")
            for page_id in (1, 2)
        ],
        stored_domains=[{"domain": "b.org"}, {"domain": "gone.org"}],
        stored_hours=STORED_HOURS,
    )
    storage = str(tmp_path / "storage")
    for _ in range(2):
        adopt_stored_tables(spark, data_dir, storage)

    reports_api = Reports(spark, storage)
    store = EventStore(spark, storage)
    assert document(reports_api.domains()) == {
        "domains": ["b.org", "c.org", "gone.org"]
    }
    assert document(reports_api.article_count("b.org"))["article_count"] == 2
    assert [
        document(reports_api.page_by_id(page_id))["page_title"] for page_id in (1, 2)
    ] == ["New", "Old"]
    assert sorted(
        collect_tuples(store.keyed.read("users").select("user_id", "page_id"))
    ) == [(1, 5), (2, 8)]
    assert {
        hour["time_start"]: hour["statistics"]
        for hour in document(reports_api.domain_statistics(AS_OF))
    } == {
        "06:00": [{"a.org": 1}],
        "07:00": [{"a.org": 32}, {"b.org": 4}],
        "10:00": [{"b.org": 6}],
        "11:00": [{"c.org": 1}],
    }
    completed_hours_df = (
        store.hourly.read()
        .filter("NOT bots_only")
        .select(F.hour("time_start"), col("statistics")["b.org"])
    )
    assert dict(collect_tuples(completed_hours_df)) == {6: None, 7: 4, 10: 6}


def test_separate_stage_counts_are_aggregated_without_a_join(spark, tmp_path):
    def make_raw_record(seq, domain):
        fields = {
            "meta": {"dt": AS_OF, "domain": domain},
            "performer": {"user_text": "Bo", "user_is_bot": True},
        }
        return {
            "seq": seq,
            "payload": json.dumps(fields | {"page_id": 1, "page_title": "R"}).encode(),
        }

    data_dir = write_tables(
        tmp_path / "data",
        flat_topic=[
            flat(event(1)),
            flat(event(1)),
            flat(event(2, domain="")),
            flat(event(3, domain=None)),
            {"seq": 4},
        ],
        raw_topic=[
            make_raw_record(1, "a.org"),
            make_raw_record(2, "b.org"),
            make_raw_record(3, None),
        ],
        stored_pages=[event(0, domain="pages-only.org")],
        stored_hours=span("01:00", "02:00", [("hours-only.org", 1)]),
    )
    storage = str(tmp_path / "storage")
    adopt_stored_tables(spark, data_dir, storage)
    counts_df = run_stages_separately(spark, data_dir, storage)
    assert (
        "Join" not in get_query_plan(counts_df)
        and get_query_plan(counts_df).count("Exchange") == 3
    )
    assert sorted(collect_tuples(counts_df)) == [
        ("", 1, 1, 0, 1),
        ("a.org", 2, 3, 1, 1),
        ("b.org", 0, 1, 1, 1),
    ]


def test_audit_detects_partially_written_batch(spark, tmp_path, capsys):
    store = make_populated_store(
        spark, tmp_path, [event(1), event(2, "07:00", "b.org")]
    )
    assert {row[2:] for row in collect_tuples(store.audit())} == {(0, 0)}
    store.log.write(frame(spark, [event(3, "07:00", "b.org")]), 1)
    assert {name: tuple(counts) for name, *counts in collect_tuples(store.audit())} == {
        "domain": (2, 1, 1),
        "hour": (2, 1, 1),
        "users": (1, 1, 1),
        "page_by_id": (2, 1, 0),
        "domains": (2, 0, 0),
        "hourly_counts": (2, 1, 1),
    }
    main(["audit", "--storage", str(tmp_path)])
    assert re.search(r"page_by_id\| +2\| +1\| +0\|", capsys.readouterr().out)


def test_batch_write_does_not_list_directories(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "TOTALS_EVERY", 2)
    with monkeypatch.context() as patched:
        patched.delattr(HadoopDirectory, "names")
        store = make_populated_store(
            spark,
            tmp_path,
            [event(1)],
            [event(2, "07:00", page_id=1)],
            [event(3, "08:00")],
        )
    assert store.log.read().count() == 3 and store.hourly.read().count() == 4
    assert {row[2:] for row in collect_tuples(store.audit())} == {(0, 0)}


def test_batch_reads_and_rewrites_only_affected_hours(spark, tmp_path):
    first_batch = [event(hour, f"{hour:02}:30") for hour in range(24)]
    late_batch = [event(30, "03:10"), event(31, "15:59")]
    store = make_populated_store(spark, tmp_path, first_batch, late_batch)
    rewritten_df = store.hourly.table.read().filter("batch_id = 1")
    assert {row["time_start"].hour for row in records(rewritten_df)} == {3, 15}
    prior_events_df = store.log.near(frame(spark, late_batch), 1)
    assert sorted(row.seq for row in prior_events_df.collect()) == [3, 15]
    assert re.search(
        r"PushedFilters: \[[^]]*GreaterThanOrEqual\(event_time",
        get_query_plan(prior_events_df),
    )


def test_sparse_hours_are_covered_by_a_bounded_number_of_spans(spark, monkeypatch):
    events_df = frame(
        spark,
        [
            event(day, f"2024-{day % 12 + 1:02}-{day // 12 + 1:02} 23:59")
            for day in range(60)
        ],
    )
    for max_hours in (100, 10):
        monkeypatch.setattr(history, "_MOST_HOURS", max_hours)
        hours = history.AffectedHours.of(events_df)
        assert (
            len(hours.spans) <= 24
            and events_df.filter(hours.contain("event_time")).count() == 60
        )


def test_migrated_hours_with_lost_counts_stay_flagged_incomplete(spark, tmp_path):
    data_dir = write_tables(tmp_path / "data", stored_hours=STORED_HOURS)
    adopt_stored_tables(spark, data_dir, str(tmp_path / "store"))
    incomplete_hours_df = EventStore(
        spark, str(tmp_path / "store")
    ).hourly.incomplete_hours.read()
    assert sorted(collect_tuples(incomplete_hours_df)) == [
        (parse_utc("06:00"),),
        (parse_utc("10:00"),),
    ]


@pytest.mark.parametrize(
    ("report", "arguments", "pushed"),
    [
        (
            "domain_statistics",
            [AS_OF],
            r"PushedFilters: \[[^]]*GreaterThanOrEqual\(time_start",
        ),
        ("article_count", ["a.org"], r"PushedFilters: \[[^]]*EqualTo\(domain,a.org\)"),
        ("page_by_id", [1], r"PushedFilters: \[[^]]*EqualTo\(page_id,1\)"),
    ],
)
def test_report_pushes_down_filters_to_every_scan(
    spark, storage, report, arguments, pushed
):
    plan = get_query_plan(getattr(Reports(spark, storage), report)(*arguments))
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans and all(re.search(pushed, scan) for scan in scans)


def test_top_users_prunes_date_partitions(spark, storage):
    plan = get_query_plan(
        reports.top_users(EventStore(spark, storage).log.read(), AS_OF)
    )
    scans = [line for line in plan.splitlines() if "FileScan" in line]
    assert scans and all(
        re.search(r"PartitionFilters: \[[^]]*event_date#\d+ <= 2024-01-01", scan)
        for scan in scans
    )


def test_time_range_query_prunes_partitions_and_columns(spark, storage):
    plan = get_query_plan(
        reports.active_users(
            EventStore(spark, storage).log.read(), "2024-01-04", "2024-01-05T12:00"
        )
    )
    assert re.search(r"PartitionFilters: \[[^]]*event_date#\d+ >= 2024-01-04", plan)
    assert (
        "ReadSchema: struct<seq:bigint,event_time:timestamp,user_name:string,user_id:bigint>"
        in plan
    )


def test_lookup_keys_have_bloom_filters(spark, tmp_path):
    make_populated_store(
        spark, tmp_path, [event(seq, user_id=seq) for seq in range(100)]
    )
    for table, column in (("event_log", "user_id"), ("page_by_id", "page_id")):
        files = [
            file
            for file in (tmp_path / table).rglob("part-*")
            if pq.read_metadata(file).num_rows
        ]
        assert files and all(
            columns_with_bloom_filter(file) == [column] for file in files
        )
