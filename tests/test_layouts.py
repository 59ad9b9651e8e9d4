"""Tests that storage layouts limit shuffles and I/O for merges, lookups and incremental report refreshes."""

import re
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from pagetide.api import Reports
from pagetide.plans.reports import report_bot_pages, report_domain_statistics
from pagetide.plans.tables import (
    merge_pages,
    merge_users,
    upsert_page_catalog,
    upsert_users,
)
from pagetide.schemas import EVENT_COLUMNS
from pagetide.sources.inputs import read_events, read_table
from pagetide.sources.layouts import LOOKUP_BUCKETS_SETTING, BucketedTable
from pagetide.streaming.refresh import IncrementalRollup
from pagetide.streaming.store import EventStore
from pagetide.transforms.rollups import count_by_hour
from pagetide.transforms.views import PAGES, USERS
from tests.support import (
    to_row_multiset,
    append_table_file,
    event,
    drop_last_commit,
    frame,
    get_query_plan,
    collect_tuples,
)


def get_scanned_partitions(df, prefix):
    return {
        part
        for file in df.inputFiles()
        for part in Path(file).parts
        if part.startswith(prefix)
    }


def get_operators_above_scan(plan, scan_marker):
    """Return the operators between the join and the scan whose plan line contains ``scan_marker``."""
    lines = [
        re.match(r"([ :+-]*)(\w*)(.*)", line).groups() for line in plan.splitlines()
    ]
    (scan_index,) = [
        index
        for index, (_, name, details) in enumerate(lines)
        if name == "FileScan" and scan_marker in details
    ]
    depth, operators = len(lines[scan_index][0]), []
    for indent, name, _ in reversed(lines[:scan_index]):
        if len(indent) < depth:
            depth = len(indent)
            operators.append(name)
    return operators[: operators.index("SortMergeJoin")]


@pytest.mark.parametrize(
    ("job", "merge", "view", "name"),
    [
        (upsert_users, merge_users, USERS, "users"),
        (upsert_page_catalog, merge_pages, PAGES, "pages"),
    ],
)
def test_merge_does_not_shuffle_or_sort_target_table(
    spark, tmp_path, awkward_dir, job, merge, view, name
):
    storage = tmp_path / "Ann's store"
    initial_rows = to_row_multiset(
        job(spark, awkward_dir, str(storage), buckets=3).drop("action").toArrow()
    )
    other_session = spark.newSession()
    table = BucketedTable(other_session, storage / f"merged_{name}", view.keys)
    target_df = table.read_or(read_table(other_session, awkward_dir, f"stored_{name}"))
    plan = get_query_plan(
        merge(target_df, read_events(other_session, awkward_dir), table.buckets)
    )
    assert set(get_operators_above_scan(plan, "Bucketed: true")) <= {
        "Project"
    } and "Exchange" in get_operators_above_scan(plan, "page_events")

    for num_buckets, version in ((None, 1), (2, 2)):
        assert (
            to_row_multiset(
                job(spark, awkward_dir, str(storage), num_buckets)
                .drop("action")
                .toArrow()
            )
            == initial_rows
        )
        assert len(list(storage.glob(f"merged_{name}/version={version}/part-*"))) == (
            num_buckets or 3
        )
    assert not [
        table
        for table in spark.catalog.listTables()
        if table.name.startswith("pagetide")
    ]


def test_failed_bucketed_write_preserves_previous_version(spark, tmp_path):
    table = BucketedTable(spark, tmp_path, ["id"], 2)
    table.write(spark.range(3))
    with pytest.raises(PySparkException, match="disk on fire"):
        table.write(
            spark.range(8).selectExpr(
                "if(id < 7, id, raise_error('disk on fire')) AS id"
            )
        )
    assert sorted(collect_tuples(table.read())) == [
        (0,),
        (1,),
        (2,),
    ] and table.versions() == [0]


def test_point_lookup_scans_a_single_bucket(spark, tmp_path, setting):
    ids = [-5, 0, 2**40, *range(1, 30)]
    store = EventStore(spark, str(tmp_path))
    for batch_id, num_buckets in enumerate(("4", "9")):
        setting(LOOKUP_BUCKETS_SETTING, num_buckets)
        rows = [
            event(100 * batch_id + index, user_id=key, page_id=key)
            for index, key in enumerate(ids)
        ]
        events_df = frame(spark, rows).select("seq", *EVENT_COLUMNS)
        for sink in (store.log, store.keyed):
            sink.create(events_df)
            sink.write(events_df, batch_id)
    assert len(get_scanned_partitions(store.log.read(), "bucket=")) == 4

    for index, key in enumerate(ids[:4]):
        log_df, user_df, page_df = store.log.look_up(key), *(
            store.keyed.look_up(name, key) for name in ("users", "page_by_id")
        )
        assert sorted(row.seq for row in log_df.collect()) == [index, 100 + index]
        assert [row.page_title for row in user_df.collect() + page_df.collect()] == [
            f"P{100 + index}"
        ] * 2
    reports_api = Reports(spark, str(tmp_path))
    for result_df in (
        log_df,
        user_df,
        page_df,
        reports_api.page_by_id(7),
        reports_api.pages_by_user(7),
    ):
        assert (
            len(get_scanned_partitions(result_df, "bucket=")) == 1
            and len(result_df.inputFiles()) == 2
        )
    assert "Page not found" in reports_api.page_by_id(404).first().document


def test_report_refresh_reads_only_new_files_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    def run_report(job=report_domain_statistics):
        return [
            row[-1]
            for row in collect_tuples(
                job(spark, str(tmp_path), str(storage), "2024-01-03T07:30:00")
            )
        ]

    storage = tmp_path / "storage"
    old_events = [event(day, f"2024-01-0{day} 06:00") for day in (1, 2, 3)] + [
        event(4, "2024-01-03 23:00")
    ]
    new_events = [
        event(5, "2024-01-03 06:30", user_is_bot=True),
        event(6, "1969-12-31 23:00"),
    ]
    append_table_file(tmp_path, "page_events", old_events)
    assert run_report() == [1]
    # Corrupt the first file so that any attempt to reread it fails.
    (tmp_path / "page_events.parquet/part-0.parquet").write_text("no longer Parquet")
    assert run_report() == [1] and len(list(storage.glob("dated_rollup/batch=*"))) == 1

    append_table_file(tmp_path, "page_events", new_events)
    assert run_report() == [2]
    drop_last_commit(storage)
    assert run_report(report_bot_pages) == [1]
    rewritten_partitions = sorted(
        path.name for path in storage.glob("dated_rollup/batch=1/event_date=*")
    )
    assert rewritten_partitions == ["event_date=1969-12-31", "event_date=2024-01-03"]
    rollup_df = IncrementalRollup(spark, str(storage)).read()
    assert to_row_multiset(rollup_df.drop("event_date").toArrow()) == to_row_multiset(
        count_by_hour(frame(spark, old_events + new_events)).toArrow()
    )
    assert len(rollup_df.inputFiles()) == 4
