"""Tests for reports and their JSON documents, using hand-computed results for thirteen events."""

import json
import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from pagetide.cli import main
from pagetide.plans import reports as jobs
from pagetide.plans.serving import serve_all_requests
from pagetide.plans.tables import (
    domain_timeline,
    merge_pages,
    merge_users,
    upsert_hourly_stats,
    upsert_page_catalog,
    upsert_users,
)
from pagetide.sources.tables import SnapshotTable
from pagetide.transforms import reports
from pagetide.transforms.views import USERS
from tests.support import (
    parse_utc,
    to_row_multiset,
    event,
    frame,
    get_query_plan,
    read_published_report,
    query_rows,
    records,
    collect_tuples,
    write_tables,
)

AS_OF = "2024-01-01T12:30:00"
EVENTS = [
    event(
        seq,
        time,
        domain,
        user_id,
        user_name=name,
        user_is_bot=name == "Bot",
        page_id=page_id,
        page_title=title,
    )
    for seq, time, domain, name, user_id, page_id, title in [
        (1, "04:59:59", "a.org", "Ann", 1, 1, "P1"),
        (2, "05:00:00", "a.org", "Ann", 1, 2, "P2"),
        (3, "06:00:00", "a.org", "Ann", 1, 3, "P3"),
        (4, "06:00:00", "a.org", "Bot", 2, 4, "P4"),
        (5, "06:30:00", "b.org", "Bot", 2, 3, "P5"),
        (6, "07:05:00", "b.org", "192.0.2.1", 0, 6, "P6"),
        (7, "06:59:59", "a.org", "Cy", 3, 7, "P7"),
        (8, "07:20:00", "b.org", "192.0.2.2", 0, 8, "P8"),
        (9, "10:15:00", "a.org", "Bot", 2, 9, "P9"),
        (10, "10:15:00", "a.org", "Bot", 2, 9, "P9"),
        (11, "11:00:00", "c.org", "Ann2", 1, 11, "P11"),
        (12, "11:00:01", "b.org", "Bot", 2, 12, "P12"),
        (13, "12:00:00", "a.org", "Dee", 4, 13, "P13"),
    ]
]
RANGE = {"range_start": "2024-01-01T06:00:00", "range_end": "2024-01-01T09:20:00+02:00"}

DOMAIN_STATISTICS = [
    {
        "time_start": "06:00",
        "time_end": "07:00",
        "statistics": [{"a.org": 3}, {"b.org": 1}],
    },
    {"time_start": "07:00", "time_end": "08:00", "statistics": [{"b.org": 2}]},
    {"time_start": "10:00", "time_end": "11:00", "statistics": [{"a.org": 2}]},
    {
        "time_start": "11:00",
        "time_end": "12:00",
        "statistics": [{"b.org": 1}, {"c.org": 1}],
    },
]
BOT_PAGES = {
    "time_start": "06:00",
    "time_end": "12:00",
    "statistics": [
        {"domain": "a.org", "created_by_bots": 3},
        {"domain": "b.org", "created_by_bots": 2},
    ],
}
TOP_USERS = [
    {"user_id": user_id, "user_name": name, "time_start": "05:00", "time_end": "11:00"}
    | {"page_titles": titles.split(), "page_count": len(titles.split())}
    for user_id, name, titles in [
        (2, "Bot", "P4 P5 P9 P9"),
        (1, "Ann2", "P2 P3 P11"),
        (0, "192.0.2.2", "P6 P8"),
        (3, "Cy", "P7"),
    ]
]
DOMAINS = {"domains": ["a.org", "b.org", "c.org"]}
USER_PAGES = {
    "user_id": 1,
    "pages": [
        {"page_id": page_id, "page_title": f"P{page_id}", "time": f"2024-01-01T{time}"}
        for page_id, time in [
            (1, "04:59:59"),
            (2, "05:00:00"),
            (3, "06:00:00"),
            (11, "11:00:00"),
        ]
    ],
}
ACTIVE_USERS = [
    {"user_id": user_id, "user_name": name, "page_count": count}
    for user_id, name, count in [
        (0, "192.0.2.2", 2),
        (1, "Ann", 1),
        (2, "Bot", 2),
        (3, "Cy", 1),
    ]
]
NOT_FOUND = {"error": "Page not found"}

REQUEST_CASES = [
    ("domain_statistics", {}, DOMAIN_STATISTICS),
    ("domain_statistics", {"requested_at": parse_utc("2024-03-01 00:00")}, []),
    ("pages_statistics", {"user_id": 5}, BOT_PAGES),
    ("top_users", {}, TOP_USERS),
    ("top_users", {"requested_at": parse_utc("2024-03-01 00:00")}, []),
    ("domains", {}, DOMAINS),
    ("pages_by_user", {"user_id": 1}, USER_PAGES),
    ("pages_by_user", {"user_id": 99}, {"user_id": 99, "pages": []}),
    ("pages_by_user", {}, {"error": "Missing user_id"}),
    ("article_count", {"domain": "a.org"}, {"domain": "a.org", "article_count": 7}),
    ("article_count", {"domain": "A.org"}, {"domain": "A.org", "article_count": 0}),
    ("article_count", {}, {"error": "Missing domain"}),
    (
        "page_by_id",
        {"page_id": 3},
        {"page_id": 3, "page_title": "P3", "domain": "a.org"},
    ),
    (
        "page_by_id",
        {"page_id": 3, "domain": "b.org"},
        {"page_id": 3, "page_title": "P5", "domain": "b.org"},
    ),
    ("page_by_id", {"page_id": 404}, NOT_FOUND),
    ("page_by_id", {"domain": "a.org"}, {"error": "Missing page_id"}),
    ("created_pages", RANGE, ACTIVE_USERS),
    ("created_pages", {"range_start": "2024-01-02", "range_end": "2024-01-01"}, []),
    (
        "created_pages",
        {"range_start": "2024-01-01", "range_end": "soon"},
        {"error": "Unreadable range_end"},
    ),
    ("favicon", {}, {"error": "Unknown route"}),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    requests = [
        {"request_id": request_id, "requested_at": parse_utc("12:30"), "route": route}
        | arguments
        for request_id, (route, arguments, _) in enumerate(REQUEST_CASES)
    ]
    return write_tables(
        tmp_path_factory.mktemp("golden"),
        page_events=EVENTS,
        report_requests=requests * 2,
    )


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    """Return the path of an event store populated by ingesting a capture file through the CLI."""
    captures_dir = tmp_path_factory.mktemp("captures")
    storage = str(tmp_path_factory.mktemp("store"))
    messages = (
        {
            "meta": {"dt": row["event_time"].isoformat(), "domain": row["domain"]},
            "performer": {
                "user_text": row["user_name"],
                "user_id": row["user_id"] or None,
                "user_is_bot": row["user_is_bot"],
            },
            "page_id": row["page_id"],
            "page_title": row["page_title"],
        }
        for row in EVENTS
    )
    frames = [
        ":ok",
        "data: {}",
        *(f"event: message\ndata: {json.dumps(message)}" for message in messages),
        "data: {",
    ]
    (captures_dir / "connection.txt").write_text("\n\n".join(frames))
    for _ in range(2):
        main(["ingest", "--captures", str(captures_dir), "--storage", storage])
    return storage


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        (["domain_statistics", "--as-of", AS_OF], DOMAIN_STATISTICS),
        (["domain_statistics"], []),
        (["bot_pages", "--as-of", AS_OF], BOT_PAGES),
        (["top_users", "--as-of", "2024-01-01T14:59:59+02:00"], TOP_USERS),
        (["top_users"], []),
        (["domains"], DOMAINS),
        (["pages_by_user", "--user-id", "1"], USER_PAGES),
        (["pages_by_user", "--user-id", "99"], {"user_id": 99, "pages": []}),
        (
            ["article_count", "--domain", "a.org"],
            {"domain": "a.org", "article_count": 7},
        ),
        (
            ["article_count", "--domain", "x.org"],
            {"domain": "x.org", "article_count": 0},
        ),
        (
            ["page_by_id", "--page-id", "3"],
            {"page_id": 3, "page_title": "P3", "domain": "a.org"},
        ),
        (
            ["page_by_id", "--page-id", "3", "--domain", "b.org"],
            {"page_id": 3, "page_title": "P5", "domain": "b.org"},
        ),
        (["page_by_id", "--page-id", "404"], NOT_FOUND),
        (
            [
                "active_users",
                "--start",
                RANGE["range_start"],
                "--end",
                RANGE["range_end"],
            ],
            ACTIVE_USERS,
        ),
        (["active_users", "--start", "2024-01-02", "--end", "2024-01-01"], []),
    ],
)
def test_cli_prints_reports_from_event_store(store, capsys, arguments, expected):
    main(["report", *arguments, "--storage", store])
    assert capsys.readouterr().out == json.dumps(expected, separators=(",", ":")) + "\n"


def test_cli_paginates_long_lists(store, capsys):
    main(
        [
            "report",
            "pages_by_user",
            "--user-id",
            "1",
            "--part-size",
            "3",
            "--storage",
            store,
        ]
    )
    parts = [json.loads(line)["pages"] for line in capsys.readouterr().out.splitlines()]
    assert parts == [USER_PAGES["pages"][:3], USER_PAGES["pages"][3:]]


def test_continuation_parts_include_only_users_with_remaining_titles(store, capsys):
    main(
        [
            "report",
            "top_users",
            "--as-of",
            AS_OF,
            "--part-size",
            "2",
            "--storage",
            store,
        ]
    )
    first_part, second_part = map(json.loads, capsys.readouterr().out.splitlines())
    assert first_part == [
        user | {"page_titles": user["page_titles"][:2]} for user in TOP_USERS
    ]
    assert second_part == [
        user | {"page_titles": user["page_titles"][2:]} for user in TOP_USERS[:2]
    ]


def test_cli_reports_invalid_arguments(store, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(
            [
                "report",
                "active_users",
                "--storage",
                store,
                "--start",
                "2024-01-01",
                "--end",
                "soon",
            ]
        )
    assert "argument --end: invalid iso_time value: 'soon'" in capsys.readouterr().err
    with pytest.raises(SystemExit, match="There is no table at"):
        main(["report", "domains", "--storage", str(tmp_path)])


def test_cli_lists_and_runs_jobs(spark, data_dir, tmp_path, capsys):
    main(["list"])
    assert "report_bot_pages" in capsys.readouterr().out
    main(
        [
            "run",
            "report_bot_pages",
            "--data-dir",
            data_dir,
            "--as-of",
            AS_OF,
            "--output",
            str(tmp_path),
        ]
    )
    written = SnapshotTable(spark, tmp_path).read().select("domain", "created_by_bots")
    assert sorted(collect_tuples(written)) == [("a.org", 3), ("b.org", 2)]


def test_time_window_reports_write_one_document(spark, data_dir, tmp_path):
    for job in (
        jobs.report_domain_statistics,
        jobs.report_bot_pages,
        jobs.report_top_users,
    ):
        job(spark, data_dir, str(tmp_path), AS_OF)
    assert read_published_report(tmp_path, "domain_statistics") == [DOMAIN_STATISTICS]
    assert read_published_report(tmp_path, "bot_pages") == [BOT_PAGES]
    files = sorted(tmp_path.glob("reports/top_users/*/part-*"))
    lines = [line for file in files for line in file.read_text().splitlines()]
    assert json.loads("".join(lines)) == TOP_USERS and len(lines) == len(TOP_USERS)


def test_lookups_write_one_document_per_query(spark, data_dir, tmp_path):
    for name in (
        "domains",
        "pages_by_user",
        "article_counts",
        "page_by_id",
        "active_users",
        "last_seen_users",
    ):
        getattr(jobs, f"report_{name}")(spark, data_dir, str(tmp_path))

    def read_documents(report, key_field):
        return {
            line[key_field]: line["document"]
            for line in read_published_report(tmp_path, report)
        }

    parse_errors = {"soon": {"error": "Unreadable range_end"}}
    assert read_published_report(tmp_path, "domains") == [DOMAINS]
    assert read_documents("pages_by_user", "user_id") == {
        1: USER_PAGES,
        99: {"user_id": 99, "pages": []},
    }
    counts = read_published_report(tmp_path, "article_counts")
    assert {line["domain"]: line["article_count"] for line in counts} == {
        "a.org": 7,
        "A.org": 0,
    }
    assert read_documents("page_by_id", "request_id") == {
        i: REQUEST_CASES[i][2] for i in (12, 13, 14)
    }
    assert (
        read_documents("active_users", "range_end")
        == {RANGE["range_end"]: ACTIVE_USERS, "2024-01-01": []} | parse_errors
    )
    assert read_documents("last_seen_errors", "range_end") == parse_errors


def test_every_logged_request_returns_a_document_or_error(spark, data_dir):
    responses = records(serve_all_requests(spark, data_dir).orderBy("request_id"))
    assert [json.loads(row["document"]) for row in responses] == [
        expected for *_, expected in REQUEST_CASES
    ]
    assert [row["request_id"] for row in responses if row["status"] == "error"] == [
        8,
        11,
        15,
        18,
        19,
    ]
    assert {row["parts"] for row in responses} == {1}


def test_paginated_responses_can_be_reassembled(spark, awkward_dir, many_partitions):
    rows = records(serve_all_requests(spark, awkward_dir, part_size=5).orderBy("part"))
    responses = [row for row in rows if row["status"] != "continued"]
    parts = {
        response["question"]: [json.loads(response["document"])]
        for response in responses
    }
    for row in (row for row in rows if row["status"] == "continued"):
        assert (
            row["request_id"] is None and row["part"] == len(parts[row["question"]]) + 1
        )
        parts[row["question"]].append(json.loads(row["document"]))
    assert len(responses) == 300 and all(
        response["parts"] == len(parts[response["question"]]) for response in responses
    )

    page_titles = [
        page["page_title"]
        for part in parts['{"route":"pages_by_user","user_id":7}']
        for page in part["pages"]
    ]
    expected_titles = query_rows(
        awkward_dir, "SELECT page_title FROM events WHERE user_id = 7 ORDER BY seq"
    )
    assert [(title,) for title in page_titles] == expected_titles
    titles_by_user = defaultdict(list)
    for part in parts['{"route":"top_users","report_hour":"2024-01-30T12:00:00.000Z"}']:
        for user in part:
            titles_by_user[user["user_id"]] += user["page_titles"]
    expected = (
        jobs.report_top_users(spark, awkward_dir)
        .orderBy("position")
        .select("user_id", "page_titles")
    )
    assert list(titles_by_user.items()) == collect_tuples(expected)


def test_repeated_large_responses_do_not_inflate_parquet_output(spark, tmp_path):
    rng = random.Random(0)
    events = [
        event(seq, user_id=seq % 20, page_title=rng.randbytes(500).hex())
        for seq in range(2000)
    ]
    base_request = {"requested_at": parse_utc("12:30"), "route": "pages_by_user"}
    requests = [
        base_request | {"request_id": request_id, "user_id": request_id % 21}
        for request_id in range(420)
    ]
    input_dir = write_tables(
        tmp_path / "tables", page_events=events, report_requests=requests
    )
    serve_all_requests(spark, input_dir).write.parquet(str(tmp_path / "result"))
    rows = pq.read_table(tmp_path / "result").sort_by("request_id").to_pylist()
    titles = [
        [page["page_title"] for page in json.loads(row["document"])["pages"]]
        for row in rows
    ]
    assert (
        titles
        == [
            [row["page_title"] for row in events if row["user_id"] == user_id]
            for user_id in range(21)
        ]
        * 20
    )
    bytes_written = sum(
        file.stat().st_size for file in (tmp_path / "result").glob("*.parquet")
    )
    assert bytes_written < 4 * sum(map(len, {row["document"] for row in rows}))


def test_hourly_counts_are_ranked_without_shuffling_exploded_rows(spark):
    plan = get_query_plan(reports.top_users_by_hour(frame(spark, [event(1)])))
    plan_after_explode = plan[
        plan.rindex("WindowGroupLimit") : plan.index("Generate explode")
    ]
    assert "Aggregate" in plan_after_explode and "Exchange" not in plan_after_explode


def test_top_users_breaks_ties_at_cutoff_by_lowest_user_id(spark):
    events = frame(
        spark,
        [event(seq, user_id=user_id) for seq, user_id in enumerate([9, 9, 5, 3, 4])],
    )
    assert sorted(
        collect_tuples(
            reports.top_users(events, AS_OF, k=2).select("position", "user_id")
        )
    ) == [(1, 9), (2, 3)]


def test_title_lists_are_not_shuffled_to_a_single_partition(spark):
    plan_after_collect_list = get_query_plan(
        reports.top_users(frame(spark, EVENTS), AS_OF)
    ).split("collect_list")[0]
    assert (
        "SinglePartition" not in plan_after_collect_list
        and "Window" not in plan_after_collect_list
    )


def test_reports_on_user_table_include_only_latest_page_per_user(spark):
    latest_pages = USERS.latest(frame(spark, EVENTS))
    top_users = (
        reports.top_users(latest_pages, AS_OF)
        .orderBy("position")
        .select("user_id", "page_titles")
    )
    assert collect_tuples(top_users) == [(0, ["P8"]), (1, ["P11"]), (3, ["P7"])]


@pytest.mark.parametrize(
    ("merge", "name"), [(merge_users, "stored_users"), (merge_pages, "stored_pages")]
)
def test_merge_is_idempotent_and_independent_of_batching(spark, merge, name):
    def merge_batches(*batches):
        table = frame(
            spark,
            [event(0, user_id=2, page_id=3), event(0, user_id=50, page_id=50)],
            name,
        )
        for batch in batches:
            table = merge(table, frame(spark, batch)).drop("action")
        return to_row_multiset(table.toArrow())

    assert (
        merge_batches(EVENTS)
        == merge_batches(EVENTS[:6], EVENTS[6:])
        == merge_batches(EVENTS, EVENTS)
    )


@pytest.mark.parametrize(
    "job", [upsert_users, upsert_page_catalog, upsert_hourly_stats, jobs.report_domains]
)
def test_incremental_upserts_match_full_load(spark, tmp_path, job):
    first = [event(1), event(2, user_id=2)]
    second = [event(3, "08:00", "b.org", 2), event(4, "08:00", "b.org", 3)]
    stored = {"stored_users": [event(0, user_id=50)], "stored_pages": [event(0)]}
    stored["stored_domains"] = [{"domain": "c.org"}]

    def run_upsert(name, events, storage=None):
        data_dir = write_tables(tmp_path / name, page_events=events, **stored)
        return to_row_multiset(job(spark, data_dir, storage).drop("action").toArrow())

    storage = str(tmp_path / "storage")
    run_upsert("first", first, storage)
    assert (
        run_upsert("second", second, storage)
        == run_upsert("again", second, storage)
        == run_upsert("both", first + second)
    )


def test_each_timeline_is_stored_in_sort_key_order(
    spark, awkward_dir, tmp_path, many_partitions
):
    row_count = domain_timeline(spark, awkward_dir, str(tmp_path)).count()
    for table in ("timeline_by_domain", "timeline_by_time"):
        files = sorted(tmp_path.glob(f"{table}/version=0/part-*"))
        keys = [
            tuple(row.values())[:2]
            for file in files
            for row in pq.read_table(file).to_pylist()
        ]
        assert len(files) > 1 and len(keys) == row_count and keys == sorted(keys)
