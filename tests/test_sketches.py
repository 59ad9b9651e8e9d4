"""Compare the approximate jobs with exact results, including on data that exceeds sketch capacity."""

import random
from datetime import timedelta
from math import ceil, floor

import pytest

from pagetide.plans import sketches
from pagetide.sources.tables import SnapshotTable
from tests.support import parse_utc, event, query_rows, collect_tuples, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write two days of events for one domain, with user and page cardinality far above sketch capacity."""
    rng = random.Random(8)
    heavy_user_ids = [1] * 300 + [2] * 11 + [3] * 10 + [4] * 8 + [5] * 7
    rows = []
    for seq in range(150_000):
        event_time = parse_utc("06:00") + timedelta(days=seq % 2)
        user_id = (
            heavy_user_ids[seq // 2 % 1000]
            if seq // 2 % 1000 < len(heavy_user_ids)
            else rng.randrange(10, 10**6)
        )
        rows.append(
            event(
                seq,
                event_time,
                user_id=user_id,
                broker_time=event_time + timedelta(seconds=rng.expovariate(0.1)),
            )
        )
    requests = [
        {"request_id": n, "route": "page_by_id", "page_id": n * 100}
        for n in range(5000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("crowded"), page_events=rows, report_requests=requests
    )


@pytest.fixture(params=["awkward_dir", "large_sample_dir", "crowded_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_active_users(spark, data_dir):
    exact_rows = query_rows(
        data_dir,
        """WITH days AS (SELECT domain, event_time::DATE AS day, user_id, count(*) AS n FROM events GROUP BY ALL)
           SELECT d.domain, d.day, sum(n) FILTER (e.day = d.day)::BIGINT, count(*) FILTER (e.day = d.day),
                  count(DISTINCT user_id)
           FROM (SELECT DISTINCT domain, day FROM days) d
           JOIN days e ON e.domain = d.domain AND d.day - e.day BETWEEN 0 AND 6
           GROUP BY ALL""",
    )
    for actual, expected in zip(
        sorted(collect_tuples(sketches.approx_active_users(spark, data_dir))),
        sorted(exact_rows),
        strict=True,
    ):
        assert actual[:3] == expected[:3]
        assert actual[3:] == pytest.approx(expected[3:], rel=0.05)


def test_article_counts(spark, data_dir):
    pages_sql = "SELECT domain, page_id FROM events UNION SELECT domain, page_id FROM stored_pages"
    exact_counts = dict(
        query_rows(data_dir, f"SELECT domain, count(*) FROM ({pages_sql}) GROUP BY ALL")
    )
    assert dict(
        collect_tuples(sketches.approx_article_counts(spark, data_dir))
    ) == pytest.approx(exact_counts, rel=0.03)


def test_estimates_ignore_duplicates_and_row_order(spark, crowded_dir):
    events_df = spark.read.parquet(f"{crowded_dir}/page_events.parquet")
    estimates = (
        sorted(
            collect_tuples(
                sketches.estimate_active_users(sketches.sketch_daily_users(df)).drop(
                    "event_count"
                )
            )
        )
        for df in (events_df, events_df.union(events_df).repartition(5, "page_title"))
    )
    assert next(estimates) == next(estimates)


def test_heavy_users(spark, data_dir):
    counts_sql = """SELECT event_time::DATE AS day, user_id, count(*), sum(count(*)) OVER (PARTITION BY day)::BIGINT
                FROM events GROUP BY 1, 2"""
    exact_counts = {
        (day, user_id): (count, total)
        for day, user_id, count, total in query_rows(data_dir, counts_sql)
    }
    actual = collect_tuples(sketches.approx_heavy_users(spark, data_dir))
    assert {
        key for key, (count, total) in exact_counts.items() if count * 100 >= total
    } <= {row[:2] for row in actual}
    for day, user_id, estimate, day_events in actual:
        count, total = exact_counts[day, user_id]
        assert (
            day_events == total
            and count >= 0.008 * total
            and abs(estimate - count) <= 0.002 * total
        )


def test_delay_quantiles(spark, data_dir):
    delay_ms_expr = (
        "floor((epoch_us(broker_time) - epoch_us(event_time)) / 1000)::BIGINT"
    )
    exact_delays = dict(
        query_rows(
            data_dir,
            f"SELECT domain, list_sort(list({delay_ms_expr})) FROM events GROUP BY ALL",
        )
    )
    actual = collect_tuples(sketches.approx_delay_quantiles(spark, data_dir))
    assert {domain: count for domain, count, *_ in actual} == {
        domain: len(delays) for domain, delays in exact_delays.items()
    }
    for domain, n, *estimates in actual:
        for q, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(floor((q - 0.002) * n), 1)
            max_rank = min(ceil((q + 0.002) * n) + 1, n)
            assert (
                exact_delays[domain][min_rank - 1]
                <= estimate
                <= exact_delays[domain][max_rank - 1]
            )


def test_page_filter(spark, data_dir, tmp_path):
    page_ids_sql = "SELECT page_id FROM events UNION SELECT page_id FROM stored_pages"
    known_ids = {page_id for (page_id,) in query_rows(data_dir, page_ids_sql)}
    requests_sql = """SELECT page_id, count(DISTINCT request_id) FROM report_requests
               WHERE route = 'page_by_id' AND page_id IS NOT NULL GROUP BY ALL"""
    actual = collect_tuples(sketches.approx_page_filter(spark, data_dir, str(tmp_path)))
    assert sorted(row[:2] for row in actual) == sorted(
        query_rows(data_dir, requests_sql)
    )
    false_positive_flags = [
        might_exist for page_id, _, might_exist in actual if page_id not in known_ids
    ]
    assert all(
        might_exist for page_id, _, might_exist in actual if page_id in known_ids
    )
    assert sum(false_positive_flags) <= 0.02 * len(false_positive_flags) + 3
    assert (
        SnapshotTable(spark, tmp_path / "page_filter").read().count()
        <= len(known_ids) / 30 + 1
    )
