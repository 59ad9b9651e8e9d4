"""Tests for the machine learning jobs: holdout accuracy and absence of data leakage."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from pagetide.learning.anomalies import flag_unusual_accounts, rank_by_anomaly_score
from pagetide.learning.bots import classify_bot_accounts, suspected_bots
from pagetide.learning.features import aggregate_account_totals, behaviour_features
from pagetide.learning.forecast import (
    DEFAULT_FORECAST_START,
    forecast,
    forecast_hourly_pages,
)
from pagetide.learning.metrics import read_metrics
from pagetide.learning.recommend import DEFAULT_HISTORY_END, recommend_domains
from pagetide.learning.segments import cluster_user_behaviour, segment_users
from pagetide.plans.graphs import domain_communities
from tests.awkward import generate_edge_case_tables
from tests.support import (
    parse_utc,
    best_modularity_gain,
    event,
    frame,
    query,
    query_rows,
    records,
    collect_tuples,
    write_tables,
)

HUMAN_EVENTS_SQL = "(FROM events WHERE user_id <> 0 AND NOT user_is_bot)"


def read_events(data_dir):
    return query(data_dir, "FROM page_events").to_pylist()


def generate_user_population():
    """Generate events for low-volume daytime human users, flagged bots (ids from 1000) and one unflagged bot (id 5000)."""
    rng, rows = random.Random(9), []
    for user_id in [*range(1, 300), *range(1000, 1030), 5000]:
        is_automated = user_id >= 1000
        event_time = parse_utc("09:00") + timedelta(hours=rng.randrange(8))
        for page_index in range(
            rng.randrange(60, 90) if is_automated else rng.randrange(1, 6)
        ):
            event_time += timedelta(
                seconds=4 if is_automated else rng.randrange(200, 3000)
            )
            title = (
                f"Item_{page_index}"
                if is_automated
                else rng.choice(["Moon", "Talk:Red_moon", "Old_river_bridge"])
            )
            rows.append(
                event(
                    len(rows),
                    event_time,
                    user_id=user_id,
                    user_is_bot=1000 <= user_id < 5000,
                    page_title=title,
                )
            )
    return rows


@pytest.mark.parametrize(
    ("folder", "floor"), [("sample_dir", 0.75), ("large_sample_dir", 0.88)]
)
def test_bot_classifier_meets_minimum_holdout_auc(
    spark, request, tmp_path, folder, floor
):
    data_dir = request.getfixturevalue(folder)
    scored = collect_tuples(classify_bot_accounts(spark, data_dir, str(tmp_path)))
    labels_sql = """SELECT user_id, count(*), bool_or(user_is_bot) FROM events
                WHERE user_id <> 0 AND user_id % 5 = 0 GROUP BY ALL"""
    assert sorted(row[:3] for row in scored) == sorted(query_rows(data_dir, labels_sql))
    bot_scores, non_bot_scores = (
        np.array([row[3] for row in scored if row[2] == label])
        for label in (True, False)
    )
    auc = (np.sign(bot_scores[:, None] - non_bot_scores).mean() + 1) / 2
    assert auc >= floor and all(0 <= row[3] <= 1 for row in scored)
    assert read_metrics(spark, str(tmp_path), "classify_bot_accounts")[
        "area_under_roc"
    ] == pytest.approx(auc)


def test_holdout_labels_do_not_leak_into_scores(spark, awkward_dir, tmp_path):
    flipped_events = [
        (
            row | {"user_is_bot": not row["user_is_bot"]}
            if row["user_id"] % 5 == 0 and row["user_is_bot"] is not None
            else row
        )
        for row in reversed(generate_edge_case_tables()["page_events"])
    ]
    original_scores, flipped_scores = (
        sorted(
            collect_tuples(
                classify_bot_accounts(spark, data_dir).select("user_id", "bot_score")
            )
        )
        for data_dir in (
            awkward_dir,
            write_tables(tmp_path, page_events=flipped_events),
        )
    )
    assert original_scores == flipped_scores and original_scores


def test_unflagged_bot_is_suspected_and_has_highest_anomaly_score(spark, tmp_path):
    suspected_bots_df = suspected_bots(
        spark, write_tables(tmp_path, page_events=generate_user_population())
    )
    assert [row.user_id for row in suspected_bots_df.collect()] == [5000]
    ranked = records(
        rank_by_anomaly_score(frame(spark, generate_user_population())).orderBy(
            "position"
        )
    )
    assert [row["position"] for row in ranked] == list(range(1, 331))
    assert ranked[0]["user_id"] == 5000 and ranked[0]["reason"].startswith("high ")
    assert ranked[0]["score"] > 3 * ranked[1]["score"]


def test_anomaly_scores_are_mahalanobis_distances_from_peer_inliers(spark):
    events_df = frame(spark, generate_user_population())
    features = behaviour_features()
    accounts = sorted(
        collect_tuples(
            aggregate_account_totals(events_df).select(
                "user_id", "is_bot", *features.values()
            )
        )
    )
    is_bot = np.array([row[1] for row in accounts])
    points = np.array([row[2:] for row in accounts])

    def compute_mahalanobis(peers, reference_points):
        covariance = np.cov(reference_points.T, bias=True) + 1e-3 * np.eye(
            len(features)
        )
        centered = peers - reference_points.mean(0)
        return np.sqrt((centered @ np.linalg.inv(covariance) * centered).sum(1))

    scores = np.array(
        [
            score
            for _, score in sorted(
                collect_tuples(
                    rank_by_anomaly_score(events_df).select("user_id", "score")
                )
            )
        ]
    )
    for group_mask in (is_bot, ~is_bot):
        peers = points[group_mask]
        assert scores[group_mask] == pytest.approx(
            compute_mahalanobis(peers, peers[compute_mahalanobis(peers, peers) <= 6]),
            abs=1e-3,
        )


def test_every_account_is_ranked(spark, awkward_dir):
    ranked = records(flag_unusual_accounts(spark, awkward_dir).orderBy("position"))
    accounts = query_rows(
        awkward_dir,
        "SELECT user_id, count(*) FROM events WHERE user_id <> 0 GROUP BY ALL",
    )
    assert sorted((row["user_id"], row["page_count"]) for row in ranked) == sorted(
        accounts
    )
    scores = [row["score"] for row in ranked]
    assert scores == sorted(scores, reverse=True) and np.isfinite(scores).all()


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir", "large_sample_dir"])
def test_segments_have_low_inertia_and_are_deterministic(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    users = sorted(collect_tuples(cluster_user_behaviour(spark, data_dir)))
    features_sql = """SELECT user_id, count(*), count(DISTINCT date_trunc('hour', event_time)), count(DISTINCT domain)
                  FROM events WHERE user_id <> 0 GROUP BY ALL"""
    assert [row[:4] for row in users] == sorted(query_rows(data_dir, features_sql))
    points = np.log([row[1:4] for row in users])
    segments = np.array([row[4] for row in users])
    assert set(segments) == set(range(5))
    sq_distances = np.stack(
        [
            ((points - points[segments == segment].mean(0)) ** 2).sum(1)
            for segment in range(5)
        ],
        1,
    )
    assigned_sq_distances = sq_distances[np.arange(len(users)), segments]
    assert (assigned_sq_distances <= sq_distances.min(1) + 1e-12).mean() >= 0.98
    assert assigned_sq_distances.sum() <= 0.25 * ((points - points.mean(0)) ** 2).sum()
    assert sorted(collect_tuples(cluster_user_behaviour(spark, data_dir))) == users


@pytest.mark.parametrize(
    "page_counts", [[1, 1, 2], [1, 2, 3, 4, 90], [1, 50, 51, 52, 53, 53, 54]]
)
def test_small_inputs_use_as_many_segments_as_possible(spark, page_counts):
    rows = [
        event(0, user_id=user + 1)
        for user, count in enumerate(page_counts)
        for _ in range(count)
    ]
    segments = set(
        collect_tuples(
            segment_users(frame(spark, rows)).select("page_count", "segment")
        )
    )
    assert len(segments) == len(set(page_counts))
    assert len({segment for _, segment in segments}) == min(5, len(segments))


@pytest.mark.parametrize(
    ("folder", "beats_the_mean"), [("sample_dir", False), ("large_sample_dir", True)]
)
def test_forecasts_outperform_naive_baselines(
    spark, request, tmp_path, folder, beats_the_mean
):
    data_dir = request.getfixturevalue(folder)
    hourly_sql = "SELECT domain, date_trunc('hour', event_time), count(*) FROM events GROUP BY ALL"
    counts = Counter(
        {
            (domain, hour): count
            for domain, hour, count in query_rows(data_dir, hourly_sql)
        }
    )
    week = timedelta(days=7)
    last_week_totals = Counter()
    for (domain, hour), count in counts.items():
        last_week_totals[domain] += (
            count
            if DEFAULT_FORECAST_START - week <= hour < DEFAULT_FORECAST_START
            else 0
        )
    rows = collect_tuples(forecast_hourly_pages(spark, data_dir, str(tmp_path)))
    domains = {domain for domain, hour in counts if hour < DEFAULT_FORECAST_START}
    grid = [
        (domain, DEFAULT_FORECAST_START + timedelta(hours=hour))
        for domain in domains
        for hour in range(48)
    ]
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, counts[key]) for key in grid
    )

    squared_error = sum((actual - predicted) ** 2 for *_, actual, predicted in rows)
    seasonal_naive_error = sum(
        (actual - counts[domain, hour - week]) ** 2 for domain, hour, actual, _ in rows
    )
    assert squared_error < seasonal_naive_error and min(row[3] for row in rows) >= 0
    assert sum(row[3] for row in rows) == pytest.approx(
        sum(row[2] for row in rows), rel=0.4
    )
    assert not beats_the_mean or squared_error < sum(
        (actual - last_week_totals[domain] / 168) ** 2 for domain, _, actual, _ in rows
    )
    metrics = read_metrics(spark, str(tmp_path), "forecast_hourly_pages")
    assert (
        metrics["squared_error"],
        metrics["week_earlier_squared_error"],
    ) == pytest.approx((squared_error, seasonal_naive_error))


def test_every_known_domain_gets_a_forecast(spark, awkward_dir):
    rows = collect_tuples(forecast_hourly_pages(spark, awkward_dir))
    expected_counts = query_rows(
        awkward_dir,
        "SELECT DISTINCT domain, 48 FROM events WHERE event_time < '2024-01-29'",
    )
    assert Counter(row[0] for row in rows) == dict(expected_counts)
    assert all(0 <= row[3] < 100 for row in rows)


def test_forecasts_handle_time_zones_and_new_or_closed_domains(spark):
    def make_hourly_counts(domain, days, hours):
        starts = (
            DEFAULT_FORECAST_START - timedelta(days=day, hours=-hour)
            for day in days
            for hour in hours
        )
        return [(start, start + timedelta(hours=1), domain, 100, 0) for start in starts]

    all_days = range(1, 15)
    morning = range(0, 8)
    evening = range(14, 22)
    rows = make_hourly_counts("east", all_days, morning) + make_hourly_counts(
        "west", all_days, evening
    )
    rows += make_hourly_counts("new", (1, 2), morning) + make_hourly_counts(
        "closed", range(4, 15), morning
    )
    schema = "time_start timestamp, time_end timestamp, domain string, page_count bigint, bot_count bigint"
    forecasts = records(
        forecast(spark.createDataFrame(rows, schema), DEFAULT_FORECAST_START, hours=24)
    )
    predicted = {
        (row["domain"], row["time_start"].hour): row["forecast"] for row in forecasts
    }
    assert [
        predicted["east", 4],
        predicted["west", 18],
        predicted["new", 4],
    ] == pytest.approx([100] * 3, rel=0.1)
    assert (
        max(predicted["east", 18], predicted["west", 4]) < 5
        and predicted["closed", 4] == 0
    )


def test_forecast_uses_old_history_but_ignores_outlier_timestamp(spark):
    def make_daily_counts(domain, days, page_count):
        starts = (DEFAULT_FORECAST_START - timedelta(days=day) for day in days)
        return [
            (start, start + timedelta(hours=1), domain, page_count, 0)
            for start in starts
        ]

    rows = make_daily_counts("faded", range(1, 40), 100) + make_daily_counts(
        "faded", range(40, 80), 500
    )
    rows += (
        make_daily_counts("steady", range(1, 80), 100)
        + make_daily_counts("new", range(1, 4), 100)
        + make_daily_counts("new", [19_000], 1)
    )
    schema = "time_start timestamp, time_end timestamp, domain string, page_count bigint, bot_count bigint"
    totals = Counter()
    for row in records(
        forecast(spark.createDataFrame(rows, schema), DEFAULT_FORECAST_START, hours=24)
    ):
        totals[row["domain"]] += row["forecast"]
    assert [totals["steady"], totals["new"]] == pytest.approx([100, 100], rel=0.03)
    assert 150 < totals["faded"] < 300


@pytest.mark.parametrize(
    ("job", "end"),
    [
        (forecast_hourly_pages, DEFAULT_FORECAST_START),
        (recommend_domains, DEFAULT_HISTORY_END),
    ],
)
def test_future_events_do_not_leak_into_predictions(
    spark, sample_dir, tmp_path, job, end
):
    history = [
        row
        for row in read_events(sample_dir)
        if row["event_time"] and row["event_time"] < end
    ]
    full_data_predictions, history_only_predictions = (
        sorted(collect_tuples(job(spark, data_dir).drop("actual")))
        for data_dir in (sample_dir, write_tables(tmp_path, page_events=history))
    )
    assert full_data_predictions == history_only_predictions


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir", "large_sample_dir"])
def test_recommendations_exclude_seen_domains_and_beat_popularity_baseline(
    spark, request, tmp_path, folder
):
    data_dir = request.getfixturevalue(folder)
    train_domains = defaultdict(set)
    holdout_domains = defaultdict(set)
    recommendations = defaultdict(list)
    interactions_sql = f"SELECT DISTINCT user_id, domain, event_time < '2024-01-26' FROM {HUMAN_EVENTS_SQL}"
    for user_id, domain, is_history in query_rows(data_dir, interactions_sql):
        (train_domains if is_history else holdout_domains)[user_id].add(domain)
    for user_id, position, domain in sorted(
        collect_tuples(recommend_domains(spark, data_dir, str(tmp_path)))
    ):
        recommendations[user_id].append(domain)
        assert position == len(recommendations[user_id])
    creator_counts = Counter(
        domain for domains in train_domains.values() for domain in domains
    )
    popular_domains = sorted(
        creator_counts, key=lambda domain: (-creator_counts[domain], domain)
    )
    hits = baseline_hits = 0
    assert set(recommendations) <= set(train_domains)
    for user_id, domains in train_domains.items():
        unseen_domains = [domain for domain in popular_domains if domain not in domains]
        assert (
            len(set(recommendations[user_id]) & set(unseen_domains))
            == len(recommendations[user_id])
            == min(3, len(unseen_domains))
        )
        hits += bool(holdout_domains[user_id] & set(recommendations[user_id]))
        baseline_hits += bool(holdout_domains[user_id] & set(unseen_domains[:3]))
    assert hits >= baseline_hits * (
        1.1 if baseline_hits >= 200 else 0.7 if baseline_hits >= 20 else 0
    )
    assert read_metrics(spark, str(tmp_path), "recommend_domains") == {
        "hits": hits,
        "baseline_hits": baseline_hits,
    }


@pytest.mark.parametrize("folder", ["awkward_dir", "sample_dir"])
def test_domain_communities_have_locally_optimal_modularity(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    edges_sql = f"""WITH creators AS (SELECT DISTINCT user_id, domain FROM {HUMAN_EVENTS_SQL})
                SELECT a.domain, b.domain, count(*) FROM creators a JOIN creators b USING (user_id)
                WHERE a.domain < b.domain GROUP BY ALL"""
    weights = {(a, b): weight for a, b, weight in query_rows(data_dir, edges_sql)}
    rows = collect_tuples(domain_communities(spark, data_dir))
    communities = {domain: community for domain, _, community in rows}
    assert sorted(row[:1] for row in rows) == sorted(
        query_rows(data_dir, f"SELECT DISTINCT domain FROM {HUMAN_EVENTS_SQL}")
    )
    for domain, strength, community in rows:
        members = [other for other in communities if communities[other] == community]
        assert strength == sum(
            weight for edge, weight in weights.items() if domain in edge
        )
        assert community == min(members) and (strength or members == [domain])
    assert best_modularity_gain(weights, communities) <= 1e-12
