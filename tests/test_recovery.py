"""Tests for the two legacy migration jobs, checking results and stored tables against hand-computed values."""

import json

import pytest

from pagetide.plans.recovery import recover_incomplete_events, replay_hour_change_rollup
from pagetide.sources.tables import SnapshotTable
from tests.support import parse_utc, event, records, collect_tuples, write_tables


def test_missing_fields_are_filled_only_from_prior_data(spark, tmp_path):
    rows = [
        event(1, user_name=None),
        event(2, user_name="Renamed", page_id=7, page_title="Moon", user_is_bot=True),
        event(3, user_name=None, user_is_bot=None, page_id=7, page_title=None),
        event(4, "08:00", event_time=None, page_id=9, page_title=None),
        event(5, user_id=0, user_name="192.0.2.1"),
        event(6, user_id=0, user_name=None),
        event(7, domain=None, user_name=None),
    ]
    stored = {
        "stored_users": [event(0, user_name="Stored")],
        "stored_pages": [event(9, page_title="Sun")],
    }
    data_dir = write_tables(tmp_path / "data", page_events=rows, **stored)
    filled = recover_incomplete_events(spark, data_dir, str(tmp_path))
    assert sorted(collect_tuples(filled.drop("domain", "user_id", "page_id"))) == [
        (1, parse_utc("06:00"), "Stored", False, "P1", True),
        (3, parse_utc("06:00"), "Renamed", True, "Moon", True),
        (4, parse_utc("08:00"), "User1", False, "Sun", True),
        (6, parse_utc("06:00"), None, False, "P6", False),
        (7, parse_utc("06:00"), "User1", False, "P7", False),
    ]
    replay = {
        row["seq"]: row
        for row in records(SnapshotTable(spark, tmp_path / "replay").read())
    }
    assert sorted(replay) == [1, 3, 4] and {
        row["record_key"] for row in replay.values()
    } == {None}
    expected = {
        "event_time": "2024-01-01T08:00:00.000Z",
        "page_id": 9,
        "page_title": "Sun",
    }
    assert json.loads(replay[4]["payload"]).items() > expected.items()
    assert (
        records(SnapshotTable(spark, tmp_path / "unrecovered").read().orderBy("seq"))
        == rows[5:]
    )


@pytest.mark.parametrize("slices", ["1", "8"])
def test_late_event_orphans_two_rollups_and_overwrites_a_third(
    spark, tmp_path, setting, slices
):
    setting("spark.sql.shuffle.partitions", slices)
    hours = [6, 6, 6, 7, 7, 6, 7, 9, 9]
    rows = [
        event(seq, f"{hour:02}:30", user_is_bot=seq in (0, 5))
        for seq, hour in enumerate(hours)
    ]
    counts = replay_hour_change_rollup(
        spark, write_tables(tmp_path / "data", page_events=rows), str(tmp_path)
    )
    assert sorted(collect_tuples(counts.drop("domain"))) == [
        (parse_utc("06:00"), 4, 2, 1, 1, 0, 3),
        (parse_utc("07:00"), 3, 0, 0, 0, 3, 0),
        (parse_utc("09:00"), 2, 0, 0, 0, 0, 2),
    ]
    stored = collect_tuples(SnapshotTable(spark, tmp_path / "replayed_hours").read())
    assert {
        (start.hour, end.hour, bots_only): dict(entries)
        for start, end, bots_only, entries in stored
    } == {
        (6, 7, False): {"a.org": 1},
        (6, 7, True): {"a.org": 1},
        (7, 6, False): {"a.org": 2},
        (7, 6, True): {},
        (7, 9, False): {"a.org": 1},
        (7, 9, True): {},
    }
