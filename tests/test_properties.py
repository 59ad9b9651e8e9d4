"""Property-based tests that check invariants on generated events."""

from collections import Counter
from datetime import timedelta

from hypothesis import given, settings
from hypothesis import strategies as st

from pagetide.schemas import EVENT_COLUMNS
from pagetide.streaming.runner import TriggerConfig
from pagetide.streaming.windows import stream_closed_hours
from pagetide.transforms.events import decode_flat, encode_flat
from pagetide.transforms.rollups import (
    ALLOWED_LATENESS,
    count_by_hour,
    pack_hourly_counts,
    repair_hourly_counts,
    unpack_hourly_counts,
)
from pagetide.transforms.views import KEYED_TABLES
from tests.support import (
    parse_utc,
    to_row_multiset,
    append_table_file,
    event,
    frame,
    collect_tuples,
)

TIMES = st.integers(-2 * 3600, 4 * 3600).map(
    lambda seconds: parse_utc("1970-01-01 00:00") + timedelta(seconds=seconds)
)
IDS = st.integers(-(2**63), 2**63 - 1) | st.integers(0, 3)
FIELDS = st.fixed_dictionaries(
    {
        "time": TIMES,
        "domain": st.sampled_from(["a.org", "A.org", ""]),
        "user_id": IDS,
        "user_name": st.text(max_size=5),
        "user_is_bot": st.booleans(),
        "page_id": IDS,
        "page_title": st.text(max_size=20),
    }
)
EVENTS = st.lists(FIELDS, min_size=10, max_size=40).map(
    lambda rows: [event(seq, **row) for seq, row in enumerate(rows)]
)

property_test_settings = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


@property_test_settings
@given(rows=EVENTS)
def test_hourly_counts_include_all_events_and_round_trip_through_packing(spark, rows):
    counts = count_by_hour(frame(spark, rows))
    page_counts, bot_counts = Counter(), Counter()
    for row in rows:
        key = row["event_time"].replace(minute=0, second=0), row["domain"]
        page_counts[key] += 1
        bot_counts[key] += row["user_is_bot"]
    assert {
        (start, domain): (n, b) for start, _, domain, n, b in collect_tuples(counts)
    } == {key: (page_counts[key], bot_counts[key]) for key in page_counts}
    assert to_row_multiset(
        unpack_hourly_counts(pack_hourly_counts(counts)).toArrow()
    ) == to_row_multiset(counts.toArrow())
    repaired = (
        repair_hourly_counts(pack_hourly_counts(counts))
        .filter("is_complete")
        .drop("is_complete")
    )
    assert to_row_multiset(repaired.toArrow()) == to_row_multiset(counts.toArrow())


@property_test_settings
@given(rows=EVENTS, cut=st.integers(0, 10))
def test_keyed_views_are_invariant_to_row_order_batching_and_duplicates(
    spark, rows, cut
):
    for view in KEYED_TABLES.values():
        expected = {
            tuple(row[key] for key in view.keys): tuple(
                row[name] for name in view.columns
            )
            for row in rows
        }
        batches = [
            view.latest(frame(spark, batch))
            for batch in (rows[cut:][::-1], rows[: cut + 3])
        ]
        merged = view.merge(batches[0].union(batches[1]).repartition(3))
        assert sorted(collect_tuples(merged.select(*view.columns))) == sorted(
            expected.values()
        )


@property_test_settings
@given(rows=EVENTS)
def test_events_round_trip_through_flat_encoding(spark, rows):
    decoded = (
        decode_flat(encode_flat(frame(spark, rows)))
        .orderBy("seq")
        .select(*EVENT_COLUMNS)
    )
    assert collect_tuples(decoded) == [
        tuple(row[name] for name in EVENT_COLUMNS) for row in rows
    ]


@settings(property_test_settings, max_examples=2)
@given(rows=EVENTS)
def test_closed_hourly_windows_match_batch_counts_without_late_events(
    spark, tmp_path_factory, rows
):
    data_dir = tmp_path_factory.mktemp("nothing-late")
    rows = [
        row | {"seq": seq}
        for seq, row in enumerate(sorted(rows, key=lambda row: row["event_time"]))
    ]
    append_table_file(data_dir, "page_events", rows[1::2])
    append_table_file(data_dir, "page_events", rows[::2])
    closed_windows = stream_closed_hours(
        spark, str(data_dir), pace=TriggerConfig(files_per_batch=1)
    )
    watermark = rows[-1]["event_time"] - ALLOWED_LATENESS
    batch_counts = collect_tuples(count_by_hour(frame(spark, rows)))
    assert sorted(collect_tuples(closed_windows)) == sorted(
        count for count in batch_counts if count[1] <= watermark
    )
