"""Tests for feed frames, strict JSON parsing, timestamps and the flat encoding. The corrupt payloads are synthetic."""

import json
import random

from pyspark.sql.functions import lit

from pagetide.functions.times import (
    format_iso_timestamp,
    millis_between,
    parse_bound,
    parse_instant,
)
from pagetide.schemas import EVENT_COLUMNS
from pagetide.transforms.events import (
    decode_flat,
    decode_raw,
    encode_flat,
    filter_rejected_records,
    filter_valid_events,
)
from pagetide.transforms.feed import drop_malformed, extract_feed_messages, split_frames
from tests.support import (
    parse_utc,
    event,
    frame,
    get_query_plan,
    records,
    collect_tuples,
)

VALID_PAYLOAD = (
    '{"meta":{"dt":"2024-01-01T06:00:00Z","domain":"a.org"},'
    '"performer":{"user_text":"Ann","user_id":1,"user_is_bot":false},"page_id":3,"page_title":"P3"}'
)
DECODED_FIELDS = {
    "event_time": parse_utc("06:00"),
    "domain": "a.org",
    "user_name": "Ann",
    "user_id": 1,
    "user_is_bot": False,
}
DECODED_FIELDS |= {"page_id": 3, "page_title": "P3", "reason": None}
DEFAULT_FIELDS = dict.fromkeys(DECODED_FIELDS) | {"user_id": 0}


def topic(spark, payloads):
    encoded = (
        payload.encode() if isinstance(payload, str) else payload
        for payload in payloads
    )
    return frame(
        spark,
        [{"seq": seq, "payload": payload} for seq, payload in enumerate(encoded)],
        "raw_topic",
    )


def decode(spark, payloads):
    return records(
        decode_raw(topic(spark, payloads)).orderBy("seq").select(*DECODED_FIELDS)
    )


def evaluate(spark, column_fn, texts):
    df = spark.createDataFrame(list(enumerate(texts)), "number int, text string")
    return dict(collect_tuples(df.select("text", column_fn("text"))))


def test_invalid_field_does_not_affect_other_fields(spark):
    cases = [
        ('"P3"', '"P3","comment":{"deep":[1]}', {}),
        ('"user_id":1', '"user_id":"1"', {"user_id": 0}),
        ('"user_id":1,', "", {"user_id": 0}),
        ('"page_id":3', '"page_id":3000000000', {"page_id": 3_000_000_000}),
        (
            '"page_id":3',
            '"page_id":2,"page_id":-9223372036854775808',
            {"page_id": -(2**63)},
        ),
        (
            '"page_id":3',
            '"page_id":9223372036854775808',
            {"page_id": None, "reason": "page_id"},
        ),
        ('"page_id":3', '"page_id":3.0', {"page_id": None, "reason": "page_id"}),
        ('"page_id":3', '"PAGE_ID":3', {"page_id": None, "reason": "page_id"}),
        ("false", '"false"', {"user_is_bot": None, "reason": "user_is_bot"}),
        ("false", "0", {"user_is_bot": None, "reason": "user_is_bot"}),
        ('"P3"', r'"Київ_\"x\"😀"', {"page_title": 'Київ_"x"😀'}),
        ('"P3"', "1984", {"page_title": "1984"}),
        ('"P3"', "1.50", {"page_title": "1.50"}),
        ('"P3"', "-1e999", {"page_title": "-1e999"}),
        ('"P3"', '"1.5"', {"page_title": "1.5"}),
        ('"P3"', r'1e3,"x":"1\" 2.0"', {"page_title": "1e3"}),
        ('"a.org"', "12345678901234567890.123", {"domain": "12345678901234567890.123"}),
        ('"P3"', '""', {"page_title": ""}),
        ('"P3"', "null", {"page_title": None, "reason": "page_title"}),
        ('"a.org"', "null", {"domain": None, "reason": "domain"}),
        (
            "06:00:00Z",
            "08:00:00.123999+02:00",
            {"event_time": parse_utc("06:00:00.123")},
        ),
        ("2024-01-01T06:00:00Z", "x", {"event_time": None, "reason": "event_time"}),
        (
            '"performer"',
            '"other"',
            {
                "user_name": None,
                "user_id": 0,
                "user_is_bot": None,
                "reason": "user_name",
            },
        ),
        (
            '{"dt":"2024-01-01T06:00:00Z","domain":"a.org"}',
            "[7]",
            {"event_time": None, "domain": None, "reason": "event_time"},
        ),
    ]
    decoded = decode(spark, [VALID_PAYLOAD.replace(old, new) for old, new, _ in cases])
    assert decoded == [DECODED_FIELDS | overrides for *_, overrides in cases]


def test_payload_must_be_exactly_one_complete_json_value(spark):
    well_formed = [
        "{}",
        "[1]",
        "42",
        "null",
        '"ok"',
        " {} \n",
        f"[{VALID_PAYLOAD}]",
        '{"a":1,"a":2}',
    ]
    malformed = [
        None,
        "",
        " ",
        "{x",
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD + " x",
        VALID_PAYLOAD + VALID_PAYLOAD,
        "1,2",
        "1]",
        '1,"a":2',
        "{'a':1}",
    ]
    malformed += [
        VALID_PAYLOAD + ',"a":2',
        VALID_PAYLOAD + ",{}",
        VALID_PAYLOAD + "]}",
        VALID_PAYLOAD.replace(":3", ":03"),
    ]
    malformed += [
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        '"a\nb"',
        VALID_PAYLOAD.encode().replace(b"Ann", b"A\xffn"),
    ]
    assert decode(spark, well_formed) == [
        DEFAULT_FIELDS | {"reason": "event_time"}
    ] * len(well_formed)
    assert decode(spark, malformed) == [DEFAULT_FIELDS | {"reason": "not_json"}] * len(
        malformed
    )
    well_formed_df = drop_malformed(topic(spark, well_formed + malformed))
    assert sorted(row.seq for row in well_formed_df.collect()) == list(
        range(len(well_formed))
    )


def test_decoding_fuzzed_payloads_matches_reference_parser(spark):
    rng = random.Random(11)
    fragments = [
        *'{}[],:"\\ \n-.e0x',
        "",
        "null",
        "true",
        "12",
        '""',
        "{}",
        "[{}]",
        ',"a":',
        "},{",
        "]}",
    ]
    values = ["null", "7", "true", '"7"', "[7]", '{"dt":7}']
    payloads = []
    for _ in range(3000):
        text = VALID_PAYLOAD
        for _ in range(rng.randrange(1, 3)):
            if rng.random() < 0.5:
                text = text.replace(
                    rng.choice([":1", ":3", ":false"]), f":{rng.choice(values)}"
                )
            else:
                offset = rng.randrange(len(text) + 1)
                text = (
                    text[:offset]
                    + rng.choice(fragments)
                    + text[offset + rng.randrange(3) :]
                )
        payloads.append(text)

    def decode_with_stdlib(text):
        try:
            message = json.loads(text)
        except ValueError:
            return None

        def get_field(expected_type, *path):
            value = message
            for name in path:
                value = value.get(name) if isinstance(value, dict) else None
            return value if type(value) is expected_type else None

        user_id = get_field(int, "performer", "user_id")
        is_bot = get_field(bool, "performer", "user_is_bot")
        return (
            get_field(str, "meta", "domain"),
            user_id or 0,
            is_bot,
            get_field(int, "page_id"),
            get_field(str, "page_title"),
        )

    field_names = ("domain", "user_id", "user_is_bot", "page_id", "page_title")
    rows = decode(spark, payloads)
    decoded = [
        (
            None
            if row["reason"] == "not_json"
            else tuple(row[name] for name in field_names)
        )
        for row in rows
    ]
    assert [
        (text, actual)
        for text, actual in zip(payloads, decoded)
        if actual != decode_with_stdlib(text)
    ] == []
    assert 500 < decoded.count(None) < 2500


def test_every_record_is_valid_or_rejected_with_original_payload(spark):
    decoded_df = decode_raw(topic(spark, [VALID_PAYLOAD, b"\xff\xfe{x", None]))
    assert [row.seq for row in filter_valid_events(decoded_df).collect()] == [0]
    assert collect_tuples(
        filter_rejected_records(decoded_df).orderBy("seq").select("payload")
    ) == [(b"\xff\xfe{x",), (None,)]


def test_filters_do_not_reparse_payloads(spark, sample_dir):
    plan = get_query_plan(
        filter_valid_events(
            decode_raw(spark.read.parquet(f"{sample_dir}/raw_topic.parquet"))
        )
    )
    # The single conditional parse runs only for rare records where parsing reformatted a number.
    conditional_parses = plan.count("THEN from_json(StructField(meta")
    assert (
        plan.count("from_json(") - conditional_parses
        == conditional_parses
        == plan.count("parseJson")
        == 1
    )
    plan = get_query_plan(
        drop_malformed(
            extract_feed_messages(
                spark.read.parquet(f"{sample_dir}/feed_captures.parquet")
            )
        )
    )
    assert plan.count("regexp_extract_all(") == 2


def test_parse_instant_accepts_only_iso_timestamps(spark):
    expected = {
        "2024-01-01T06:05:09Z": parse_utc("06:05:09"),
        "2024-01-01T06:05:09": parse_utc("06:05:09"),
        "2024-01-01 06:05:09": parse_utc("06:05:09"),
        "2024-01-01T06:05Z": parse_utc("06:05"),
        "2024-01-01T06": parse_utc("06:00"),
        "2024-01-01T00:35:09-05:30": parse_utc("06:05:09"),
        "2024-01-01T08:05+0200": parse_utc("06:05"),
        "2024-01-01T08:05:09,25+02": parse_utc("06:05:09.25"),
        "20240101T060509Z": parse_utc("06:05:09"),
        "2024-01-01T06:05:09.123456789Z": parse_utc("06:05:09.123456"),
    }
    invalid = [
        "2024",
        "2024-01-01",
        "2024-02-30T00:00:00Z",
        "2024-01-01T25:00:00Z",
        "06:05",
        "now",
        "",
        None,
    ]
    invalid += [
        "2024-1-1T6:5:9",
        "2024-01-01T06:05:09Z\n",
        "2024-01-01T06:05:09 Europe/Kyiv",
    ]
    assert evaluate(
        spark, parse_instant, [*expected, *invalid]
    ) == expected | dict.fromkeys(invalid)


def test_parse_bound_accepts_dates(spark):
    expected = {
        "2024-01-01": parse_utc("00:00"),
        "2024-01-01T08:00:00+02:00": parse_utc("06:00"),
        "2024-02-30": None,
        "2024": None,
    }
    assert evaluate(spark, parse_bound, expected) == expected


def test_formatted_timestamp_omits_zero_fractional_seconds(spark):
    expected = {
        "2024-01-08T15:57:26": "2024-01-08T15:57:26",
        "2024-01-08T15:57:20.5": "2024-01-08T15:57:20.500000",
    }
    assert (
        evaluate(
            spark, lambda text: format_iso_timestamp(parse_instant(text)), expected
        )
        == expected
    )


def test_millis_between_floors_positive_and_negative_durations(spark):
    expected = {
        "2024-01-01T06:00:00.0019": 1,
        "2024-01-01T05:59:59.9999": -1,
        "2024-01-01T05:59:59.998": -2,
    }
    assert (
        evaluate(
            spark,
            lambda text: millis_between(lit(parse_utc("06:00")), parse_instant(text)),
            expected,
        )
        == expected
    )


def test_split_frames_handles_lf_and_crlf_line_endings(spark):
    body = '\n:ok\n\nevent: message\ndata: {"a":\ndata:1}\n\n\nevent: ping\ndata:  x\n\ndata\n\n'
    body += "event: a\nevent:\ndata: 2\u2028data: 3"
    expected = [
        (1, "message", None),
        (2, "message", '{"a":\n1}'),
        (3, "ping", " x"),
        (4, "message", ""),
        (5, "message", "2\u2028data: 3"),
    ]
    for text in (body, body.replace("\n", "\r\n"), body + "\n"):
        captures_df = frame(
            spark,
            [{"capture_id": 1, "body": text}, {"capture_id": 2, "body": None}],
            "feed_captures",
        )
        assert (
            collect_tuples(
                split_frames(captures_df).select("frame_no", "frame_type", "payload")
            )
            == expected
        )
    assert collect_tuples(
        drop_malformed(extract_feed_messages(captures_df)).select("seq.frame_no")
    ) == [(2,)]


def test_flat_records_round_trip(spark):
    events = [
        event(1, "06:13:52", page_title='Київ "\\ \t\x01 😀', page_id=2**62),
        event(2, "1969-12-31 23:59:59.250", domain=None, user_is_bot=True),
        event(3, None, user_name=""),
    ]
    encoded_df = encode_flat(frame(spark, events))
    expected = [tuple(row[name] for name in EVENT_COLUMNS) for row in events]
    assert collect_tuples(decode_flat(encoded_df).select(*EVENT_COLUMNS)) == expected
    first, second, _ = (row.payload for row in encoded_df.collect())
    assert (
        first.startswith('{"event_time":"2024-01-01T06:13:52.000Z","domain":"a.org",')
        and "Київ" in first
    )
    assert list(json.loads(second)) == [
        name for name in EVENT_COLUMNS if name != "domain"
    ]
