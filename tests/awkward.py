"""A small dataset with many edge cases. All rows, including the corrupt ones, are synthetic.

Values are sampled from small pools to produce key collisions, timestamps on and around boundaries,
and skew: one user has a third of the events.
"""

import json
import random
from datetime import timedelta

from pagetide.schemas import EVENT_COLUMNS
from tests.support import parse_utc

DOMAINS = [
    "a.org",
    "a.org",
    "a.org",
    "A.org",
    "a.org ",
    "",
    "é.org",
    "é.org",
    "😀.org",
    "ｚ.org",
]
USER_NAMES = ["Ann", "ann", "Bob", "", 'Quo"te\\', "Київ", "Zoë"]
PAGE_TITLES = [
    "Moon",
    "moon",
    "",
    "Red_Moon rising",
    "ΟΔΟΣ:İz",
    "Talk:Moon",
    "User:Ann",
    "File",
    "Tab\there",
    "x y",
]
USER_IDS = [7, 7, 7, 7, 0, 0, 1, 2, 3, -4, 2**40]
PAGE_IDS = [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, -1, 2**40]
BASE_TIMES = [
    "1969-12-31 23:00",
    "1970-01-01 00:00",
    "2024-01-24 12:00",
    "2024-01-29 23:00",
] + [f"2024-01-30 {hour:02}:00" for hour in (0, 4, 5, 5, 6, 6, 7, 10, 11, 11, 12)]
OFFSETS = [timedelta(minutes=minutes) for minutes in (0, 0, 0, 5, 10, 30, 60)]
JITTERS = [timedelta(microseconds=micros) for micros in (0, 0, 0, 1, -1, 1500, 999_999)]
DELAYS = [
    timedelta(seconds=seconds) for seconds in (0, 1, 1, 600, 601, 4200, -90, 200_000)
]
MALFORMED_PAYLOADS = [
    None,
    b"",
    b"\xff\xfe{x",
    b'{"meta": {"dt"',
    b"{}",
    b"[1]",
    b"42",
    b"null",
    b'{"a":1} x',
    b"{'a':1}",
]
FRAME_HEADERS = [
    ["event: message"],
    ["event:message", ": note"],
    [],
    ["event: ping"],
    ["event: x", "event"],
]
RANGE_BOUNDS = [
    *(
        "2024-01-30",
        "2024-01-30T06:00:00",
        "2024-01-30 11:00:00",
        "2024-01-30T08:00:00+02:00",
    ),
    *(
        "1969-01-01",
        "9999-12-31",
        "2024-01-30T06:00:00.001500Z",
        "2024-02-30",
        "soon",
        "",
        None,
    ),
]
ROUTES = [
    *("domain_statistics", "pages_statistics", "top_users", "domains", "pages_by_user"),
    *(
        "article_count",
        "page_by_id",
        "page_by_id",
        "created_pages",
        "created_pages",
        "favicon",
    ),
]


def generate_edge_case_tables(seed=1):
    """Generate the rows for every input table, in arrival order."""
    rng = random.Random(seed)
    return {
        "page_events": _generate_events(rng, 600),
        "raw_topic": _topic(
            rng, [_build_raw_payload(rng, row) for row in _generate_events(rng, 200)]
        ),
        "flat_topic": _topic(
            rng, [_build_flat_payload(rng, row) for row in _generate_events(rng, 200)]
        ),
        "feed_captures": _generate_captures(rng),
        "stored_users": [
            {
                "user_id": user_id,
                "user_name": rng.choice([*USER_NAMES, None]),
                "page_id": rng.choice([1, None]),
            }
            | {
                "event_time": rng.choice([_random_time(rng), _random_time(rng), None]),
                "page_title": rng.choice([*PAGE_TITLES, None]),
            }
            for user_id in (0, 1, 7, 50, 51, 52, 53, 54)
        ],
        "stored_pages": [
            {
                "domain": domain,
                "page_id": page_id,
                "page_title": rng.choice([*PAGE_TITLES, None, None]),
            }
            for domain in ("a.org", "A.org", "gone.org")
            for page_id in (1, 2, 3, 99)
        ],
        "stored_domains": [
            {"domain": domain} for domain in ("a.org", "gone.org", "😀.org", "ｚ.org")
        ],
        "stored_hours": _generate_stored_hours(rng),
        "report_requests": _generate_requests(rng),
    }


def _random_time(rng):
    return parse_utc(rng.choice(BASE_TIMES)) + rng.choice(OFFSETS) + rng.choice(JITTERS)


def _overlapping_user_name(rng, user_id):
    """Return a name shared by adjacent user IDs, so that accounts are linked transitively."""
    return f"N{user_id // 2 + rng.randrange(2) * (user_id % 5 > 0)}"


def _generate_events(rng, count):
    rows, seq = [], -50
    for index in range(count):
        seq += rng.choice([1, 1, 2, 10**9])
        user_id = (
            rng.choice(USER_IDS) if rng.random() < 0.85 else rng.randrange(100, 130)
        )
        row = {
            "event_time": _random_time(rng),
            "domain": rng.choice(DOMAINS),
            "user_name": (
                rng.choice(USER_NAMES)
                if user_id < 100
                else _overlapping_user_name(rng, user_id)
            ),
            "user_id": user_id,
            "user_is_bot": rng.random() < 0.25,
            "page_id": rng.choice(PAGE_IDS),
            "page_title": rng.choice(["", "", "Talk:"]) + rng.choice(PAGE_TITLES),
        }
        if index % 12 == 0:
            row |= {
                "user_id": 1,
                "event_time": parse_utc("2024-01-30 06:00")
                + timedelta(seconds=index % 301),
            }
        if rows and rng.random() < 0.1:
            row = dict(rng.choice(rows))
        row |= {
            "seq": seq,
            "broker_time": (row["event_time"] or _random_time(rng))
            + rng.choice(DELAYS),
        }
        if rng.random() < 0.06:
            row[rng.choice([name for name in EVENT_COLUMNS if name != "user_id"])] = (
                None
            )
        rows.append(row)
    return rows


def _corrupt_field_types(rng, fields):
    if rng.random() < 0.15:
        invalid_value = rng.choice(["1", "true", 1.5, 2**63, [1], {"a": 1}, None])
        fields[rng.choice(["user_id", "page_id", "user_is_bot"])] = invalid_value
    return fields


def _build_raw_payload(rng, row):
    if rng.random() < 0.1:
        return rng.choice(MALFORMED_PAYLOADS)
    row = _corrupt_field_types(rng, dict(row))
    event_time = row["event_time"] or _random_time(rng)
    offset_timestamp = (event_time + timedelta(hours=5, minutes=30)).replace(
        tzinfo=None
    ).isoformat() + "+05:30"
    valid_timestamps = [
        event_time.isoformat(),
        event_time.replace(tzinfo=None).isoformat(),
        offset_timestamp,
    ]
    timestamps = valid_timestamps * 5 + ["2024-02-30T00:00:00Z", "2024"]
    message = {
        "meta": {
            "dt": rng.choice(timestamps),
            "domain": row["domain"],
            "id": rng.choice([1, "x", None, [2]]),
        },
        "performer": {
            "user_text": row["user_name"],
            "user_id": row["user_id"],
            "user_is_bot": row["user_is_bot"],
        },
        "page_id": row["page_id"],
        "page_title": row["page_title"] if rng.random() < 0.95 else 1984,
    }
    if rng.random() < 0.05:
        message[rng.choice(["meta", "performer", "meta.dt", "Page_id"])] = rng.choice(
            ["text", [1], None]
        )
    return json.dumps(message, ensure_ascii=rng.random() < 0.5).encode()


def _build_flat_payload(rng, row):
    if rng.random() < 0.1:
        return rng.choice(MALFORMED_PAYLOADS)
    fields = _corrupt_field_types(
        rng, {name: row[name] for name in EVENT_COLUMNS if row[name] is not None}
    )
    if "event_time" in fields:
        fields["event_time"] = (
            row["event_time"].isoformat(timespec="milliseconds").replace("+00:00", "Z")
        )
    return json.dumps(fields, ensure_ascii=False).encode()


def _topic(rng, payloads):
    rows, offsets = [], [5, 0, 2**40]
    for seq, payload in enumerate(payloads):
        partition = rng.choice([0, 0, 1, 2])
        offsets[partition] += rng.choice([1, 1, 1, 2, 1000])
        position = {
            "seq": seq * 3,
            "partition_no": partition,
            "offset_no": offsets[partition],
        }
        rows.append(
            position
            | {"broker_time": _random_time(rng), "record_key": None, "payload": payload}
        )
    return rows


def _generate_captures(rng):
    bodies = [None, "", "\n\n", ":ok"]
    for _ in range(12):
        frames = []
        for row in _generate_events(rng, 20):
            data = (
                (_build_raw_payload(rng, row) or b"")
                .decode(errors="replace")
                .replace(', "page_id"', ',\n"page_id"')
            )
            headers = rng.choice(FRAME_HEADERS)
            lines = [
                rng.choice(["data: ", "data:", "data:  "]) + line
                for line in data.split("\n")
            ]
            frames.append(
                "\n".join(
                    headers + lines
                    if rng.random() < 0.9
                    else ["retry: 5", "Data: 1", "database: 2"]
                )
            )
        body = (
            rng.choice(["", "\n"])
            + rng.choice(["\n\n", "\n\n\n"]).join(frames)
            + rng.choice(["", "\n", "\n\n"])
        )
        bodies.append(body.replace("\n", "\r\n") if rng.random() < 0.4 else body)
    return [
        {"capture_id": 2**50 + index, "opened_at": _random_time(rng), "body": body}
        for index, body in enumerate(bodies)
    ]


def _generate_stored_hours(rng):
    base_time = parse_utc("2024-01-29 18:00")
    windows = [(hour, hour + 1) for hour in range(14) if hour != 4] + [
        (3, 5),
        (2, 1),
        (7, 6),
        (9, 9),
        (12, 14),
    ]
    rows = []
    for start_hour, end_hour in windows:
        for bots_only in rng.choice([[False, True]] * 4 + [[False], [True]]):
            domains = rng.sample(DOMAINS[2:], rng.randrange(5))
            counts = [
                (domain, rng.choice([0, 1, 5, 2**33, None])) for domain in domains
            ]
            bounds = {
                "time_start": base_time + timedelta(hours=start_hour),
                "time_end": base_time + timedelta(hours=end_hour),
            }
            rows.append(
                bounds
                | {
                    "bots_only": bots_only,
                    "statistics": counts if rng.random() < 0.9 else None,
                }
            )
    return rows


def _generate_requests(rng):
    rows = [
        {
            "request_id": request_id,
            "requested_at": _random_time(rng),
            "route": rng.choice(ROUTES),
            "user_id": rng.choice([*USER_IDS, 50, 51, 52, 999, None]),
            "domain": rng.choice([*DOMAINS, "gone.org", "never.org", None, None, None]),
            "page_id": rng.choice([*PAGE_IDS, 99, 404, None]),
            "range_start": rng.choice(RANGE_BOUNDS),
            "range_end": rng.choice(RANGE_BOUNDS),
        }
        for request_id in range(300)
    ]
    return rows + rng.sample(rows, 30)
