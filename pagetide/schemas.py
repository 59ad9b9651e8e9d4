"""Explicit schema definitions. The library never infers a schema from data."""

from pyspark.sql.types import BooleanType, LongType, StringType, StructType

# Columns of a flattened event, in output order.
EVENT_COLUMNS = (
    "event_time",
    "domain",
    "user_name",
    "user_id",
    "user_is_bot",
    "page_id",
    "page_title",
)

# User id shared by all anonymous users.
ANONYMOUS_USER_ID = 0

# Subset of feed message fields used by the pipeline. All other fields are ignored.
RAW_EVENT_SCHEMA = (
    StructType()
    .add("meta", StructType().add("dt", StringType()).add("domain", StringType()))
    .add(
        "performer",
        StructType()
        .add("user_text", StringType())
        .add("user_id", LongType())
        .add("user_is_bot", BooleanType()),
    )
    .add("page_id", LongType())
    .add("page_title", StringType())
)

# Maps each flattened column to its field path in the raw event.
RAW_FIELD_PATHS = {
    "event_time": "meta.dt",
    "domain": "meta.domain",
    "user_name": "performer.user_text",
    "user_id": "performer.user_id",
    "user_is_bot": "performer.user_is_bot",
    "page_id": "page_id",
    "page_title": "page_title",
}

# Record schema of the flat topic. ``event_time`` is an ISO-8601 string.
FLAT_EVENT_SCHEMA = (
    StructType()
    .add("event_time", StringType())
    .add("domain", StringType())
    .add("user_name", StringType())
    .add("user_id", LongType())
    .add("user_is_bot", BooleanType())
    .add("page_id", LongType())
    .add("page_title", StringType())
)

_RECORDED_TOPIC_SCHEMA = "seq bigint, partition_no int, offset_no bigint, broker_time timestamp, record_key binary, payload binary"

# Schemas of the input tables in a data directory. ``seq`` is the arrival order.
INPUT_TABLE_SCHEMAS = {
    "feed_captures": "capture_id bigint, opened_at timestamp, body string",
    "raw_topic": _RECORDED_TOPIC_SCHEMA,
    "flat_topic": _RECORDED_TOPIC_SCHEMA,
    "page_events": (
        "seq bigint, broker_time timestamp, event_time timestamp, domain string, user_name string, "
        "user_id bigint, user_is_bot boolean, page_id bigint, page_title string"
    ),
    "stored_users": "user_id bigint, user_name string, event_time timestamp, page_id bigint, page_title string",
    "stored_pages": "domain string, page_id bigint, page_title string",
    "stored_domains": "domain string",
    "stored_hours": "time_start timestamp, time_end timestamp, bots_only boolean, statistics map<string,bigint>",
    "report_requests": (
        "request_id bigint, requested_at timestamp, route string, user_id bigint, domain string, "
        "page_id bigint, range_start string, range_end string"
    ),
}
