"""Decoding, validation and encoding of page-creation events for batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, to_date, to_json, when
from pyspark.sql.types import StructType

from pagetide.functions.columns import evaluate_once
from pagetide.functions.strict_json import with_parsed_struct, preserve_number_literals
from pagetide.functions.times import (
    MILLISECOND,
    floor_time,
    millis_between,
    parse_instant,
)
from pagetide.schemas import (
    ANONYMOUS_USER_ID,
    EVENT_COLUMNS,
    FLAT_EVENT_SCHEMA,
    RAW_EVENT_SCHEMA,
    RAW_FIELD_PATHS,
)

# Rejection reason for a payload that is missing, not UTF-8 or not well-formed JSON.
NOT_JSON = "not_json"

# Timestamp format of the flat topic: UTC, with exactly three fractional digits.
FLAT_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"


def decode_raw(records: DataFrame) -> DataFrame:
    """Parse each nested ``payload`` into the seven flat event columns and add a rejection ``reason``.

    No record is dropped. A missing or mistyped field becomes null, except the user id, which defaults to 0.
    ``reason`` is ``not_json``, the name of the first null field, or null for a valid event.
    Timestamps are truncated to milliseconds to match the precision of the flat topic.
    """
    decoded_df = _decode(records, RAW_EVENT_SCHEMA, RAW_FIELD_PATHS)
    return decoded_df.withColumn("event_time", floor_time("event_time", MILLISECOND))


def decode_flat(records: DataFrame) -> DataFrame:
    """Decode flat topic records into the same columns as ``decode_raw``."""
    return _decode(records, FLAT_EVENT_SCHEMA, {name: name for name in EVENT_COLUMNS})


def filter_valid_events(decoded_df: DataFrame) -> DataFrame:
    """Return the valid events, with ``seq`` and the seven event columns."""
    return decoded_df.filter(col("reason").isNull()).select("seq", *EVENT_COLUMNS)


def filter_rejected_records(decoded_df: DataFrame) -> DataFrame:
    """Return the invalid records, with their original columns and rejection ``reason``."""
    return decoded_df.filter(col("reason").isNotNull()).drop(*EVENT_COLUMNS)


def filter_complete_events(events: DataFrame) -> DataFrame:
    """Keep the already decoded events whose seven event columns are all non-null."""
    return events.filter(is_complete())


def is_complete() -> Column:
    """Return whether all seven event columns are non-null. The result is never null."""
    condition = lit(True)
    for name in EVENT_COLUMNS:
        condition &= col(name).isNotNull()
    return condition


def encode_flat(events: DataFrame) -> DataFrame:
    """Serialize events as flat topic records: ``seq`` and a compact JSON ``payload`` that omits null fields."""
    options = {
        "timestampFormat": FLAT_TIME_FORMAT,
        "timeZone": "UTC",
        "ignoreNullFields": "true",
    }
    return events.select(
        "seq", to_json(struct(*EVENT_COLUMNS), options).alias("payload")
    )


def is_registered() -> Column:
    """Return whether the event's user has an account, either human or bot."""
    return col("user_id") != ANONYMOUS_USER_ID


def is_human() -> Column:
    """Return whether the event's user has an account and is not flagged as a bot."""
    return is_registered() & ~col("user_is_bot")


def event_date() -> Column:
    """Return the UTC date of an event, aliased as ``event_date``."""
    return to_date("event_time").alias("event_date")


def arrival_delay_ms() -> Column:
    """Return whole milliseconds from event time to broker time. Negative if the producer's clock was ahead."""
    return millis_between("event_time", "broker_time")


def _decode(
    records: DataFrame, schema: StructType, field_paths: Mapping[str, str]
) -> DataFrame:
    payload_text = col("payload").cast("string")
    parsed_df = with_parsed_struct(records, payload_text, schema, "_json")
    fields = {name: col(f"_json.{field_paths[name]}") for name in EVENT_COLUMNS}
    fields["event_time"] = parse_instant(fields["event_time"])
    fields["user_id"] = coalesce(fields["user_id"], lit(ANONYMOUS_USER_ID))
    string_field_paths = {
        name: field_paths[name] for name in ("domain", "user_name", "page_title")
    }
    typed_df = preserve_number_literals(
        parsed_df.withColumns(fields), payload_text, schema, string_field_paths
    )
    reason = when(col("_json").isNull(), NOT_JSON)
    for name in EVENT_COLUMNS:
        reason = reason.when(col(name).isNull(), name)
    return typed_df.select(
        *records.columns, evaluate_once(*EVENT_COLUMNS, reason.alias("reason"))
    )
