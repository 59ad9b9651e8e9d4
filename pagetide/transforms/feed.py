"""Parsing of server-sent event (SSE) frames from the captured text of feed connections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    bool_or,
    col,
    concat,
    count_if,
    is_valid_utf8,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    nullif,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    replace,
    schema_of_variant,
    size,
    split,
    struct,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
)

from pagetide.functions.columns import evaluate_once
from pagetide.functions.strict_json import is_valid_json, with_parsed_variant
from pagetide.operators.joins import broadcast_if_small
from pagetide.operators.ordered import collect_ordered_list
from pagetide.session import truncate_lineage

# The frame type that carries events, and the default for frames that do not specify a type.
MESSAGE_FRAME_TYPE = "message"

# The data type of a message's ``seq``: its connection, then its position within that connection.
FEED_SEQ_TYPE = "struct<capture_id:bigint,frame_no:int>"

# Possible message outcomes. A message missing the meta.dt or meta.request_id label is still sent.
OUTCOMES = SENT, SENT_UNLABELLED, SKIPPED = "sent", "sent_unlabelled", "skipped"


def split_frames(captures_df: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode each ``body`` into frames with ``frame_no`` (1-based), ``frame_type`` and ``payload``.

    A frame is a run of non-empty lines terminated by LF or CRLF. Its type is its last ``event``
    value. Its payload is its ``data`` values joined by LF, or null if it has none. With
    ``keep_empty``, a capture without frames yields one row with a null ``frame_no``.
    """
    passthrough_cols = [name for name in captures_df.columns if name != "body"]
    blank_line = lit("\n\n")
    normalized_body = concat(
        blank_line, replace("body", lit("\r\n"), lit("\n")), blank_line
    )
    explode = posexplode_outer if keep_empty else posexplode
    frames_df = captures_df.select(
        *passthrough_cols,
        explode(array_remove(split(normalized_body, r"\n\n+"), "")).alias(
            "index", "frame"
        ),
    )
    return _parse_frames(
        frames_df.withColumn("frame_no", col("index") + 1), passthrough_cols
    )


def assemble_frames(lines_df: DataFrame) -> DataFrame:
    """Build the same frames as ``split_frames`` from lines (``capture_id``, ``file``, ``block``, ``line``) in scan order.

    A block is the file split read by one task, so no task holds more than one split's worth of a capture.
    Frames are numbered using one summary row per block, and only fragments at block boundaries are reassembled.
    """
    block_keys = ["capture_id", "file", "block"]
    has_text = col("frame") != ""
    block_window = Window.partitionBy(*block_keys)
    indexed_df = lines_df.withColumn("place", monotonically_increasing_id())
    segmented_df = indexed_df.withColumn(
        "piece", count_if(col("line") == "").over(block_window.orderBy("place"))
    )
    fragments_df = segmented_df.groupBy(*block_keys, "piece").agg(
        _concat_frame_lines("place", nullif("line", lit("")))
    )
    fragment_window = block_window.orderBy("piece")
    boundary_flags = {
        "is_first": col("piece") == 0,
        "is_last": lead("piece").over(fragment_window).isNull(),
    }
    fragments_df = truncate_lineage(
        fragments_df.withColumns(
            boundary_flags | {"number": count_if(has_text).over(fragment_window)}
        )
    )

    blocks_df = fragments_df.groupBy(*block_keys).agg(
        F.max("number").alias("frames"),
        bool_or("is_first").alias("starts_in_frame"),
        bool_or(col("is_last") & has_text).alias("ends_in_frame"),
    )
    file_window = Window.partitionBy("capture_id", "file").orderBy("block")
    blocks_df = blocks_df.withColumn(
        "continues", col("starts_in_frame") & lag("ends_in_frame").over(file_window)
    )
    frame_offset = (
        F.sum("frames").over(file_window)
        - col("frames")
        - count_if("continues").over(file_window)
    )
    numbered_df = fragments_df.filter(has_text).join(
        broadcast_if_small(
            blocks_df.select(*block_keys, frame_offset.alias("earlier"))
        ),
        block_keys,
    )
    numbered_df = numbered_df.withColumn(
        "frame_no", (col("earlier") + col("number")).cast("int")
    )
    is_boundary = col("is_first") | col("is_last")
    frame_keys = ["capture_id", "file", "frame_no"]
    reassembled_df = (
        numbered_df.filter(is_boundary)
        .groupBy(*frame_keys)
        .agg(_concat_frame_lines("block", col("frame")))
    )
    return _parse_frames(
        numbered_df.filter(~is_boundary)
        .select(*frame_keys, "frame")
        .union(reassembled_df),
        ["capture_id"],
    )


def is_message() -> Column:
    """Return whether a frame is a message with a payload, rather than a ping, comment or error."""
    return (col("frame_type") == MESSAGE_FRAME_TYPE) & col("payload").isNotNull()


def extract_feed_messages(captures_df: DataFrame) -> DataFrame:
    """Extract the feed's messages as topic records with ``seq`` and ``payload``."""
    return to_message_records(
        split_frames(captures_df.select("capture_id", "body")).filter(is_message())
    )


def to_message_records(messages_df: DataFrame) -> DataFrame:
    """Convert message frames to topic records."""
    return messages_df.select(struct("capture_id", "frame_no").alias("seq"), "payload")


def classify_messages(frames_df: DataFrame) -> DataFrame:
    """Return the message frames with their ``outcome`` and the labels ``meta_dt`` and ``meta_request_id``.

    A label counts as present even if it is JSON null, but its value is returned only if it is a string. The
    skip ``reason`` is ``empty``, ``not_utf8``, ``trailing_text`` (text after a JSON value) or ``not_json``.
    """
    payload = col("payload")
    is_json = col("json").isNotNull()
    labels = {
        f"meta_{name}": try_variant_get("json", f"$.meta.{name}", "variant")
        for name in ("dt", "request_id")
    }
    parsed_df = with_parsed_variant(
        frames_df.filter(is_message()), payload, "json"
    ).withColumns(labels)
    is_labelled = col("meta_dt").isNotNull() & col("meta_request_id").isNotNull()
    skip_reason = (
        when(payload.rlike(r"\A\s*\z"), "empty")
        .when(~is_valid_utf8(payload), "not_utf8")
        .when(try_parse_json(payload).isNotNull(), "trailing_text")
        .otherwise("not_json")
    )
    return parsed_df.select(
        "capture_id",
        "frame_no",
        "payload",
        when(is_labelled, SENT)
        .when(is_json, SENT_UNLABELLED)
        .otherwise(SKIPPED)
        .alias("outcome"),
        *(
            when(schema_of_variant(name) == "STRING", col(name).cast("string")).alias(
                name
            )
            for name in labels
        ),
        when(~is_json, skip_reason).alias("reason"),
    )


def drop_malformed(records: DataFrame) -> DataFrame:
    """Keep the records whose payload is a single well-formed JSON value of any type."""
    return records.filter(is_valid_json(col("payload").cast("string")))


def _concat_frame_lines(order: str, text: Column) -> Column:
    return array_join(collect_ordered_list(order, text), "\n").alias("frame")


def _parse_frames(frames_df: DataFrame, passthrough_cols: list[str]) -> DataFrame:
    """Parse the text of each ``frame`` into ``frame_type`` and ``payload``."""
    declared_type = try_element_at(_field_values("event"), lit(-1))
    fields_df = frames_df.withColumns(
        {"named_type": declared_type, "data": _field_values("data")}
    )
    frame_type = (
        when(col("named_type") != "", col("named_type"))
        .otherwise(MESSAGE_FRAME_TYPE)
        .alias("frame_type")
    )
    payload = when(size("data") > 0, array_join("data", "\n")).alias("payload")
    return fields_df.select(
        *passthrough_cols, "frame_no", evaluate_once(frame_type, payload)
    )


def _field_values(field_name: str) -> Column:
    """Extract all values of ``field_name`` from a frame, stripping at most one leading space from each."""
    # (?d) makes LF the only line terminator, so U+2028 or a lone CR stays part of the value.
    # Matching a literal LF followed by the field name is several times faster than anchoring with ^.
    pattern = rf"(?d)\n{field_name}(?:: ?(.*))?(?!.)"
    return regexp_extract_all(concat(lit("\n"), "frame"), lit(pattern), 1)
