"""Data quality jobs for the feed and the topics: received, lost and rejected records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    inline,
    lit,
    map_entries,
    schema_of_variant,
    struct,
    to_date,
    transform,
    when,
)

from pagetide.functions.strict_json import (
    get_field_paths,
    json_type,
    members,
    with_parsed_variant,
)
from pagetide.operators.ordered import running_last, with_running_aggregates
from pagetide.schemas import RAW_EVENT_SCHEMA
from pagetide.session import resolve_storage_dir
from pagetide.sources.inputs import read_table
from pagetide.sources.tables import SnapshotTable
from pagetide.transforms.events import NOT_JSON, decode_raw, filter_rejected_records
from pagetide.transforms.feed import is_message, split_frames

# Nested objects of a raw event whose fields are also profiled.
_NESTED_OBJECTS = ("meta", "performer")


def parse_feed_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the captured feed into frames with their type and payload, including pings and malformed frames."""
    return split_frames(
        read_table(spark, data_dir, "feed_captures").select("capture_id", "body")
    )


def rejected_raw_events(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Quarantine invalid raw records with their original payloads, and return the rejection reasons."""
    rejected = filter_rejected_records(
        decode_raw(read_table(spark, data_dir, "raw_topic"))
    )
    quarantined = SnapshotTable(
        spark, f"{resolve_storage_dir(spark, storage)}/rejected_raw_events"
    ).write(rejected)
    return quarantined.select("seq", "partition_no", "offset_no", "reason")


def ingest_loss_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per day how many frames pass each ingest stage, from capture to valid event."""
    return compute_loss_funnel(read_table(spark, data_dir, "feed_captures"))


def compute_loss_funnel(captures: DataFrame) -> DataFrame:
    """Count captures, frames, messages, JSON messages and valid events by ``capture_date``, in one pass."""
    frames = split_frames(
        captures.select(to_date("opened_at").alias("capture_date"), "body"),
        keep_empty=True,
    )
    messages = decode_raw(
        frames.withColumn("payload", when(is_message(), col("payload")))
    )
    return messages.groupBy("capture_date").agg(
        # Exactly one row per capture matches: its first frame, or a placeholder row if it has no frames.
        count_if(coalesce("frame_no", lit(1)) == 1).alias("capture_count"),
        count("frame_no").alias("frame_count"),
        count("payload").alias("message_count"),
        count_if(~col("reason").eqNullSafe(NOT_JSON)).alias("json_count"),
        count_if(col("reason").isNull()).alias("valid_count"),
    )


def lost_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the offset ranges missing from either topic, which the streams skip silently."""
    raw_records, flat_records = (
        read_table(spark, data_dir, topic).withColumn("topic", lit(topic))
        for topic in ("raw_topic", "flat_topic")
    )
    return find_offset_gaps(raw_records.unionByName(flat_records))


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Return the gaps between consecutive offsets per ``topic`` and partition, with the broker times before and after."""
    offsets = records.select("topic", "partition_no", "offset_no", "seq", "broker_time")
    previous = running_last(struct("offset_no", "broker_time"))
    with_previous = with_running_aggregates(
        offsets, ["topic", "partition_no"], ["offset_no", "seq"], before=previous
    )
    missing_count = col("offset_no") - col("before.offset_no") - 1
    return with_previous.filter(missing_count > 0).select(
        "topic",
        "partition_no",
        (col("before.offset_no") + 1).alias("first_missing"),
        (col("offset_no") - 1).alias("last_missing"),
        missing_count.alias("missing_count"),
        col("before.broker_time").alias("time_before"),
        col("broker_time").alias("time_after"),
    )


def payload_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift by counting the fields and JSON types observed in the raw payloads each day."""
    return profile_fields(read_table(spark, data_dir, "raw_topic"))


def profile_fields(records: DataFrame) -> DataFrame:
    """Count records by arrival date, field path and JSON type, and flag the fields declared in the raw event schema.

    Covers top-level fields and those nested in ``meta`` and ``performer``. There are few distinct
    schemas, so records are counted by schema first and only one example of each is flattened.
    """
    parsed = with_parsed_variant(
        records.select("broker_time", "payload"), col("payload").cast("string"), "json"
    )
    schema_counts = parsed.groupBy(
        to_date("broker_time").alias("arrival_date"), schema_of_variant("json")
    ).agg(any_value("json").alias("example"), count("*").alias("records"))

    def extract_fields(path: str | None) -> Column:
        def describe_field(entry: Column) -> Column:
            field_path = concat(lit(f"{path}." if path else ""), entry["key"])
            return struct(
                field_path.alias("field_path"),
                json_type(entry["value"]).alias("json_type"),
            )

        return coalesce(
            transform(map_entries(members(col("example"), path)), describe_field),
            array(),
        )

    # A top-level field can itself be named "meta.dt", so deduplicate to count the record only once.
    fields = array_distinct(
        concat(extract_fields(None), *map(extract_fields, _NESTED_OBJECTS))
    )
    observed_fields = schema_counts.select("arrival_date", "records", inline(fields))
    counts = observed_fields.groupBy("arrival_date", "field_path", "json_type").agg(
        F.sum("records").alias("record_count")
    )
    is_declared = (
        col("field_path").isin(get_field_paths(RAW_EVENT_SCHEMA)).alias("declared")
    )
    return counts.select(
        "arrival_date", "field_path", "json_type", is_declared, "record_count"
    )
