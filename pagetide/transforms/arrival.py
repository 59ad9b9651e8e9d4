"""A global arrival order for records from multiple topics.

Each topic has its own sequence numbers and ``seq`` type. A store consumes topics sequentially, so its ``seq``
is a struct of ``turn`` (the topic's ordinal) and ``place`` (the topic's own ``seq`` as an array of integers).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, struct, unix_micros
from pyspark.sql.types import DataType, IntegralType, StructType, TimestampType


def with_store_seq(records: DataFrame, topic_ordinal: int) -> DataFrame:
    """Replace the topic-level ``seq`` with the store-level ``seq`` struct."""
    topic_seq = array(*_flatten_seq(col("seq"), records.schema["seq"].dataType))
    return records.withColumn(
        "seq",
        struct(
            lit(topic_ordinal).cast("bigint").alias("turn"), topic_seq.alias("place")
        ),
    )


def with_topic_seq(stored_df: DataFrame) -> DataFrame:
    """Restore the topic-level ``seq`` of stored rows, assuming it was a single integer."""
    return stored_df.withColumn("seq", col("seq.place")[0])


def _flatten_seq(column: Column, data_type: DataType) -> list[Column]:
    if isinstance(data_type, StructType):
        return [
            leaf
            for field in data_type
            for leaf in _flatten_seq(column[field.name], field.dataType)
        ]
    if isinstance(data_type, TimestampType):
        return [unix_micros(column)]
    if isinstance(data_type, IntegralType):
        return [column.cast("bigint")]
    raise TypeError(
        f"A seq consists of integers and timestamps, not of {data_type.simpleString()}."
    )
