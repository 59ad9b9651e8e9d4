"""Order-dependent operators that tolerate skewed keys.

A window over ``partitionBy(user_id)`` sorts all rows of the busiest user in one task. Here the
rows are range-partitioned on key *and* order, so a hot key is split across as many slices (range
partitions) as it needs. Each slice is aggregated independently, and a summary of one row per
slice carries the running aggregates across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    last,
    least,
    lit,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from pagetide.functions.columns import as_column, floor_divide
from pagetide.operators.joins import broadcast_if_small
from pagetide.session import truncate_lineage

SLICE_COLUMN = "_slice"

# ``with_row_number`` processes a key with at most this many rows in a single task.
HOT_ROWS = 500_000


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of ``value`` and a function that merges its partial results for two consecutive row ranges."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> RunningAggregate:
    """Define a running sum that starts at 0."""
    return RunningAggregate(
        as_column(value), F.sum, lambda a, b: zeroifnull(a) + zeroifnull(b)
    )


def running_last(value: Column | str) -> RunningAggregate:
    """Define a running last non-null value, equivalent to ``lag`` for a column without nulls."""
    return RunningAggregate(
        as_column(value), partial(last, ignorenulls=True), lambda a, b: coalesce(b, a)
    )


def running_max(value: Column | str) -> RunningAggregate:
    """Define a running maximum that ignores nulls."""
    return RunningAggregate(as_column(value), F.max, greatest)


def running_min(value: Column | str) -> RunningAggregate:
    """Define a running minimum that ignores nulls."""
    return RunningAggregate(as_column(value), F.min, least)


def with_range_slice(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition the rows by key and order into slices of similar size, numbered in ``SLICE_COLUMN``.

    The boundaries are sampled. They are stable across task retries, but not across separate reads.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = rows.repartitionByRange(num_partitions, *keys, *order).withColumn(
        SLICE_COLUMN, spark_partition_id()
    )
    # Grouping by slice would otherwise hash-partition the slices and put several of them into one task.
    return sliced.repartitionById(num_partitions, SLICE_COLUMN)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **totals: RunningAggregate,
) -> DataFrame:
    """Add one column per entry in ``totals``, aggregated over the strictly preceding rows of the same key.

    ``order`` must be unique within a key. Null is treated as a regular key, and ``keys`` may be empty.
    The rows are materialized eagerly so that every consumer sees the same slice boundaries.
    """
    sliced = with_range_slice(rows, keys, order)
    slice_window = (
        Window.partitionBy(SLICE_COLUMN, *keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partials = truncate_lineage(
        sliced.withColumns(
            {
                name: agg.aggregate(agg.value).over(slice_window)
                for name, agg in totals.items()
            }
        )
    )
    # Safe to broadcast: one row per shuffle partition, regardless of data size.
    carryover = broadcast(_compute_slice_carryover(partials, keys, order, totals))
    join_condition = (col(SLICE_COLUMN) == col("_into")) & (_key(keys) == col("_key"))
    return partials.join(carryover, join_condition, "left").select(
        *rows.columns,
        *(
            agg.combine(col(f"_carried.{name}"), col(name)).alias(name)
            for name, agg in totals.items()
        ),
    )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add a ``position`` column with the 1-based row number within each key.

    Rows are counted per key first. Only hot keys are sliced; the rest use a regular window with a single shuffle.
    """

    def number_in_slices(hot_rows: DataFrame) -> DataFrame:
        counted = with_running_aggregates(
            hot_rows, keys, order, position=running_sum(lit(1))
        )
        return counted.withColumn("position", col("position") + 1)

    if not keys:
        return number_in_slices(rows)
    hot_keys = truncate_lineage(
        rows.groupBy(_key(keys).alias("_hot"))
        .count()
        .filter(col("count") > HOT_ROWS)
        .select("_hot")
    )
    position = (
        row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("bigint")
    )
    if hot_keys.isEmpty():
        return rows.withColumn("position", position)
    hot_keys = broadcast_if_small(hot_keys)
    is_hot = _key(keys) == col("_hot")
    regular_rows = rows.join(hot_keys, is_hot, "left_anti").withColumn(
        "position", position
    )
    return regular_rows.unionByName(
        number_in_slices(rows.join(hot_keys, is_hot, "left_semi"))
    )


def as_of_join(
    probes: DataFrame, facts: DataFrame, keys: Sequence[str], **totals: RunningAggregate
) -> DataFrame:
    """Add ``totals`` to each probe, aggregated over the facts of the same key at or before the probe's ``time``.

    Both sides need ``keys``, ``time`` and an ``id`` that is unique within a key. The sides are
    unioned and scanned once in order, which avoids a cross product for keys with many probes and facts.
    """
    combined = facts.withColumn("_is_probe", lit(False)).unionByName(
        probes.withColumn("_is_probe", lit(True)), allowMissingColumns=True
    )
    fact_aggregates = {
        name: RunningAggregate(
            when(~col("_is_probe"), agg.value), agg.aggregate, agg.combine
        )
        for name, agg in totals.items()
    }
    aggregated = with_running_aggregates(
        combined, keys, ["time", "_is_probe", "id"], **fact_aggregates
    )
    return aggregated.filter("_is_probe").select(*probes.columns, *totals)


def collect_in_parts(
    numbered_rows: DataFrame, keys: Sequence[str], item: Column | str, part_size: int
) -> DataFrame:
    """Collect rows with a ``position`` column into ordered lists of at most ``part_size`` items.

    Returns ``keys``, ``part`` (1-based) and ``items``. Row size stays bounded even for hot keys.
    """
    part = floor_divide(col("position") - 1, part_size) + 1
    return numbered_rows.groupBy(*keys, part.alias("part")).agg(
        collect_ordered_list("position", item).alias("items")
    )


def collect_ordered_list(order: Column | str, item: Column | str) -> Column:
    """Aggregate ``item`` into a list sorted by ``order``. Use only for groups known to be small."""
    entry = struct(as_column(order).alias("order"), as_column(item).alias("item"))
    return sort_array(collect_list(entry))["item"]


def _key(keys: Sequence[str]) -> Column:
    """Combine the key columns into one value. Comparison is null-safe, since null struct fields compare as equal."""
    return struct(*keys) if keys else lit(0)


def _compute_slice_carryover(
    partials: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: dict[str, RunningAggregate],
) -> DataFrame:
    """Compute the aggregates over all earlier slices for the first key of each slice.

    Only the last key of a slice can continue in a later one, so each slice's first key and last row suffice.
    """
    inclusive_totals = struct(
        *(agg.combine(col(name), agg.value).alias(name) for name, agg in totals.items())
    )
    row = struct(
        _key(keys).alias("key"),
        struct(*order).alias("order"),
        inclusive_totals.alias("totals"),
    )
    summaries = partials.groupBy(SLICE_COLUMN).agg(
        F.min(_key(keys)).alias("first_key"), F.max(row).alias("last")
    )
    bounds = summaries.select(
        SLICE_COLUMN,
        "first_key",
        "last",
        explode(array(lit(False), lit(True))).alias("is_last"),
    )
    bounds = bounds.withColumn(
        "_key", when(col("is_last"), col("last.key")).otherwise(col("first_key"))
    )
    running_window = Window.partitionBy("_key").orderBy(SLICE_COLUMN, "is_last")
    carryover = struct(
        *(
            agg.aggregate(when(col("is_last"), col(f"last.totals.{name}")))
            .over(running_window)
            .alias(name)
            for name, agg in totals.items()
        )
    )
    return (
        bounds.select(
            col(SLICE_COLUMN).alias("_into"),
            "_key",
            "is_last",
            carryover.alias("_carried"),
        )
        .filter(~col("is_last"))
        .drop("is_last")
    )
