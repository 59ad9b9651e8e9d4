"""Aggregations to one row per key. All use map-side partial aggregation, so hot keys do not cause skew."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, min_by, struct

# In a changelog, +1 inserts a row and -1 retracts it.
SIGN_COLUMN = "sign"


def latest_by_key(
    rows: DataFrame, keys: Sequence[str], order: Column | str = "seq"
) -> DataFrame:
    """Return the row with the greatest ``order`` for each key (last write wins)."""
    return _deduplicate_by_key(rows, keys, order, max_by)


def earliest_by_key(
    rows: DataFrame, keys: Sequence[str], order: Column | str = "seq"
) -> DataFrame:
    """Return the row with the smallest ``order`` for each key."""
    return _deduplicate_by_key(rows, keys, order, min_by)


def sum_by_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by ``keys`` and sum every non-key column."""
    sums = [F.sum(name).alias(name) for name in rows.columns if name not in keys]
    return rows.groupBy(*keys).agg(*sums).select(*rows.columns)


def compute_signed_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the signed changes that turn ``old`` into ``new``. Rows present in both cancel out."""
    return net_changes(
        old.withColumn(SIGN_COLUMN, lit(-1)).unionByName(
            new.withColumn(SIGN_COLUMN, lit(1))
        )
    )


def net_changes(signed: DataFrame) -> DataFrame:
    """Sum the signs of identical rows and drop those that net to zero. A full changelog yields the table's current rows."""
    return sum_by_key(
        signed, [name for name in signed.columns if name != SIGN_COLUMN]
    ).filter(col(SIGN_COLUMN) != 0)


def _deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order: Column | str, agg_func: Callable
) -> DataFrame:
    value_columns = [name for name in rows.columns if name not in keys]
    if not value_columns:
        return rows.distinct()
    deduplicated = rows.groupBy(*keys).agg(
        agg_func(struct(*value_columns), order).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*").select(*rows.columns)
