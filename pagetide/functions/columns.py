"""Helpers for building column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, call_function, col, inline, lit, pmod, struct


def as_column(value: Column | str) -> Column:
    """Convert a column name to a ``Column``. A ``Column`` is returned unchanged."""
    return col(value) if isinstance(value, str) else value


def floor_divide(value: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding down even for negative values."""
    divisor = lit(divisor)
    return call_function("div", value - pmod(value, divisor), divisor)


def evaluate_once(*columns: Column | str) -> Column:
    """Wrap expensive ``columns`` so that each is evaluated once per row, regardless of downstream filters.

    Predicate pushdown copies a column's expression into every filter on it, but not through a generator.
    """
    return inline(array(struct(*columns)))
