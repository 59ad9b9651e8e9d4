"""Helpers for jobs that compare a micro-batch with historical data."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, to_date, unix_micros

from pagetide.functions.columns import floor_divide
from pagetide.functions.times import HOUR, to_microseconds
from pagetide.sources.tables import RunningTotalsTable

# Above these limits, spans are merged across their shortest gaps. Filters may then match more rows, but never fewer.
_MOST_HOURS, _MOST_SPANS = 10_000, 24


@dataclass(frozen=True)
class AffectedHours:
    """The time spans around a batch's events, exposed as predicates for pruning scans of a stored table.

    The predicates are only an optimization: downstream joins determine which rows are relevant.
    """

    # Half-open [start, end) intervals in epoch microseconds.
    spans: tuple[tuple[int, int], ...] = ()

    @classmethod
    def of(
        cls, rows: DataFrame, reach: timedelta = timedelta(0), time: str = "event_time"
    ) -> AffectedHours:
        """Build spans covering the hours present in ``rows``, padded by ``reach`` on both sides."""
        hour_micros = to_microseconds(HOUR)
        hours_df = (
            rows.select(floor_divide(unix_micros(time), hour_micros).alias("hour"))
            .dropna()
            .distinct()
        )
        hours = sorted(row.hour for row in hours_df.limit(_MOST_HOURS + 1).collect())
        if len(hours) > _MOST_HOURS:
            hours, gaps = list(hours_df.agg(F.min("hour"), F.max("hour")).first()), []
        else:
            gaps = [
                (prev_hour, next_hour)
                for prev_hour, next_hour in pairwise(hours)
                if (next_hour - prev_hour - 1) * HOUR > 2 * reach
            ]
        gaps = sorted(sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MOST_SPANS - 1])
        boundaries = [*hours[:1], *(hour for gap in gaps for hour in gap), *hours[-1:]]
        spans = zip(boundaries[::2], boundaries[1::2])
        return cls(
            tuple(
                (
                    first * hour_micros - to_microseconds(reach),
                    (last + 1) * hour_micros + to_microseconds(reach),
                )
                for first, last in spans
            )
        )

    @property
    def end(self) -> Column:
        """The exclusive end of the last span, or null if there are no spans."""
        return _timestamp_literal(self.spans[-1][1] if self.spans else None)

    def contain(self, time: str) -> Column:
        """Return a predicate that is true when the timestamp column falls within any span."""
        return self.overlap(time, time)

    def overlap(self, start: str, end: str) -> Column:
        """Return a predicate that is true when the interval between two timestamp columns overlaps any span."""
        predicate = lit(False)
        for span_start, span_end in self.spans:
            predicate |= (col(start) < _timestamp_literal(span_end)) & (
                col(end) >= _timestamp_literal(span_start)
            )
        return predicate

    def include_date(self, date_col: str) -> Column:
        """Return a predicate that is true when any part of the day in ``date_col`` overlaps a span."""
        predicate = lit(False)
        for span_start, span_end in self.spans:
            predicate |= col(date_col).between(
                to_date(_timestamp_literal(span_start)),
                to_date(_timestamp_literal(span_end - 1)),
            )
        return predicate


class MaxEventTimeTracker:
    """Tracks a stream's maximum event time, stored per batch so that replays are deterministic."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = RunningTotalsTable(spark, path, merge=_newest).create(
            "event_time timestamp"
        )

    def advance(self, events: DataFrame, batch_id: int) -> None:
        """Record the batch's maximum event time."""
        self.table.append(_newest(events), batch_id)

    def time(self, before: int | None = None) -> Column:
        """Return the maximum event time as a literal, overall or before a given batch. Null if there are no events."""
        return max_time_literal(self.table.read(before), "event_time")


def max_time_literal(rows: DataFrame, time: str) -> Column:
    """Return the maximum of a timestamp column as a literal, or null if it has no values."""
    return _timestamp_literal(rows.agg(F.max(unix_micros(time))).first()[0])


def _newest(rows: DataFrame) -> DataFrame:
    return rows.agg(F.max("event_time").alias("event_time"))


def _timestamp_literal(microseconds: int | None) -> Column:
    return timestamp_micros(lit(microseconds))
