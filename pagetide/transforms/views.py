"""The five keyed views of the event log, with last-write-wins semantics based on arrival order."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct


@dataclass(frozen=True)
class KeyedView:
    """A view that deduplicates events by ``keys``, keeping the ``values`` of the event with the highest ``seq``."""

    keys: tuple[str, ...]
    values: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        """The key columns followed by the value columns."""
        return (*self.keys, *self.values)

    def latest(self, events: DataFrame) -> DataFrame:
        """Return the latest row per key, keeping ``seq`` with any values so that results can be merged again."""
        return self.merge(events)

    def merge(self, df: DataFrame) -> DataFrame:
        """Merge multiple ``latest`` results into one row per key.

        A null ``seq`` is treated as the oldest. Ties on ``seq`` are broken by the greatest values.
        """
        if not self.values:
            return df.select(*self.keys).distinct()
        latest_rows = df.groupBy(*self.keys).agg(
            F.max(struct("seq", *self.values)).alias("last")
        )
        return latest_rows.select(
            *self.keys, *(f"last.{name}" for name in (*self.values, "seq"))
        )

    def of(self, events: DataFrame) -> DataFrame:
        """Return the latest row per key, with only the view's columns."""
        return self.latest(events).select(*self.columns)

    def upsert(
        self, stored: DataFrame, events: DataFrame, num_buckets: int | None = None
    ) -> DataFrame:
        """Upsert events into the stored rows, which are treated as older than any event.

        The ``stored`` output column holds each row's previous values as a struct, or null for a new key.
        ``written`` indicates whether the key had an event. If the stored rows are bucketed by key into
        ``num_buckets``, only the latest event rows are shuffled for the join.
        """
        existing = stored.select(*self.keys, struct(*self.columns).alias("stored"))
        updates = self.of(events).select(
            *self.keys, struct(*self.columns).alias("_new")
        )
        if num_buckets:
            updates = updates.repartition(num_buckets, *self.keys)
        merged_row = coalesce("_new", "stored")
        return existing.join(updates, list(self.keys), "full").select(
            *self.keys,
            *(merged_row[name].alias(name) for name in self.values),
            "stored",
            col("_new").isNotNull().alias("written"),
        )


DOMAIN_TIMELINE = KeyedView(("domain", "event_time"), ("page_id", "user_is_bot"))
TIME_TIMELINE = KeyedView(("event_time", "domain"), ("page_id", "user_is_bot"))
USERS = KeyedView(("user_id",), ("user_name", "event_time", "page_id", "page_title"))
PAGES = KeyedView(("domain", "page_id"), ("page_title",))
DOMAINS = KeyedView(("domain",))

# Maps stored table names to views. Despite its name, ``hour`` is keyed by the exact timestamp.
KEYED_TABLES = {
    "domain": DOMAIN_TIMELINE,
    "hour": TIME_TIMELINE,
    "users": USERS,
    "page_by_id": PAGES,
    "domains": DOMAINS,
}


def union_page_keys(stored_pages: DataFrame, events: DataFrame) -> DataFrame:
    """Union the ``domain`` and ``page_id`` of stored pages and events, keeping duplicates."""
    return stored_pages.select(*PAGES.keys).unionByName(events.select(*PAGES.keys))
