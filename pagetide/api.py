"""Query API for the eight reports, served from the event store that the pipeline maintains."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from pagetide.functions.strict_json import to_json_document
from pagetide.operators.ordered import with_row_number
from pagetide.streaming.store import EventStore
from pagetide.transforms import documents, reports
from pagetide.transforms.documents import PART_SIZE
from pagetide.transforms.reports import Moment


class Reports:
    """Each method returns the report's JSON in a ``document`` column, and reads only the table it needs.

    Large results are paginated into rows numbered by ``part``. ``as_of`` defaults to the current time.
    The store can be read while the pipeline writes to it.
    """

    def __init__(self, spark: SparkSession, storage: str):
        self.spark = spark
        store = EventStore(spark, storage)
        self._log = store.log
        self._keyed = store.keyed
        self._hourly = store.hourly.counts

    def domain_statistics(self, as_of: Moment | None = None) -> DataFrame:
        """Return page counts per domain for each of the last six complete hours."""
        return documents.build_domain_statistics_documents(
            *self._recent_hours(as_of)
        ).select("document")

    def bot_pages(self, as_of: Moment | None = None) -> DataFrame:
        """Return counts of bot-created pages per domain over the last six complete hours."""
        return documents.build_bot_pages_documents(*self._recent_hours(as_of)).select(
            "document"
        )

    def top_users(
        self, as_of: Moment | None = None, part_size: int = PART_SIZE
    ) -> DataFrame:
        """Return the 20 most active users and their page titles for the six-hour window that ended an hour ago."""
        report = reports.top_users_chunked(
            self._log.read(), _resolve_as_of(as_of), part_size
        )
        return documents.build_top_users_parts_documents(report)

    def domains(self) -> DataFrame:
        """Return every domain with at least one created page."""
        return documents.build_domain_list_document(self._keyed.read("domains"))

    def pages_by_user(self, user_id: int, part_size: int = PART_SIZE) -> DataFrame:
        """Return all pages created by a user, in arrival order."""
        pages = reports.pages_by_user(self._log.look_up(user_id), user_id)
        parts = documents.paginate(pages, documents.page_entry(), part_size)
        return parts.withColumn("user_id", lit(user_id)).select(
            "part", documents.user_pages_document(col("items"))
        )

    def article_count(self, domain: str) -> DataFrame:
        """Return the number of distinct pages in a domain."""
        return reports.article_count(self._keyed.read("page_by_id"), domain).select(
            documents.article_count_document()
        )

    def page_by_id(self, page_id: int, domain: str | None = None) -> DataFrame:
        """The page with this id, or a "Page not found" error."""
        match = reports.page_by_id(
            self._keyed.look_up("page_by_id", page_id), page_id, domain
        )
        result = match.agg(
            (count("*") > 0).alias("found"),
            *(F.max(name).alias(name) for name in match.columns),
        )
        return result.select(documents.page_document())

    def active_users(
        self, start: Moment, end: Moment, part_size: int = PART_SIZE
    ) -> DataFrame:
        """Return the users who created a page between two ISO-8601 times, inclusive. Raises on invalid times."""
        users = with_row_number(
            reports.active_users(self._log.read(), start, end), [], ["user_id"]
        )
        parts = documents.paginate(users, documents.user_entry(), part_size)
        return parts.select("part", to_json_document(col("items")).alias("document"))

    def _recent_hours(self, as_of: Moment | None) -> tuple[DataFrame, DataFrame]:
        as_of = _resolve_as_of(as_of)
        return documents.build_report_hour(
            self.spark, as_of
        ), reports.filter_recent_hours(self._hourly.read(), as_of)


def _resolve_as_of(as_of: Moment | None) -> Moment:
    return as_of or datetime.now(timezone.utc)
