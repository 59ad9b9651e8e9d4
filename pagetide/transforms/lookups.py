"""Point-in-time lookups that resolve four request types against the stored tables as of each request time."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    lit,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from pagetide.functions.times import HOUR, floor_time
from pagetide.operators.joins import prefilter_by_keys
from pagetide.operators.ordered import as_of_join, running_max, running_min, running_sum
from pagetide.transforms.reports import with_lookup_scopes
from pagetide.transforms.views import PAGES

ROUTES = DOMAINS, ARTICLE_COUNT, PAGES_BY_USER, PAGE_BY_ID = (
    "domains",
    "article_count",
    "pages_by_user",
    "page_by_id",
)

# ``asked_id`` holds the requested user or page ID, and ``scope`` holds the requested domain.
REQUEST_KEY_COLUMNS = ("route", "asked_id", "scope")
REQUEST_COLUMNS = ("request_id", "requested_at", *REQUEST_KEY_COLUMNS)
RESPONSE_COLUMNS = (
    "status",
    "domains",
    "article_count",
    "domain",
    "page_id",
    "page_title",
    "event_time",
)

# Target bucket size, kept small so that a request key rarely repeats within a bucket. Does not affect results.
_REQUESTS_PER_TIME_BUCKET = 8


@dataclass(frozen=True)
class StoredState:
    """A snapshot of the keyed tables and the page count (``pages``) of each domain.

    ``users`` and ``pages`` may contain multiple writes per key, ordered by ``seq`` with null as the oldest.
    """

    users: DataFrame
    pages: DataFrame
    domains: DataFrame
    page_counts: DataFrame


def lookup_request_struct() -> Column:
    """Build a ``REQUEST_COLUMNS`` struct from a logged request, nulling out arguments that its route ignores."""
    route = col("route")
    requested_id = when(route == PAGES_BY_USER, col("user_id")).when(
        route == PAGE_BY_ID, col("page_id")
    )
    scope = when(route.isin(ARTICLE_COUNT, PAGE_BY_ID), col("domain"))
    return struct(
        "request_id",
        "requested_at",
        route,
        requested_id.alias("asked_id"),
        scope.alias("scope"),
    )


def new_pages(
    events: DataFrame, stored_pages: DataFrame, event_count: int | None = None
) -> DataFrame:
    """Return the page keys in ``events`` that are not yet stored, each with its earliest ``broker_time``."""
    keys = list(PAGES.keys)
    first_arrivals = events.groupBy(*keys).agg(
        F.min("broker_time").alias("broker_time")
    )
    return first_arrivals.join(
        prefilter_by_keys(
            stored_pages.select(*keys), events, keys, row_count=event_count
        ),
        keys,
        "left_anti",
    )


def answer_calls(
    calls: DataFrame,
    stored: StoredState,
    events: DataFrame,
    added: DataFrame | None = None,
) -> DataFrame:
    """Compute ``RESPONSE_COLUMNS`` for each distinct request from ``stored`` and the ``events`` received by then.

    ``stored`` must not contain data that arrived after any request. Requests and writes are interleaved
    by time and scanned once, which avoids a many-to-many join on hot keys. Pass ``added`` to reuse a
    precomputed ``new_pages`` result for the events.
    """
    added = new_pages(events, stored.pages) if added is None else added
    running_aggs = {
        "user": running_max("user"),
        "page": running_min("page"),
        "pages": running_sum("pages"),
    }
    summary = _summarise_requests(calls)
    user_writes = _get_user_writes(calls, summary[PAGES_BY_USER], stored, events)
    page_writes = _get_page_writes(
        calls, summary[PAGE_BY_ID], stored, events
    ).withColumnRenamed("broker_time", "time")
    # Users and domains can have many writes between requests. Pages have too few to benefit from time bucketing.
    frequent_writes = user_writes.unionByName(
        _get_article_count_increments(stored, added), allowMissingColumns=True
    )
    frequent_writes = _bucket_write_times(
        frequent_writes,
        calls.filter(col("route").isin(PAGES_BY_USER, ARTICLE_COUNT)),
        summary,
    )
    facts = frequent_writes.unionByName(page_writes, allowMissingColumns=True)
    # Stored rows have a null time, so they sort first.
    facts = facts.groupBy(
        *REQUEST_KEY_COLUMNS, "time", lit(0).cast("bigint").alias("id")
    ).agg(*(agg.aggregate(agg.value).alias(name) for name, agg in running_aggs.items()))
    probes = calls.withColumns({"time": col("requested_at"), "id": col("request_id")})
    joined = as_of_join(
        probes,
        facts,
        REQUEST_KEY_COLUMNS,
        **{f"seen_{name}": agg for name, agg in running_aggs.items()},
    )

    route = col("route")
    user = col("seen_user")
    page = col("seen_page")
    is_id_lookup = route.isin(PAGES_BY_USER, PAGE_BY_ID)
    is_missing_argument = (is_id_lookup & col("asked_id").isNull()) | (
        (route == ARTICLE_COUNT) & col("scope").isNull()
    )
    status = (
        when(is_missing_argument, "error")
        .when(is_id_lookup & user.isNull() & page.isNull(), "not_found")
        .otherwise("ok")
    )
    visible_domains = F.filter(
        "all_domains",
        lambda entry: entry["is_stored"] | (entry["since"] <= col("requested_at")),
    )
    return joined.withColumn(
        "all_domains", _collect_domains(stored, events).scalar()
    ).select(
        *REQUEST_COLUMNS,
        status.alias("status"),
        when(route == DOMAINS, visible_domains["domain"]).alias("domains"),
        when((route == ARTICLE_COUNT) & ~is_missing_argument, col("seen_pages")).alias(
            "article_count"
        ),
        page["domain"].alias("domain"),
        *(
            coalesce(user[name], page[name]).alias(name)
            for name in ("page_id", "page_title")
        ),
        user["event_time"].alias("event_time"),
    )


def _summarise_requests(calls: DataFrame) -> Row:
    """Return total and per-route request counts, and the ``first`` and ``last`` request times in microseconds."""
    request_micros = unix_micros("requested_at")
    return calls.agg(
        count("*").alias("calls"),
        *(count_if(col("route") == route).alias(route) for route in ROUTES),
        zeroifnull(F.min(request_micros)).alias("first"),
        zeroifnull(F.max(request_micros)).alias("last"),
    ).first()


def _bucket_write_times(writes: DataFrame, calls: DataFrame, summary: Row) -> DataFrame:
    """Round write times up to a shared ``time`` for pre-aggregation, without changing which requests see them.

    Within a time bucket, only writes between a key's first and last request keep their timestamp.
    Earlier writes move to that first request, and all others to the end of the bucket. Buckets are capped
    at one hour, which spreads a hot key across the join tasks.
    """
    mean_gap_micros = (summary.last - summary.first) // max(summary.calls, 1) + 1
    bucket_width = min(
        timedelta(microseconds=mean_gap_micros * _REQUESTS_PER_TIME_BUCKET), HOUR
    )
    request_bounds = calls.groupBy(
        *REQUEST_KEY_COLUMNS, floor_time("requested_at", bucket_width).alias("start")
    ).agg(
        F.min("requested_at").alias("first_call"),
        F.max("requested_at").alias("last_call"),
    )
    arrival_time = col("broker_time")
    bucket_start = floor_time("broker_time", bucket_width)
    min_request_time, max_request_time = (
        timestamp_micros(lit(micros)) for micros in (summary.first, summary.last)
    )
    bucketed_time = (
        when(arrival_time <= min_request_time, min_request_time)
        .when(arrival_time <= col("first_call"), col("first_call"))
        .when(arrival_time <= col("last_call"), arrival_time)
        .otherwise(bucket_start + bucket_width)
    )
    key_conditions = (
        col(f"write.{name}").eqNullSafe(col(f"asked.{name}"))
        for name in REQUEST_KEY_COLUMNS
    )
    visible_writes = writes.filter(
        arrival_time.isNull() | (arrival_time <= max_request_time)
    ).alias("write")
    # ``request_bounds`` has one narrow row per join key, so a shuffle hash join uses less memory than sorting writes.
    joined = visible_writes.join(
        request_bounds.alias("asked").hint("shuffle_hash"),
        [bucket_start == col("start"), *key_conditions],
        "left",
    )
    return joined.select("write.*", bucketed_time.alias("time"))


def _get_requested_writes(
    calls: DataFrame,
    request_count: int,
    route: str,
    key: str,
    stored: DataFrame,
    events: DataFrame,
) -> DataFrame:
    """Return stored and new writes, prefiltered to the IDs requested on ``route``. Other IDs may remain."""
    writes = stored.unionByName(events, allowMissingColumns=True).withColumn(
        "asked_id", col(key)
    )
    route_requests = calls.filter(col("route") == route)
    return prefilter_by_keys(
        writes, route_requests, ["asked_id"], row_count=request_count
    ).withColumn("route", lit(route))


def _get_user_writes(
    calls: DataFrame, request_count: int, stored: StoredState, events: DataFrame
) -> DataFrame:
    user = struct("seq", "page_id", "page_title", "event_time").alias("user")
    writes = _get_requested_writes(
        calls, request_count, PAGES_BY_USER, "user_id", stored.users, events
    )
    return writes.select("route", "asked_id", "broker_time", user)


def _get_page_writes(
    calls: DataFrame, request_count: int, stored: StoredState, events: DataFrame
) -> DataFrame:
    # The minimum struct is the latest write in the domain that sorts first.
    recency_key = struct(
        col("seq").isNull().alias("is_adopted"),
        bitwise_not("seq").alias("reversed_seq"),
    )
    page = struct("domain", recency_key.alias("age"), "page_id", "page_title").alias(
        "page"
    )
    writes = _get_requested_writes(
        calls, request_count, PAGE_BY_ID, "page_id", stored.pages, events
    )
    return with_lookup_scopes(writes).select(*REQUEST_KEY_COLUMNS, "broker_time", page)


def _get_article_count_increments(stored: StoredState, added: DataFrame) -> DataFrame:
    added = added.select("domain", "broker_time", lit(1).alias("pages"))
    counts = stored.page_counts.unionByName(added, allowMissingColumns=True)
    return counts.withColumnRenamed("domain", "scope").withColumn(
        "route", lit(ARTICLE_COUNT)
    )


def _collect_domains(stored: StoredState, events: DataFrame) -> DataFrame:
    """Return one row with a sorted array of all domains, each with ``is_stored`` and its first arrival (``since``)."""
    occurrences = stored.domains.unionByName(
        events.select("domain", "broker_time"), allowMissingColumns=True
    )
    domains = occurrences.groupBy("domain").agg(
        bool_or(col("broker_time").isNull()).alias("is_stored"),
        F.min("broker_time").alias("since"),
    )
    return domains.agg(sort_array(collect_list(struct("*"))))
