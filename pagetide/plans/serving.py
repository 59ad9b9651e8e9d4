"""Jobs that build JSON responses for the report request log.

Requests are deduplicated by route and arguments (the ``question`` column), so each response is computed once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    get_json_object,
    lit,
    struct,
    to_date,
    to_json,
    try_divide,
    when,
)

from pagetide.functions.times import HOUR, floor_to_hour, parse_bound
from pagetide.operators.joins import broadcast_if_small, join_large_texts
from pagetide.operators.ordered import as_of_join, running_min, with_row_number
from pagetide.plans.reports import (
    get_requested_values,
    build_lookup_catalog,
    extract_page_lookups,
)
from pagetide.plans.tables import upsert_hourly_counts
from pagetide.session import (
    truncate_lineage,
    run_concurrently,
    materialize_iteration,
    resolve_storage_dir,
)
from pagetide.sources.inputs import read_events, read_requests, read_table
from pagetide.sources.tables import SnapshotTable
from pagetide.transforms import documents, reports
from pagetide.transforms.reports import RANGE_KEYS
from pagetide.transforms.views import union_page_keys

# Maps each report route to the arguments that determine its response.
ROUTES = {
    "domain_statistics": ("report_hour",),
    "pages_statistics": ("report_hour",),
    "top_users": ("report_hour",),
    "domains": (),
    "pages_by_user": ("user_id",),
    "article_count": ("domain",),
    "page_by_id": ("page_id", "domain"),
    "created_pages": RANGE_KEYS,
}
_ARGUMENTS = ("report_hour", "user_id", "domain", "page_id", *RANGE_KEYS)


def serve_domain_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly domain document from the stored rollup, for every hour in which it was requested."""
    report_hours = _get_report_hours(
        read_requests(spark, data_dir, "domain_statistics")
    )
    return documents.build_domain_statistics_documents(
        report_hours,
        _explode_stored_counts(read_table(spark, data_dir, "stored_hours"), False),
    )


def serve_bot_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six-hour bot document from the stored rollup, for every hour in which it was requested."""
    report_hours = _get_report_hours(read_requests(spark, data_dir, "pages_statistics"))
    return documents.build_bot_pages_documents(
        report_hours,
        _explode_stored_counts(read_table(spark, data_dir, "stored_hours"), True),
    )


def serve_catalog_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve every domain-list, article-count and page request from the stored tables.

    The document is null if the request is missing its required argument.
    """
    raw_requests = read_requests(
        spark, data_dir, "domains", "article_count", "page_by_id"
    )
    requests = _normalize_requests(raw_requests)
    pages = read_table(spark, data_dir, "stored_pages")
    requested_ids = broadcast_if_small(
        get_requested_values(_filter_by_route(raw_requests, "page_by_id"), "page_id")
    )
    responses = _union_responses(
        domains=documents.build_domain_list_document(
            read_table(spark, data_dir, "stored_domains")
        ),
        article_count=_build_article_count_responses(requests, pages),
        page_by_id=_build_page_responses(
            requests, pages.join(requested_ids, "page_id", "left_semi")
        ),
    )
    return requests.join(responses, "question", "left").select(
        "request_id", "route", "document"
    )


def serve_user_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve every pages-by-user request from the stored user table, which holds one page per user."""
    requests = (
        read_requests(spark, data_dir, "pages_by_user")
        .select("request_id", "user_id")
        .distinct()
    )
    pages = array(documents.page_entry()).alias("pages")
    users = read_table(spark, data_dir, "stored_users").select("user_id", pages)
    document = when(
        col("user_id").isNotNull(), documents.user_pages_document(col("pages"))
    )
    return requests.join(users, "user_id", "left").select(
        "request_id", "user_id", document.alias("document")
    )


def serve_all_requests(
    spark: SparkSession,
    data_dir: str,
    storage: str | None = None,
    part_size: int = documents.PART_SIZE,
) -> DataFrame:
    """Return a complete JSON response or an error for every request in the log.

    Hourly reports use the hour of the request; lookups use the stored tables and all events.
    Each request's row holds part 1 of ``parts``. The remaining parts of a multipart response are emitted once
    per ``question``, with status ``continued`` and a null ``request_id``, so a high-volume user's pages
    are not duplicated for every request. Responses are also written to ``<storage>/answers``.
    """
    requests = truncate_lineage(
        _normalize_requests(read_table(spark, data_dir, "report_requests"))
    )
    valid_requests = requests.filter(col("error").isNull())
    events = read_events(spark, data_dir)
    stored_pages = read_table(spark, data_dir, "stored_pages")
    domains = reports.list_domains(
        read_table(spark, data_dir, "stored_domains"), events
    )
    hourly_rollup, top_users, user_pages, active_users, catalog = run_concurrently(
        spark,
        lambda: truncate_lineage(
            upsert_hourly_counts(read_table(spark, data_dir, "stored_hours"), events)
        ),
        lambda: _build_top_users_responses(
            _get_distinct_arguments(valid_requests, "top_users"), events, part_size
        ),
        lambda: _build_user_pages_responses(
            _get_distinct_arguments(valid_requests, "pages_by_user"), events, part_size
        ),
        lambda: _build_active_users_responses(
            _get_distinct_arguments(valid_requests, "created_pages"), events, part_size
        ),
        lambda: build_lookup_catalog(
            _filter_by_route(valid_requests, "page_by_id"), stored_pages, events
        ),
    )
    responses = _union_responses(
        domain_statistics=documents.build_domain_statistics_documents(
            _get_distinct_arguments(valid_requests, "domain_statistics"),
            _explode_stored_counts(hourly_rollup, False),
        ),
        pages_statistics=documents.build_bot_pages_documents(
            _get_distinct_arguments(valid_requests, "pages_statistics"),
            _explode_stored_counts(hourly_rollup, True),
        ),
        top_users=top_users,
        domains=documents.build_domain_list_document(domains),
        pages_by_user=user_pages,
        article_count=_build_article_count_responses(
            valid_requests, union_page_keys(stored_pages, events)
        ),
        page_by_id=_build_page_responses(valid_requests, catalog),
        created_pages=active_users,
    )
    table = SnapshotTable(
        spark,
        f"{resolve_storage_dir(spark, storage)}/answers",
        sort_by=["question", "part"],
    )
    stored_responses = table.write(responses)
    # Count parts only for multipart responses. These are rare, so broadcasting the counts avoids shuffling the parts.
    continuation_parts = stored_responses.filter(col("part") > 1)
    part_counts = broadcast_if_small(
        materialize_iteration(
            continuation_parts.groupBy("question").agg((count("*") + 1).alias("parts"))
        )
    )
    first_parts = stored_responses.filter(col("part") == 1).select(
        "question", "document"
    )
    requests_with_counts = requests.select(
        "request_id", "route", "question", "error"
    ).join(part_counts, "question", "left")
    has_error = col("error").isNotNull()
    initial_responses = join_large_texts(
        requests_with_counts, first_parts, "question", "document", col("request_id")
    ).select(
        "request_id",
        "route",
        "question",
        when(has_error, "error").otherwise("ok").alias("status"),
        lit(1).cast("bigint").alias("part"),
        coalesce("parts", lit(1)).alias("parts"),
        when(has_error, documents.error_document(col("error")))
        .otherwise(col("document"))
        .alias("document"),
    )
    continuation_columns = {
        "route": get_json_object("question", "$.route"),
        "status": lit("continued"),
    }
    return initial_responses.unionByName(
        continuation_parts.join(part_counts, "question").withColumns(
            continuation_columns
        ),
        allowMissingColumns=True,
    )


def request_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily request counts, error counts and the potential cache hit rate for each route."""
    return summarise_requests(read_table(spark, data_dir, "report_requests"))


def summarise_requests(requests: DataFrame) -> DataFrame:
    """Count requests, errors and distinct request keys by date and route. ``repeat_share`` excludes failed requests."""
    valid_request_key = when(col("error").isNull(), col("question"))
    counts = (
        _normalize_requests(requests)
        .groupBy("request_date", "route")
        .agg(
            count("*").alias("call_count"),
            count("error").alias("error_count"),
            count_distinct(valid_request_key).alias("question_count"),
        )
    )
    success_count = col("call_count") - col("error_count")
    return counts.withColumn(
        "repeat_share", try_divide(success_count - col("question_count"), success_count)
    )


def page_lookup_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay page requests against the events that had arrived by each request's time."""
    return replay_lookups(
        extract_page_lookups(read_requests(spark, data_dir, "page_by_id")),
        read_events(spark, data_dir),
    )


def replay_lookups(lookups: DataFrame, events: DataFrame) -> DataFrame:
    """Resolve each lookup as of its request time to ``found``, ``not_yet`` (the page arrived later) or ``unknown``.

    If several matches had arrived, select the first domain in sort order, then its latest-arriving event.
    """
    keys = ["page_id", "scope"]
    matching_events = events.join(
        broadcast_if_small(get_requested_values(lookups, "page_id")),
        "page_id",
        "left_semi",
    )
    # Bitwise NOT reverses the sort order of seq, so the minimum struct is the best match.
    match = struct("domain", bitwise_not("seq").alias("recency"), "page_title").alias(
        "match"
    )
    history = reports.with_lookup_scopes(matching_events).select(
        *keys, col("broker_time").alias("time"), col("seq").alias("id"), match
    )
    history = truncate_lineage(history)
    probes = lookups.select(
        *keys, col("requested_at").alias("time"), col("request_id").alias("id")
    )
    resolved = as_of_join(probes, history, keys, known=running_min("match"))
    existing_keys = history.select(struct(*keys).alias("ever")).distinct()
    status = (
        when(col("known").isNotNull(), "found")
        .when(col("ever").isNotNull(), "not_yet")
        .otherwise("unknown")
    )
    return resolved.join(existing_keys, struct(*keys) == col("ever"), "left").select(
        col("id").alias("request_id"),
        "page_id",
        status.alias("status"),
        "known.domain",
        "known.page_title",
    )


def _normalize_requests(requests: DataFrame) -> DataFrame:
    """Null out arguments unused by each route, deduplicate requests, and add the ``question`` key and ``error``."""
    with_report_hour = requests.withColumn("report_hour", floor_to_hour("requested_at"))
    route = col("route")

    def null_if_unused(argument: str) -> Column:
        routes = [
            name
            for name, route_arguments in ROUTES.items()
            if argument in route_arguments
        ]
        return when(route.isin(routes), col(argument)).alias(argument)

    error = (
        when(~route.isin(list(ROUTES)), "Unknown route")
        .when((route == "pages_by_user") & col("user_id").isNull(), "Missing user_id")
        .when((route == "article_count") & col("domain").isNull(), "Missing domain")
        .when((route == "page_by_id") & col("page_id").isNull(), "Missing page_id")
        .when(
            route == "created_pages",
            reports.range_error(parse_bound("range_start"), parse_bound("range_end")),
        )
    )
    request_date = to_date("requested_at").alias("request_date")
    deduplicated = with_report_hour.select(
        "request_id", request_date, "route", *map(null_if_unused, _ARGUMENTS)
    ).distinct()
    return deduplicated.withColumns(
        {"question": _request_key(route, _ARGUMENTS), "error": error}
    )


def _request_key(route: Column, arguments) -> Column:
    """The text that identifies an answer, such as ``{"route":"pages_by_user","user_id":7}``."""
    ordered_arguments = [name for name in _ARGUMENTS if name in arguments]
    return to_json(
        struct(route.alias("route"), *ordered_arguments), {"ignoreNullFields": "true"}
    )


def _union_responses(**responses_by_route: DataFrame) -> DataFrame:
    """Union per-route responses into a common schema of ``question``, ``part`` and ``document``."""
    normalized = (
        responses.select(
            _request_key(lit(route), ROUTES[route]).alias("question"),
            (col("part") if "part" in responses.columns else lit(1))
            .cast("bigint")
            .alias("part"),
            "document",
        )
        for route, responses in responses_by_route.items()
    )
    return reduce(DataFrame.unionByName, normalized)


def _filter_by_route(requests: DataFrame, route: str) -> DataFrame:
    return requests.filter(col("route") == route)


def _get_distinct_arguments(requests: DataFrame, route: str) -> DataFrame:
    """Return a route's distinct argument combinations, skipping requests whose first argument is null."""
    arguments = ROUTES[route]
    return (
        _filter_by_route(requests, route)
        .filter(col(arguments[0]).isNotNull())
        .select(*arguments)
        .distinct()
    )


def _get_report_hours(requests: DataFrame) -> DataFrame:
    return requests.select(
        floor_to_hour("requested_at").alias("report_hour")
    ).distinct()


def _explode_stored_counts(hourly_rollup: DataFrame, bots_only: bool) -> DataFrame:
    """Explode the stored bot or all-user count maps. Spans other than exactly one hour are unreliable and skipped."""
    count_column = "bot_count" if bots_only else "page_count"
    valid_hours = hourly_rollup.filter(
        (col("bots_only") == bots_only) & (col("time_end") == col("time_start") + HOUR)
    )
    return valid_hours.select(
        "time_start", explode("statistics").alias("domain", count_column)
    ).filter(col(count_column).isNotNull())


def _build_article_count_responses(requests: DataFrame, pages: DataFrame) -> DataFrame:
    counts = reports.article_counts(
        pages, _get_distinct_arguments(requests, "article_count")
    )
    return counts.select("domain", documents.article_count_document())


def _build_page_responses(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    results = reports.lookup_pages(
        catalog,
        _get_distinct_arguments(requests, "page_by_id").withColumnRenamed(
            "domain", "scope"
        ),
    )
    return results.select(
        "page_id", "scope", documents.page_document()
    ).withColumnRenamed("scope", "domain")


def _build_user_pages_responses(
    users: DataFrame, events: DataFrame, part_size: int
) -> DataFrame:
    return documents.build_user_pages_documents(
        users, reports.get_pages_for_users(events, users), part_size
    )


def _build_active_users_responses(
    requests: DataFrame, events: DataFrame, part_size: int
) -> DataFrame:
    ranges = reports.parse_ranges(requests)
    users = with_row_number(
        reports.active_users_by_range(events, ranges), RANGE_KEYS, ["user_id"]
    )
    return documents.build_active_users_documents(ranges, users, part_size)


def _build_top_users_responses(
    report_hours: DataFrame, events: DataFrame, part_size: int
) -> DataFrame:
    """Build top-users responses. Part 1 lists all ranked users; later parts hold any remaining titles."""
    keys = ["report_hour", "user_id"]
    top_users = truncate_lineage(
        reports.top_users_by_hour(events).join(report_hours, "report_hour", "left_semi")
    )
    empty_hours = report_hours.join(top_users, "report_hour", "left_anti")
    top_users = broadcast_if_small(top_users)
    event_hour = floor_to_hour("event_time")
    report_hour = explode(
        reports.report_hours_for_event(event_hour, col("event_time") == event_hour)
    ).alias("report_hour")
    titles = events.select(report_hour, "user_id", "seq", "page_title").join(
        top_users.select(*keys), keys, "left_semi"
    )
    start, end = reports.report_window(
        col("report_hour"), lag_hours=reports.TOP_USERS_LAG_HOURS
    )
    title_chunks = reports.collect_title_chunks(titles, keys, part_size).join(
        top_users, keys
    )
    report = title_chunks.withColumns({"time_start": start, "time_end": end})
    responses = documents.build_top_users_documents(report, "report_hour", "part")
    return responses.unionByName(
        empty_hours.withColumns({"part": lit(1), "document": lit("[]")})
    )
