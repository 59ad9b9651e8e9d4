"""Numeric features of account behaviour. No feature depends on the bot flag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bool_or,
    call_function,
    col,
    count,
    count_if,
    hour,
    length,
    lit,
    log,
    log1p,
    minute,
    struct,
)

from pagetide.functions.times import floor_to_hour
from pagetide.functions.titles import ARTICLE, namespace
from pagetide.transforms.events import is_registered

# The UTC hours in which humans create the fewest pages.
NIGHT_HOURS = (22, 23, 0, 1, 2, 3, 4)

# Smoothing pseudo-count added to a share's denominator, so that a single page cannot make it extreme.
_SHARE_PRIOR_PAGES = 3


def aggregate_account_totals(events: DataFrame) -> DataFrame:
    """Compute integer totals per registered account, pre-aggregating by account and hour.

    Also returns the account's latest ``user_name``, and ``is_bot`` if any of its events was flagged.
    """
    title = col("page_title")
    additive_aggs = {
        "page_count": count("*"),
        "numbered_titles": count_if(title.rlike(r"[0-9]\z")),
        "article_titles": count_if(namespace(title) == ARTICLE),
        "title_characters": F.sum(length(title)),
        "night_pages": count_if(hour("event_time").isin(*NIGHT_HOURS)),
        "bot_named_pages": count_if(col("user_name").rlike(r"(?i)bot\P{L}*\z")),
    }
    hourly_totals = (
        events.filter(is_registered())
        .groupBy("user_id", floor_to_hour("event_time").alias("hour"))
        .agg(
            *(agg_expr.alias(name) for name, agg_expr in additive_aggs.items()),
            bit_count(bit_or(_minute_bit())).alias("active_minutes"),
            bool_or("user_is_bot").alias("is_bot"),
        )
    )
    accounts = hourly_totals.groupBy("user_id").agg(
        *(F.sum(name).alias(name) for name in (*additive_aggs, "active_minutes")),
        count("*").alias("active_hours"),
        F.max("page_count").alias("busiest_hour"),
        bool_or("is_bot").alias("is_bot"),
    )
    latest_name = F.max(struct("seq", "user_name")).alias("last")
    account_domains = (
        events.filter(is_registered()).groupBy("user_id", "domain").agg(latest_name)
    )
    domain_counts = account_domains.groupBy("user_id").agg(
        count("*").alias("domain_count"), F.max("last")["user_name"].alias("user_name")
    )
    return accounts.join(domain_counts, "user_id")


def behaviour_features() -> dict[str, Column]:
    """Return named feature expressions over the output of ``aggregate_account_totals``.

    Counts are heavy-tailed, so they are log-transformed.
    """
    page_count = col("page_count")

    def smoothed_share(count_col: str) -> Column:
        return col(count_col) / (page_count + _SHARE_PRIOR_PAGES)

    return {
        "page_count": log(page_count),
        "pages_per_active_hour": log(page_count / col("active_hours")),
        "pages_per_active_minute": log(page_count / col("active_minutes")),
        "busiest_hour": log("busiest_hour"),
        "domain_count": log("domain_count"),
        "title_length": log1p(col("title_characters") / page_count),
        "numbered_title_share": smoothed_share("numbered_titles"),
        "article_share": smoothed_share("article_titles"),
        "night_share": smoothed_share("night_pages"),
    }


def name_features() -> dict[str, Column]:
    """Return named feature expressions derived from the account's user name."""
    return {"bot_name_share": col("bot_named_pages") / col("page_count")}


def _minute_bit() -> Column:
    """Return a bitmask for the event's minute of the hour, so that ``bit_or`` can be used to count distinct minutes."""
    return call_function("shiftleft", lit(1).cast("bigint"), minute("event_time"))
