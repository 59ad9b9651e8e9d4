"""Hourly forecasts of page creations per domain.

The model is a level multiplied by a daily seasonal profile, fitted per domain separately for humans
and bots: human activity follows the local time zone, while bot activity barely follows any. Each
domain's profile is shrunk towards the global profile, which keeps small domains from overfitting to
single bursts. All history is used, with exponentially decaying weights that halve every ``HALF_LIFE``.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    create_map,
    date_trunc,
    desc,
    explode,
    greatest,
    hour,
    lit,
    pmod,
    sequence,
    try_divide,
    unix_seconds,
    when,
    zeroifnull,
)

from pagetide.functions.times import DAY, HOUR, floor_to_hour, timestamp_literal
from pagetide.learning.metrics import report_metrics
from pagetide.session import truncate_lineage
from pagetide.sources.inputs import read_events
from pagetide.transforms.reports import Moment
from pagetide.transforms.rollups import count_by_hour

# Start of the forecast horizon, unless the job is given another time.
DEFAULT_FORECAST_START = datetime(2024, 1, 29, tzinfo=timezone.utc)
HORIZON_HOURS = 48
HALF_LIFE = timedelta(days=28)
WEEK = timedelta(days=7)

# Weights by hour offset. Each hour's count is spread over itself and its neighbours to smooth the daily profile.
_SMOOTHING_KERNEL = {-2: 1, -1: 2, 0: 3, 1: 2, 2: 1}

# Prior strength of the global profile, as an equivalent number of a domain's own pages. Bot activity
# is bursty, so each bot page carries much less information about the time of day.
_PRIOR_HUMAN_PAGES = 300
_PRIOR_BOT_PAGES = 30_000

# Pages with a lower decay weight, such as those timestamped 1970, are ignored when finding a domain's first activity.
_NEGLIGIBLE_WEIGHT = 1e-9

# A domain is considered inactive once it has been idle for a day and this many expected pages are missing.
_MISSED_PAGES_THRESHOLD = 10


def forecast_hourly_pages(
    spark: SparkSession,
    data_dir: str,
    storage: str | None = None,
    start: Moment = DEFAULT_FORECAST_START,
) -> DataFrame:
    """Forecast each domain's page counts for the 48 hours from ``start``, alongside the actual counts.

    The squared errors of the forecast and of a seasonal naive baseline (the previous week) are stored
    under ``<storage>/metrics``.
    """
    hourly = truncate_lineage(count_by_hour(read_events(spark, data_dir)))
    actual = hourly.select("domain", "time_start", col("page_count").alias("actual"))
    baseline = hourly.select(
        "domain", (col("time_start") + WEEK).alias("time_start"), "page_count"
    )
    join_keys = ["domain", "time_start"]
    comparison = (
        forecast(hourly, start)
        .join(actual, join_keys, "left")
        .join(baseline, join_keys, "left")
        .fillna(0)
    )
    comparison = truncate_lineage(comparison)
    metrics = comparison.agg(
        F.sum((col("forecast") - col("actual")) ** 2).alias("squared_error"),
        F.sum((col("page_count") - col("actual")) ** 2).alias(
            "week_earlier_squared_error"
        ),
        F.sum("forecast").alias("forecast_pages"),
        F.sum("actual").alias("actual_pages"),
    )
    report_metrics(spark, storage, "forecast_hourly_pages", metrics.first().asDict())
    return comparison.select(*join_keys, "actual", "forecast")


def forecast(hourly: DataFrame, start: Moment, hours: int = HORIZON_HOURS) -> DataFrame:
    """Return an hourly ``forecast`` for every domain seen before the hour of ``start``, using only earlier data."""
    start = floor_to_hour(timestamp_literal(start))
    history = hourly.filter(col("time_start") < start)
    weighted = history.withColumn("decay", _decay_weight(start))
    counts_by_bot_flag = create_map(
        lit(True), col("bot_count"), lit(False), col("page_count") - col("bot_count")
    )
    pages = weighted.select(
        "domain",
        "time_start",
        "decay",
        explode(counts_by_bot_flag).alias("is_bot", "pages"),
    )
    pages = pages.withColumn("pages", col("pages") * col("decay"))
    expected = (
        _distribute_pages_by_hour(pages)
        .join(_get_active_domains(weighted, start), "domain")
        .groupBy("domain", "hour_of_day")
        .agg(F.round(F.sum(col("pages") / col("days")), 6).alias("forecast"))
    )
    horizon = explode(sequence(start, start + HOUR * (hours - 1), lit(HOUR))).alias(
        "time_start"
    )
    grid = (
        history.select("domain")
        .distinct()
        .select("domain", horizon)
        .withColumn("hour_of_day", hour("time_start"))
    )
    return (
        grid.join(expected, ["domain", "hour_of_day"], "left")
        .fillna({"forecast": 0.0})
        .drop("hour_of_day")
    )


def _days_before(start: Column, timestamp: Column) -> Column:
    return (unix_seconds(start) - unix_seconds(timestamp)) / DAY.total_seconds()


def _decay_weight(start: Column) -> Column:
    return F.pow(0.5, _days_before(start, col("time_start")) / (HALF_LIFE / DAY))


def _get_active_domains(weighted: DataFrame, start: Column) -> DataFrame:
    """Return the active domains with the decay-weighted ``days`` from their first page to ``start``, at least one.

    Only dates with at least one event count as observed, so an isolated old event does not add years of inactivity.
    """
    dates = weighted.select(date_trunc("day", "time_start").alias("date")).distinct()
    hours = dates.select(
        explode(sequence("date", col("date") + (DAY - HOUR), lit(HOUR))).alias(
            "time_start"
        )
    )
    # The unpartitioned window sees one row per observed hour, regardless of event volume.
    cumulative_days = F.sum(_decay_weight(start)).over(
        Window.orderBy(desc("time_start"))
    ) / (DAY / HOUR)
    exposure = hours.filter(col("time_start") < start).withColumn(
        "days", greatest(cumulative_days, lit(1.0))
    )
    domain_activity = weighted.groupBy("domain").agg(
        F.min(when(col("decay") > _NEGLIGIBLE_WEIGHT, col("time_start"))).alias(
            "time_start"
        ),
        _days_before(start, F.max("time_end")).alias("silent_days"),
        F.sum(col("page_count") * col("decay")).alias("total"),
    )
    missed_pages = col("total") / col("days") * col("silent_days")
    is_active = (col("silent_days") < 1) | (missed_pages < _MISSED_PAGES_THRESHOLD)
    return (
        domain_activity.join(exposure, "time_start")
        .filter(is_active)
        .select("domain", "days")
    )


def _distribute_pages_by_hour(pages: DataFrame) -> DataFrame:
    """Distribute each domain's human and bot ``pages`` over the 24 values of ``hour_of_day`` by its daily profile."""
    kernel = create_map(
        *(lit(value) for entry in _SMOOTHING_KERNEL.items() for value in entry)
    )
    domain_profile = (
        pages.select("*", explode(kernel).alias("shift", "weight"))
        .groupBy(
            "domain",
            "is_bot",
            pmod(hour("time_start") + col("shift"), lit(24)).alias("hour_of_day"),
        )
        .agg(F.sum(col("pages") * col("weight")).alias("own"))
    )
    global_profile = domain_profile.groupBy("is_bot", "hour_of_day").agg(
        F.sum("own").alias("all")
    )
    global_profile = global_profile.withColumn(
        "share", try_divide("all", F.sum("all").over(Window.partitionBy("is_bot")))
    )
    totals = pages.groupBy("domain", "is_bot").agg(F.sum("pages").alias("total"))
    prior = when(col("is_bot"), _PRIOR_BOT_PAGES).otherwise(_PRIOR_HUMAN_PAGES)
    share = (
        zeroifnull("own") / sum(_SMOOTHING_KERNEL.values()) + prior * col("share")
    ) / (col("total") + prior)
    profiles = totals.join(global_profile, "is_bot").join(
        domain_profile, ["domain", "is_bot", "hour_of_day"], "left"
    )
    return profiles.select(
        "domain", "hour_of_day", (col("total") * share).alias("pages")
    )
