"""Recommend domains to creators using item-based collaborative filtering.

For each domain a user already works on, a candidate is scored by the fraction of that domain's
creators who also use the candidate, smoothed toward its global popularity when data is sparse.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    create_map,
    desc,
    explode,
    lit,
    sequence,
    size,
    when,
)

from pagetide.functions.times import timestamp_literal
from pagetide.learning.metrics import report_metrics
from pagetide.operators.cooccurrence import (
    to_symmetric_edges,
    count_cooccurrences,
    collect_groups_by_member,
)
from pagetide.operators.joins import broadcast_if_small
from pagetide.operators.ordered import with_row_number
from pagetide.operators.ranking import top_k_per_group
from pagetide.session import truncate_lineage
from pagetide.sources.inputs import read_events
from pagetide.transforms.events import is_human
from pagetide.transforms.reports import Moment

# Default training cutoff. Later events are used only for evaluation.
DEFAULT_HISTORY_END = datetime(2024, 1, 26, tzinfo=timezone.utc)
NUM_RECOMMENDATIONS = 3

# Weight of the popularity prior, as a pseudo-count of creators per domain.
PRIOR_CREATORS = 20

# Scores are fixed-point integers so that sums and ties are deterministic across runs.
_FIXED_POINT_SCALE = 10**12


def recommend_domains(
    spark: SparkSession,
    data_dir: str,
    storage: str | None = None,
    history_end: Moment = DEFAULT_HISTORY_END,
) -> DataFrame:
    """Recommend three previously unused domains to each human creator.

    The number of users who later used a recommended domain is written to ``<storage>/metrics``,
    along with the same count for a popularity baseline.
    """
    events = read_events(spark, data_dir).filter(is_human())
    in_history = col("event_time") < timestamp_literal(history_end)
    recommendations = suggest(events.filter(in_history))
    holdout = events.filter(~in_history).select("user_id", "domain").distinct()
    hits = recommendations.join(holdout, ["user_id", "domain"]).agg(
        count_distinct(when(col("model") == "learned", col("user_id"))).alias("hits"),
        count_distinct(when(col("model") == "popular", col("user_id"))).alias(
            "baseline_hits"
        ),
    )
    report_metrics(spark, storage, "recommend_domains", hits.first().asDict())
    return recommendations.filter(col("model") == "learned").select(
        "user_id", "position", "domain"
    )


def suggest(history: DataFrame, k: int = NUM_RECOMMENDATIONS) -> DataFrame:
    """Return each user's top ``k`` unused domains per ``model``: ``learned`` and the ``popular`` baseline.

    Users with the same domains get the same recommendations, so each distinct domain set is scored once.
    """
    users = truncate_lineage(collect_groups_by_member(history, "user_id", "domain"))
    domain_sets = truncate_lineage(
        users.groupBy("groups").agg(
            F.min("user_id").alias("set_id"), count("*").alias("members")
        )
    )
    candidates = _generate_candidates(
        domain_sets,
        truncate_lineage(count_cooccurrences(domain_sets)),
        users.count(),
        k,
    )
    scores_by_model = create_map(lit("learned"), "score", lit("popular"), "creators")
    scored = candidates.select(
        "set_id", "domain", explode(scores_by_model).alias("model", "score")
    )
    top_k = truncate_lineage(
        top_k_per_group(scored, ["set_id", "model"], [desc("score"), "domain"], k)
    )
    return (
        users.join(domain_sets, "groups")
        .join(top_k, "set_id")
        .select("user_id", "model", "position", "domain")
    )


def _generate_candidates(
    domain_sets: DataFrame, cooccurrences: DataFrame, user_count: int, k: int
) -> DataFrame:
    """Return the unused domains that could rank in each set's top ``k``, with ``score`` and ``creators``.

    A domain that shares no creator with the set is scored on popularity alone. Only the most popular
    of those can reach the top ``k``, so pruning the rest does not affect the result.
    """
    domain_sizes = cooccurrences.filter(col("a") == col("b")).select(
        col("a").alias("domain"), col("shared").alias("creators")
    )
    creator_weight = F.round(
        _FIXED_POINT_SCALE / (col("creators") + PRIOR_CREATORS)
    ).cast("bigint")
    source_weights = domain_sizes.select(
        col("domain").alias("src"), creator_weight.alias("unit")
    )
    used_domains = domain_sets.select("set_id", explode("groups").alias("src")).join(
        broadcast_if_small(source_weights), "src"
    )
    # Broadcasting the domain pairs keeps a set's rows in one task, so they are pre-aggregated before the shuffle.
    related = used_domains.join(
        broadcast_if_small(to_symmetric_edges(cooccurrences)), "src"
    ).select(
        "set_id",
        col("dst").alias("domain"),
        (col("weight") * col("unit")).alias("evidence"),
    )
    ranked = with_row_number(
        domain_sizes.withColumn("rarity", -col("creators")), [], ["rarity", "domain"]
    )
    positions = explode(sequence(lit(1), size("groups") + k)).alias("position")
    popular = (
        domain_sets.select("set_id", positions)
        .join(ranked, "position")
        .select("set_id", "domain", lit(0))
    )
    used_markers = used_domains.select("set_id", "src", lit(None))
    evidence = (
        related.union(popular)
        .union(used_markers)
        .groupBy("set_id", "domain")
        .agg(
            F.sum("evidence").alias("evidence"),
            bool_or(col("evidence").isNull()).alias("is_used"),
        )
        .filter(~col("is_used"))
    )
    set_weights = used_domains.groupBy("set_id").agg(F.sum("unit").alias("units"))
    prior = col("units") * PRIOR_CREATORS * (col("creators") / max(user_count, 1))
    score = col("evidence") + prior.cast("bigint")
    return (
        evidence.join(domain_sizes, "domain")
        .join(set_weights, "set_id")
        .withColumn("score", score)
    )
