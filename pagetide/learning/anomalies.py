"""Anomaly detection: ranks accounts by how far their behaviour deviates from their peer group."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_position,
    col,
    concat_ws,
    expr,
    greatest,
    lit,
    sqrt,
    when,
)

from pagetide.functions.columns import evaluate_once
from pagetide.learning.features import aggregate_account_totals, behaviour_features
from pagetide.operators.ordered import with_row_number
from pagetide.session import truncate_lineage
from pagetide.sources.inputs import read_events

# Accounts beyond this distance from the initial fit are excluded from the refit, so that a cluster
# of outliers cannot mask itself by skewing the estimates.
_OUTLIER_DISTANCE = 6.0

# Added to every variance, so that a feature that is constant within a peer group gives finite distances.
_MIN_VARIANCE = 1e-3

_ACCOUNT_COLUMNS = ("user_id", "user_name", "is_bot", "page_count")


@dataclass(frozen=True)
class _GaussianFit:
    """The mean and covariance of a peer group's features."""

    mean: np.ndarray
    covariance: np.ndarray


def flag_unusual_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model of typical page-creation behaviour and rank all accounts by anomaly score."""
    return rank_by_anomaly_score(read_events(spark, data_dir))


def rank_by_anomaly_score(events: DataFrame) -> DataFrame:
    """Return each account's anomaly ``score``, its ``position`` (most anomalous first) and a ``reason``.

    The score is the Mahalanobis distance from the account's peer group. Flagged bots are compared with
    bots and all others with humans, so activity that is normal for a bot can be anomalous for a human.
    The reason names the feature with the largest absolute z-score, such as ``high busiest_hour``.
    """
    features = behaviour_features()
    num_features = len(features)
    accounts = truncate_lineage(
        aggregate_account_totals(events).select(
            *_ACCOUNT_COLUMNS, array(*features.values()).alias("x")
        )
    )
    initial_fits = _fit_peer_groups(accounts, num_features)
    inliers = _with_mahalanobis_distance(accounts, initial_fits).filter(
        col("score") <= _OUTLIER_DISTANCE
    )
    scored = _with_mahalanobis_distance(
        accounts, initial_fits | _fit_peer_groups(inliers, num_features)
    )

    z_scores = col("deviations")
    is_high = array_max(z_scores) >= -array_min(z_scores)
    top_feature_pos = array_position(
        z_scores, when(is_high, array_max(z_scores)).otherwise(array_min(z_scores))
    )
    reason = concat_ws(
        " ",
        when(is_high, "high").otherwise("low"),
        lit(list(features))[top_feature_pos.cast("int") - 1],
    )
    explained = scored.select(
        *_ACCOUNT_COLUMNS,
        "score",
        reason.alias("reason"),
        (-col("score")).alias("rank"),
    )
    return with_row_number(explained, [], ["rank", "user_id"]).select(
        "position", *_ACCOUNT_COLUMNS, "score", "reason"
    )


def _fit_peer_groups(
    accounts: DataFrame, num_features: int
) -> dict[bool, _GaussianFit]:
    """Fit one Gaussian to bots and one to non-bots. Only the two groups' moments are collected to the driver."""
    pairs = list(combinations_with_replacement(range(num_features), 2))
    terms = [f"x[{i}]" for i in range(num_features)] + [
        f"x[{i}] * x[{j}]" for i, j in pairs
    ]
    fits = {}
    for is_bot, *moments in (
        accounts.groupBy("is_bot")
        .agg(*(expr(f"avg({term})") for term in terms))
        .collect()
    ):
        mean = np.array(moments[:num_features])
        second_moments = np.zeros((num_features, num_features))
        for (i, j), moment in zip(pairs, moments[num_features:]):
            second_moments[i, j] = second_moments[j, i] = moment
        fits[is_bot] = _GaussianFit(
            mean,
            second_moments
            - np.outer(mean, mean)
            + _MIN_VARIANCE * np.eye(num_features),
        )
    return fits


def _with_mahalanobis_distance(
    accounts: DataFrame, fits: dict[bool, _GaussianFit]
) -> DataFrame:
    """Add each account's z-scores within its peer group as ``deviations``, and its Mahalanobis distance as ``score``."""
    scored_groups = []
    for is_bot, fit in fits.items():
        stddev = np.sqrt(np.diag(fit.covariance))
        precision = np.linalg.inv(fit.covariance / np.outer(stddev, stddev))
        z_score_exprs = (
            f"(x[{i}] - {fit.mean[i]:.17e}) / {stddev[i]:.17e}"
            for i in range(len(stddev))
        )
        squared_distance = " + ".join(
            f"deviations[{i}] * deviations[{j}] * {w:.17e}"
            for (i, j), w in np.ndenumerate(precision)
        )
        peers = accounts.filter(col("is_bot") == is_bot).select(
            "*", evaluate_once(array(*map(expr, z_score_exprs)).alias("deviations"))
        )
        scored_groups.append(
            peers.withColumn(
                "score", F.round(sqrt(greatest(expr(squared_distance), lit(0.0))), 4)
            )
        )
    empty_df = accounts.limit(0).withColumns(
        {"deviations": col("x"), "score": lit(0.0)}
    )
    return reduce(DataFrame.unionByName, scored_groups, empty_df)
