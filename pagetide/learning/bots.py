"""Bot account classification based on user names, page titles and timing."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, pmod, xxhash64

from pagetide.learning.features import (
    aggregate_account_totals,
    behaviour_features,
    name_features,
)
from pagetide.learning.metrics import report_metrics
from pagetide.session import truncate_lineage, run_concurrently
from pagetide.sources.inputs import read_events

# One in this many accounts is held out from training and used to evaluate the model.
HOLDOUT_MODULUS = 5
SCORING_FOLDS = 3

# Floating-point sums across partitions vary slightly between runs; rounding keeps scores reproducible.
_SCORE_DECIMALS = 6


def classify_bot_accounts(
    spark: SparkSession, data_dir: str, storage: str | None = None
) -> DataFrame:
    """Train a bot classifier and score the holdout accounts.

    The holdout ROC AUC is stored under ``<storage>/metrics``.
    """
    accounts = truncate_lineage(aggregate_account_totals(read_events(spark, data_dir)))
    is_holdout = pmod("user_id", lit(HOLDOUT_MODULUS)) == 0
    scored = score_accounts(accounts.filter(~is_holdout), accounts.filter(is_holdout))
    report_metrics(spark, storage, "classify_bot_accounts", quality(scored))
    return scored.select("user_id", "page_count", "is_bot", "bot_score")


def suspected_bots(
    spark: SparkSession, data_dir: str, min_score: float = 0.5
) -> DataFrame:
    """List accounts that were never flagged as bots but resemble the flagged ones.

    Scores are out-of-fold predictions, so an account's own non-bot label cannot leak into its score.
    """
    accounts = truncate_lineage(aggregate_account_totals(read_events(spark, data_dir)))
    fold = pmod(xxhash64("user_id"), lit(SCORING_FOLDS))
    fold_tasks = (
        partial(
            score_accounts,
            accounts.filter(fold != fold_index),
            accounts.filter((fold == fold_index) & ~col("is_bot")),
        )
        for fold_index in range(SCORING_FOLDS)
    )
    scored = reduce(DataFrame.union, run_concurrently(spark, *fold_tasks))
    return scored.filter(col("bot_score") > min_score).select(
        "user_id", "user_name", "page_count", "bot_score"
    )


def score_accounts(training: DataFrame, accounts: DataFrame) -> DataFrame:
    """Fit a logistic regression on ``training`` and add a ``bot_score`` from 0 to 1 to ``accounts``.

    Both inputs come from ``aggregate_account_totals``. If ``training`` lacks either class, every account scores 0.5.
    """
    examples = training.select(
        _build_feature_vector(), col("is_bot").cast("double").alias("label")
    )
    if examples.select("label").distinct().count() < 2:
        return accounts.withColumn("bot_score", lit(0.5))
    model = LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4).fit(examples)
    score = F.round(vector_to_array("probability")[1], _SCORE_DECIMALS)
    return model.transform(accounts.select("*", _build_feature_vector())).select(
        *accounts.columns, score.alias("bot_score")
    )


def quality(scored: DataFrame) -> dict:
    """Return the bot and non-bot counts, and the ROC AUC if both classes are present."""
    bot_count, non_bot_count = scored.agg(
        count_if("is_bot"), count_if(~col("is_bot"))
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="bot_score", numBins=0)
    auc = (
        evaluator.evaluate(scored.withColumn("label", col("is_bot").cast("double")))
        if bot_count and non_bot_count
        else None
    )
    return {"bots": bot_count, "others": non_bot_count, "area_under_roc": auc}


def _build_feature_vector() -> Column:
    return array_to_vector(
        array(*(behaviour_features() | name_features()).values())
    ).alias("features")
