"""Turns raw documents into packed training sequences: filter, classify, deduplicate, redact and pack.

Each stage takes the session, the previous stage's output and the data directory. All but the last
preserve the input schema. Models are fitted on the labelled documents in the data directory,
because the earlier stages have removed most of the negative examples from ``docs``.
Every stage accepts extra columns of any name, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from pagetide.llm import (
    packing,
    quality_classifier,
    quality_rules,
    queries,
    secret_scan,
    similarity_join,
)
from pagetide.llm.batches import nest_columns, unnest_columns
from pagetide.session import materialize_iteration

# Executors still hold memory from the earlier stages when packing starts, so it uses a smaller word cache.
_WORD_CACHE_SIZE = 60_000


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers for their language and source.

    Null and empty texts are dropped. A null language or source forms its own group, and duplicate
    rows get the same result.
    """
    return quality_rules.filter_passing_documents(docs)


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose labelled neighbours are mostly of low quality.

    The score depends only on the text. Null text is scored as empty, and duplicate rows get the same result.
    """
    labels = queries.read_training_labels(spark, sf_dir, "quality")
    model = quality_classifier.fit_quality(
        queries.read_documents(spark, sf_dir), labels
    )
    scored = quality_classifier.score_quality(
        nest_columns(docs), model, keep=["text", "others"]
    )
    return unnest_columns(
        scored.filter(col("score") >= queries.MIN_QUALITY), docs.columns
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping one document per group whose five-word shingles are at least 80% similar.

    The lowest ``doc_id`` is kept, with nulls last. Texts without words match no other document, but
    exact duplicate rows are still deduplicated.
    """
    return similarity_join.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask each credential and recompute ``n_chars`` for the masked documents.

    No rows are dropped. Null and empty texts are unchanged, and tokens of any length are scored without truncation.
    """
    redacted = secret_scan.redact(
        docs, secret_scan.learn_formats(secret_scan.label_examples(docs))
    )
    is_masked = col("text").contains(secret_scan.MASK)
    return redacted.withColumn(
        "n_chars", when(is_masked, length("text")).otherwise(col("n_chars"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack each chunk, with its ``ids``, into a sequence of at most 4,096 tokens.

    A null or empty text yields one chunk holding only the end token. Duplicate rows are packed separately.
    """
    return packing.pack(
        queries.build_training_chunks(docs, memo_words=_WORD_CACHE_SIZE)
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_copies", drop_near_copies),
    ("secrets", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory."""
    docs = queries.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_iteration(stage(spark, docs, sf_dir))
    return docs
