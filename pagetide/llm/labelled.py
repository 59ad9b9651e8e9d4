"""Draws a size-limited, stratified sample of labelled texts for training a classifier."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    crc32,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from pagetide.llm.batches import iter_bounded_slices
from pagetide.session import materialize_iteration

NUM_FOLDS = 5


@dataclass(frozen=True)
class LabelledSample:
    """Untruncated texts with binary labels. ``prior`` is the smoothed positive rate in the full label set."""

    texts: pa.Array
    labels: np.ndarray
    prior: float

    @property
    def has_both_labels(self) -> bool:
        """Whether the sample contains both positive and negative examples."""
        return 0 < self.labels.sum() < len(self.labels)

    @property
    def weights(self) -> np.ndarray:
        """Sample weights with a mean of 1 that restore the original class distribution."""
        positive_rate = self.labels.mean()
        return np.where(
            self.labels == 1,
            self.prior / positive_rate,
            (1 - self.prior) / (1 - positive_rate),
        )

    def batches(self) -> Iterator[pa.Array]:
        """Iterate over the texts in batches of bounded size."""
        return iter_bounded_slices(self.texts, pc.binary_length(self.texts))


def is_held_out(doc_id: Column) -> Column:
    """Return true for ids in the deterministic 20% test split, and false for other or null ids."""
    return coalesce(
        crc32(doc_id.cast("string").cast("binary")) % NUM_FOLDS == 0, lit(False)
    )


def draw_sample(
    docs: DataFrame, labels: DataFrame, max_per_label: int, max_bytes: int
) -> LabelledSample:
    """Sample up to ``max_per_label`` documents per label and ``max_bytes`` of text in total, by hash of the id.

    ``labels`` has ``doc_id`` and ``label``. Nulls, values other than 0 and 1, and documents with
    conflicting labels are ignored. The sample is deduplicated on text and label.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.min("label").cast("int").alias("label"), F.max("label").alias("highest")
    )
    doc_labels = doc_labels.filter(col("label") == col("highest")).withColumn(
        "draw", xxhash64("doc_id")
    )
    num_labels, num_positives = doc_labels.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    negatives, positives = (
        doc_labels.filter(col("label") == label).orderBy("draw").limit(max_per_label)
        for label in (0, 1)
    )
    texts = docs.select(
        "doc_id", make_valid_utf8(coalesce("text", lit(""))).alias("text")
    )
    sampled_df = (
        texts.join(broadcast(negatives.union(positives)), "doc_id")
        .groupBy("text", "label")
        .agg(F.min("draw").alias("draw"))
    )
    sampled_df = materialize_iteration(
        sampled_df.withColumns(
            {"bytes": octet_length("text"), "key": xxhash64("text", "label")}
        )
    )
    # Fetch the sizes first so that no more than max_bytes of text is collected to the driver.
    selected_keys, remaining_bytes = [], max_bytes
    for row in (
        sampled_df.select("draw", "key", "bytes")
        .orderBy("draw", "key")
        .limit(2 * max_per_label)
        .collect()
    ):
        if row.bytes <= remaining_bytes:
            selected_keys.append(row.key)
            remaining_bytes -= row.bytes
    keys_df = broadcast(
        docs.sparkSession.createDataFrame(
            pa.table({"key": pa.array(selected_keys, pa.int64())})
        )
    )
    table = (
        sampled_df.join(keys_df, "key")
        .toArrow()
        .sort_by([("draw", "ascending"), ("key", "ascending")])
    )
    texts = table["text"].cast(pa.large_string()).combine_chunks()
    return LabelledSample(
        texts, table["label"].to_numpy(), (num_positives + 0.5) / (num_labels + 1)
    )
