"""Cluster near-duplicates by SimHash fingerprint (Charikar, 2002), exactly and without a bucket size cap.

Texts are read once and never shuffled. Fingerprints are deduplicated and then bucketed by pigeonring
keys; the pigeonring chain filter also prunes the pairs in a bucket before the full Hamming distance
check. Oversized buckets are split into tiles that run in separate tasks. Each task emits only a
spanning forest of its edges, so a large cluster of near-duplicates is never expanded into all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode_outer,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from pagetide.llm.batches import map_texts, named, prepare_workers, exclude_column_names
from pagetide.llm.pigeonring import Ring
from pagetide.llm.words import (
    NON_WHITESPACE_BYTES,
    counts_to_offsets,
    match_byte_class,
    concat_ranges,
    find_byte_runs,
    to_byte_buffer,
)
from pagetide.operators.components import connected_components
from pagetide.operators.joins import broadcast_if_small, look_up
from pagetide.session import materialize_iteration

SEED = 42

# Keys are lengthened until about this many unrelated fingerprints share a bucket. Does not affect results.
BUCKET_SIZE = 256

# Approximate maximum number of fingerprints compared pairwise in one tile.
TILE_SIZE = 2048

# Lookup table: row b holds the eight bits of byte b, least significant first.
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


def find_components(
    docs: DataFrame,
    words: int = 5,
    max_distance: int = 3,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each document's ``fingerprint`` and ``component_id``, the minimum ``doc_id`` in its connected component.

    Fingerprints match if their Hamming distance is at most ``max_distance``. Null and blank texts have fingerprint 0,
    which is matched like any other. Rows that share a ``doc_id`` are separate documents. Rows with a null
    ``doc_id`` still connect other rows, and a component of only such rows has a null ``component_id``.
    """
    keep_cols = exclude_column_names(keep, ["fingerprint", "component_id"])
    rows = docs.select(struct(*map(named, keep_cols)).alias("doc"), "doc_id", "text")
    rows = materialize_iteration(fingerprint(rows, words, keep=["doc", "doc_id"]))
    distinct_fingerprints = materialize_iteration(
        rows.groupBy("fingerprint").agg(
            F.min("doc_id").alias("least"), count("*").alias("copies")
        )
    )
    labels = connected_components(
        find_spanning_edges(
            distinct_fingerprints.select("fingerprint"), Ring(max_distance)
        )
    )
    labelled = distinct_fingerprints.join(
        labels.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    duplicates = labelled.filter(col("label").isNotNull() | (col("copies") > 1))
    duplicates = materialize_iteration(
        duplicates.select(
            "fingerprint", "least", coalesce("label", "fingerprint").alias("label")
        )
    )
    component_ids = materialize_iteration(
        duplicates.groupBy("label").agg(F.min("least").alias("component_id"))
    )
    components = look_up(duplicates, component_ids, "label", col("fingerprint")).select(
        "fingerprint", "component_id"
    )
    joined = look_up(
        rows, materialize_iteration(components), "fingerprint", col("doc_id")
    )
    return joined.select(
        "doc.*", "fingerprint", coalesce("component_id", "doc_id").alias("component_id")
    )


def fingerprint(
    docs: DataFrame, words: int = 5, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Compute each document's 64-bit ``fingerprint``: the bits that are set in over half of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. A shingle is ``words`` consecutive words joined
    by spaces, and every occurrence counts. A shorter text is a single shingle; a text with no words gets 0.
    """
    if words < 1:
        raise ValueError("A shingle needs a word.")
    return map_texts(
        docs,
        lambda texts: [_majority_bits(*_hash_shingles(texts, words))],
        "fingerprint long",
        keep,
    )


def find_spanning_edges(fingerprints: DataFrame, ring: Ring) -> DataFrame:
    """Return edges (``src``, ``dst``) between distinct fingerprints that yield the same components as all matching pairs."""
    prepare_workers(fingerprints.sparkSession)
    fingerprint_col = col("fingerprint")
    bucket_keys = []
    for start, mask in ring.keys(ring.key_length(fingerprints.count(), BUCKET_SIZE)):
        bucket = xxhash64(
            lit(len(bucket_keys)), fingerprint_col.bitwiseAND(_to_signed_int64(mask))
        )
        bucket_keys.append(struct(lit(start).alias("start"), bucket.alias("bucket")))
    tiled = _assign_tiles(
        fingerprints.select(fingerprint_col, inline(array(*bucket_keys)))
    )
    # An explicit partition count stops AQE from coalescing these partitions, which are small but CPU-heavy.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    sorted_tiles = tiled.repartition(num_partitions, "tile").sortWithinPartitions(
        "start", "tile"
    )
    return sorted_tiles.mapInArrow(partial(_link_tiles, ring), "src long, dst long")


def _hash_shingles(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of all shingle hashes and the number of shingles per text."""
    data, offsets = to_byte_buffer(texts)
    is_word_byte = match_byte_class(data, NON_WHITESPACE_BYTES)
    starts, ends = find_byte_runs(is_word_byte, offsets)
    # Normalize to exactly one space after each word, so every shingle is a contiguous slice.
    normalized = (
        np.insert(data[is_word_byte], np.cumsum(ends - starts), ord(" "))
        .tobytes()
        .lower()
    )
    word_starts = counts_to_offsets(ends - starts + 1)
    text_word_offsets = np.searchsorted(starts, offsets)
    widths = np.minimum(np.diff(text_word_offsets), shingle_size)
    counts = np.diff(text_word_offsets) - np.maximum(widths, 1) + 1
    shingle_starts = concat_ranges(text_word_offsets[:-1], counts)
    slices = map(
        slice,
        word_starts[shingle_starts].data,
        (word_starts[shingle_starts + np.repeat(widths, counts)] - 1).data,
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(normalized.__getitem__, slices), repeat(SEED)
    )
    return np.fromiter(hashes, "<u8", len(shingle_starts)), counts


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the bitwise majority of each text's hashes, using byte histograms to tally eight bits at once."""
    bin_offsets = 256 * np.repeat(np.arange(len(counts)), counts)
    votes = [
        np.bincount(bin_offsets + byte, minlength=256 * len(counts)).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(2 * np.hstack(votes) > counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def _assign_tiles(bucketed: DataFrame) -> DataFrame:
    """Replace ``bucket`` with ``tile``. Oversized buckets are hashed into blocks, and each pair of blocks forms a tile."""
    hot_buckets = bucketed.groupBy("bucket").count().filter(col("count") > TILE_SIZE)
    hot_buckets = materialize_iteration(
        hot_buckets.select("bucket", ceil(2 * col("count") / TILE_SIZE).alias("blocks"))
    )
    salted = bucketed.join(broadcast_if_small(hot_buckets), "bucket", "left")
    salted = salted.withColumn("block", pmod(xxhash64("fingerprint"), "blocks"))
    other_blocks = array_remove(sequence(lit(0), col("blocks") - 1), col("block"))
    tile = xxhash64(
        "bucket", least("block", "other"), greatest("block", "other")
    ).alias("tile")
    return salted.withColumn("other", explode_outer(other_blocks)).select(
        col("start").cast("long"), tile, "fingerprint"
    )


def _link_tiles(
    ring: Ring, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in _iter_complete_tiles(batches):
        for start in np.unique(rows[0]).tolist():
            _, tiles, fingerprints = rows[:, rows[0] == start]
            roots = fingerprints[
                ring.link(
                    fingerprints.astype(np.uint64),
                    np.searchsorted(tiles, tiles, "right"),
                    start,
                )
            ]
            is_non_root = roots != fingerprints
            yield pa.record_batch(
                [fingerprints[is_non_root], roots[is_non_root]], names=["src", "dst"]
            )


def _iter_complete_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Rechunk sorted batches into (start, tile, fingerprint) arrays so that no tile spans two chunks."""
    pending_tile = np.zeros((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [pending_tile, [column.to_numpy() for column in batch.columns]]
        )
        in_last_tile = (rows[:2] == rows[:2, -1:]).all(axis=0)
        pending_tile = rows[:, in_last_tile]
        yield rows[:, ~in_last_tile]
    yield pending_tile


def _to_signed_int64(mask: int) -> int:
    return int(np.uint64(mask).astype(np.int64))
