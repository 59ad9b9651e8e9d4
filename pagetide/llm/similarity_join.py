"""Exact Jaccard similarity join on word shingles using adaptive prefix filtering (Wang, Li and Feng, 2012).

Under a global shingle ordering, two sets with enough overlap must share a shingle within a short
prefix, and each additional prefix shingle guarantees one more match. The steps are:

1. Deduplicate identical sets, and use long hash-ordered prefixes to drop sets that cannot match any other.
2. Order the shingles of the remaining sets by frequency, rarest first. Choose each set's required match
   count by weighing the extra postings that a longer prefix scans against the verifications it saves.
3. Verify each set in a hot posting list against a single leader first. Sets with the same leader are
   known to be connected, so a large cluster of near-duplicates is never expanded into all pairs.
4. Join the minimal prefixes, salting long posting lists across a grid of tasks. A parity bitmap filter
   (Sandes, Teodoro and Melo, 2020) prunes dissimilar pairs before they are shuffled. The remaining
   pairs stay candidates only if their extended prefixes reach the required match count.
5. Verify each set's most promising candidates first, skipping pairs that are already connected.
   The verified edges define the connected components.

Shingles and sets are compared by 64-bit hash. Apart from that, nothing is approximate or capped.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_min,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    min_by,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from pagetide.llm.batches import map_texts, named, exclude_column_names
from pagetide.llm.words import (
    to_list_array,
    to_string_array,
    counts_to_offsets,
    hash_strings,
    hash_ngrams,
    mix_hash64,
    split_words,
    to_byte_buffer,
)
from pagetide.operators.components import connected_components
from pagetide.operators.joins import broadcast_if_small, grid_salted_join, look_up
from pagetide.operators.ranking import top_k_per_group
from pagetide.session import materialize_iteration

MAX_MATCHES = 8

# The prefilter (step 1) requires one additional match per this many shingles.
_SCREEN_STEP = 10

# Cost of verifying one shingle, relative to scanning one posting.
_VERIFY_COST = 0.25

# A posting list with at least this many sets is considered hot.
_HOT_LIST_THRESHOLD = 6

# Approximate number of postings per side in one cell of the grid-salted join.
_CELL_POSTINGS = 256

# Parity signature length in 64-bit words. Shingles are hashed to bits, and a bit is set if its count is odd.
_PARITY_WORDS = 4

# Growth factor, per round, of the number of candidates verified for each set.
_ROUND_GROWTH = 4

_EDGE_COLUMNS = ("src", "dst")


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their ``words``-word shingles is at least ``threshold``."""

    words: int = 5
    threshold: Fraction = Fraction(4, 5)

    def __post_init__(self):
        object.__setattr__(self, "threshold", Fraction(str(self.threshold)))
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be above 0 and at most 1."
            )

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum overlap between a set of this size and any matching set."""
        return _ceil_multiply(size, self.threshold)

    def pair_overlap(self, size_sum: Column) -> Column:
        """Return the minimum overlap for two sets to match, given the sum of their sizes."""
        return _ceil_multiply(size_sum, self.threshold / (1 + self.threshold))

    def reach(self, overlap: Column, size: Column) -> Column:
        """Return the maximum size of a matching set, given an overlap of at most ``overlap``."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            call_function("div", overlap * (numerator + denominator), lit(numerator))
            - size
        )


def find_components(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, the minimum ``doc_id`` in its connected component.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with too few words is a single shingle;
    a null or blank text has none and matches nothing. Rows that share a ``doc_id`` are separate documents. Rows with
    a null ``doc_id`` still connect other rows, and a component of only such rows has a null ``component_id``.
    """
    keep_cols = exclude_column_names(keep, ["n_shingles", "component_id"])
    grouped = _assign_groups(docs, similarity, keep_cols)
    with_min_id = grouped.join(
        _aggregate_duplicate_groups(grouped, F.min("doc_id").alias("least")),
        "group",
        "left",
    )
    component_id = coalesce("least", "doc_id").alias("component_id")
    return with_min_id.select("doc.*", col("size").alias("n_shingles"), component_id)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the minimum ``doc_id`` in each component, preserving all columns.

    Rows with identical ``doc_id`` and ``text`` are deduplicated even if the text has no words.
    """
    grouped = _assign_groups(docs, similarity, ["doc_id"])
    sort_key = struct(col("doc_id").isNull(), "doc_id", "row_key")
    duplicates = grouped.join(
        _aggregate_duplicate_groups(
            grouped, min_by("row_key", sort_key).alias("winner")
        ),
        "group",
    )
    key_counts = duplicates.groupBy(
        "row_key", (col("row_key") == col("winner")).alias("wins")
    ).count()
    duplicate_keys = materialize_iteration(
        key_counts.filter(~col("wins") | (col("count") > 1))
    )
    unique_docs = _filter_by_row_key(docs, duplicate_keys, "left_anti")
    if (repeated_survivors := duplicate_keys.filter("wins")).isEmpty():
        return unique_docs
    return unique_docs.union(
        _filter_by_row_key(docs, repeated_survivors, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def compute_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text."""
    # Rebuild the array first: Arrow's ``ascii_lower`` returns invalid offsets for a sliced array.
    words = split_words(pc.ascii_lower(to_string_array(*to_byte_buffer(texts))))
    word_hashes = hash_strings(words.distinct)[words.codes]
    shingles = mix_hash64(hash_ngrams(word_hashes, shingle_size)).view(np.int64)

    def get_text_shingles(start: int, end: int) -> np.ndarray:
        if end - start < shingle_size:
            return mix_hash64(
                hash_ngrams(word_hashes[start:end], max(end - start, 1))
            ).view(np.int64)
        sorted_shingles = np.sort(shingles[start : end - shingle_size + 1])
        return sorted_shingles[
            np.append(True, sorted_shingles[1:] != sorted_shingles[:-1])
        ]

    return [
        get_text_shingles(start, end)
        for start, end in zip(words.bounds[:-1].tolist(), words.bounds[1:].tolist())
    ]


def _assign_groups(
    docs: DataFrame, similarity: SimilarityConfig, keep_cols: Sequence[str]
) -> DataFrame:
    """Return each row's ``doc`` (a struct of ``keep_cols``), ``doc_id``, ``row_key``, set ``size`` and duplicate ``group``."""
    keyed = docs.select(
        struct(*map(named, keep_cols)).alias("doc"),
        "doc_id",
        _row_key(docs).alias("row_key"),
        "text",
    )
    doc_sets = materialize_iteration(
        _build_shingle_sets(
            keyed, similarity, ["doc", "doc_id", "row_key"], whole=False
        )
    )
    candidate_docs = _filter_by_row_key(
        docs.select("doc_id", "text"),
        materialize_iteration(_prefilter_sets(doc_sets, similarity)),
        "left_semi",
    )
    sets = materialize_iteration(
        _build_shingle_sets(candidate_docs, similarity, [], whole=True).dropDuplicates(
            ["set_id"]
        )
    )
    prefixes = materialize_iteration(_choose_prefixes(sets, similarity))
    leader_edges = materialize_iteration(
        _verify(_leader_pairs(prefixes, similarity), sets, similarity)
    )
    set_leaders = leader_edges.select(
        col("src").alias("set_id"), col("dst").alias("leader")
    )
    enriched_prefixes = prefixes.join(set_leaders, "set_id", "left").withColumn(
        "leader", coalesce("leader", "set_id")
    )
    enriched_prefixes = materialize_iteration(
        enriched_prefixes.join(sets.select("set_id", "parity"), "set_id")
    )
    candidates = materialize_iteration(
        _filter_by_prefix_overlap(
            _generate_candidate_pairs(enriched_prefixes, similarity),
            prefixes,
            similarity,
        )
    )
    labels = _verify_and_build_components(
        leader_edges, candidates, sets, similarity
    ).withColumnRenamed("node", "set_id")
    group = (
        when(col("size") == 0, col("row_key"))
        .otherwise(coalesce("label", "set_id"))
        .alias("group")
    )
    return materialize_iteration(
        doc_sets.join(labels, "set_id", "left").select(
            "doc", "doc_id", "row_key", "size", group
        )
    )


def _aggregate_duplicate_groups(grouped: DataFrame, agg_expr: Column) -> DataFrame:
    """Aggregate each group with more than one row. The result is materialized so that a join on it can split skewed groups."""
    aggregated = grouped.groupBy("group").agg(agg_expr, count("*").alias("rows"))
    return broadcast_if_small(
        materialize_iteration(aggregated.filter(col("rows") > 1).drop("rows"))
    )


def _row_key(docs: DataFrame) -> Column:
    return xxhash64(docs["doc_id"], docs["text"])


def _filter_by_row_key(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """Filter documents by the ``row_key`` of ``rows``. Texts are shuffled only if there are too many keys to broadcast."""
    keys = broadcast_if_small(rows.select("row_key"))
    return docs.join(keys, _row_key(docs) == keys["row_key"], how)


def _build_shingle_sets(
    docs: DataFrame, similarity: SimilarityConfig, keep: Sequence[str], whole: bool
) -> DataFrame:
    """Compute each text's ``set_id``, ``size``, ``parity`` and ``shingles`` (all if ``whole``, else the prefilter prefix)."""
    numerator, denominator = similarity.threshold.as_integer_ratio()

    def process_batch(texts: pa.Array) -> list:
        sets = compute_shingle_sets(texts, similarity.words)
        sizes = np.array([len(shingles) for shingles in sets])
        lengths = (
            sizes
            if whole
            else np.minimum(
                sizes * (denominator - numerator) // denominator
                + 1
                + sizes // _SCREEN_STEP,
                sizes,
            )
        )
        flat_shingles = np.concatenate(
            [shingles[:length] for shingles, length in zip(sets, lengths)]
        )
        set_ids = np.array([shingles.sum() for shingles in sets])
        return [
            set_ids,
            sizes,
            to_list_array(flat_shingles, counts_to_offsets(lengths)),
            _compute_parity_signatures(sets) if whole else [None] * len(sets),
        ]

    return map_texts(
        docs,
        process_batch,
        "set_id long, size long, shingles array<long>, parity array<long>",
        keep,
    )


def _compute_parity_signatures(sets: list[np.ndarray]) -> list[np.ndarray]:
    num_bits = 64 * _PARITY_WORDS
    return [
        np.packbits(np.bincount(shingles % num_bits, minlength=num_bits) % 2).view(
            np.int64
        )
        for shingles in sets
    ]


def _prefilter_sets(doc_sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one ``row_key`` per set whose prefix shares enough shingles with the prefixes of other sets."""
    postings = doc_sets.select("set_id", explode("shingles").alias("shingle"))
    set_id_bounds = postings.groupBy("shingle").agg(
        F.min("set_id").alias("set_id"), F.max("set_id").alias("other")
    )
    unshared_counts = (
        set_id_bounds.filter(col("set_id") == col("other"))
        .groupBy("set_id")
        .agg(count("*").alias("unshared"))
    )
    sets = doc_sets.groupBy("set_id", "size", F.size("shingles").alias("length")).agg(
        F.min("row_key").alias("row_key")
    )
    # Use the bound for the smallest possible matching set, whose prefix has the fewest extra shingles.
    min_shared = 1 + floor(similarity.least_overlap(col("size")) / _SCREEN_STEP)
    shared_count = col("length") - zeroifnull("unshared")
    return (
        sets.join(unshared_counts, "set_id", "left")
        .filter(shared_count >= min_shared)
        .select("row_key")
    )


def _choose_prefixes(sets: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Compute each set's ``shared`` shingle count, ``prefix`` of rarest shared shingles and required ``matches``.

    Shingles unique to one set sort first, so they count towards the prefix length but need no posting.
    ``typical`` is the mean, over the set's shingles, of the number of other sets containing the shingle.
    """
    postings = sets.select("set_id", "size", explode("shingles").alias("shingle"))
    frequencies = (
        postings.groupBy("shingle")
        .agg((count("*") - 1).alias("others"))
        .filter(col("others") > 0)
    )
    by_frequency = sort_array(collect_list(struct("others", "shingle"))).alias(
        "ordered"
    )
    ordered_sets = (
        postings.join(frequencies, "shingle")
        .groupBy("set_id", "size")
        .agg(by_frequency)
    )
    min_overlap = similarity.least_overlap(col("size"))
    slack = F.size("ordered") - min_overlap

    def count_postings(shingles: Column) -> Column:
        return aggregate(
            shingles, lit(0.0), lambda acc, shingle: acc + shingle["others"]
        )

    def estimate_cost(matches: Column) -> Column:
        postings_scanned = count_postings(F.slice("ordered", 1, slack + matches))
        # Each candidate accounts for at least ``matches`` scanned postings, which bounds the candidate count.
        total_cost = (
            postings_scanned + postings_scanned / matches * col("size") * _VERIFY_COST
        )
        return struct(total_cost.alias("cost"), matches.alias("matches"))

    cheapest = array_min(
        transform(sequence(lit(1), least(min_overlap, lit(MAX_MATCHES))), estimate_cost)
    )
    return ordered_sets.filter(slack >= 0).select(
        "set_id",
        "size",
        F.size("ordered").alias("shared"),
        F.slice("ordered.shingle", 1, slack + MAX_MATCHES).alias("prefix"),
        cheapest["matches"].alias("matches"),
        (count_postings(col("ordered")) / col("size")).alias("typical"),
    )


def _build_postings(
    prefixes: DataFrame, similarity: SimilarityConfig, end: str, *extra_cols: str
) -> DataFrame:
    """Explode minimal prefixes into postings. ``reach`` is the largest set that can match if this is the first common shingle.

    ``dst`` is the smaller set of a pair, so it needs more overlap relative to its size and fewer postings.
    """
    size = col("size")
    min_overlap = (
        similarity.pair_overlap(2 * size)
        if end == "dst"
        else similarity.least_overlap(size)
    )
    prefix_length = greatest(col("shared") - min_overlap + 1, lit(0))
    exploded = prefixes.select(
        "*", posexplode(F.slice("prefix", 1, prefix_length)).alias("place", "shingle")
    )
    max_match_size = similarity.reach(col("shared") - col("place"), size)
    payload_cols = {"size": size, "reach": max_match_size} | {
        name: col(name) for name in extra_cols
    }
    return exploded.select(
        "shingle",
        col("set_id").alias(end),
        *(value.alias(f"{end}_{name}") for name, value in payload_cols.items()),
    )


def _passes_length_filter() -> Column:
    return (col("dst_size") <= col("src_reach")) & (col("src_size") <= col("dst_reach"))


def _leader_pairs(prefixes: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair each set with the highest-``typical`` leader of its hot posting lists that passes the length filter."""
    probes, index = (
        _build_postings(prefixes, similarity, end, "typical") for end in _EDGE_COLUMNS
    )
    best = F.max(struct("dst_typical", "dst", "dst_size", "dst_reach")).alias("best")
    leaders = (
        index.groupBy("shingle")
        .agg(best, count("*").alias("sets"))
        .filter(col("sets") >= _HOT_LIST_THRESHOLD)
    )
    leaders = materialize_iteration(leaders.select("shingle", "best.*"))
    candidates = look_up(probes, leaders, "shingle", col("src")).filter(
        _passes_length_filter()
    )
    best_pairs = candidates.groupBy("src").agg(
        F.max(struct("dst_typical", "dst"))["dst"].alias("dst")
    )
    return best_pairs.filter(col("src") != col("dst"))


def _generate_candidate_pairs(
    prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return pairs with different leaders whose minimal prefixes intersect and that pass the length and parity filters.

    Sets with the same leader and size are collapsed into one posting list entry. The entry is expanded
    only for probes that have a different leader and pass the length filter against its maximum ``reach``.
    """
    probes, index = (
        _build_postings(prefixes, similarity, end, "leader", "parity")
        for end in _EDGE_COLUMNS
    )
    entry_keys = ["shingle", "dst_leader", "dst_size"]
    singleton_parity = when(count("*") == 1, F.max("dst_parity")).alias("dst_parity")
    entries = materialize_iteration(
        index.groupBy(*entry_keys).agg(
            F.max("dst_reach").alias("dst_reach"), singleton_parity
        )
    )
    # The Hamming distance between parity signatures is a lower bound on the size of the symmetric difference.
    hamming_distance = sum(
        expr(f"bit_count(src_parity[{i}] ^ dst_parity[{i}])")
        for i in range(_PARITY_WORDS)
    )
    size_sum = col("src_size") + col("dst_size")
    can_match = _passes_length_filter() & (
        zeroifnull(hamming_distance) <= size_sum - 2 * similarity.pair_overlap(size_sum)
    )
    is_eligible = (col("src_leader") != col("dst_leader")) & (
        col("dst_size") <= col("src_size")
    )
    matched_entries = grid_salted_join(
        probes, entries, "shingle", _CELL_POSTINGS
    ).filter(is_eligible & can_match)
    is_dst_smaller = (col("dst_size") < col("src_size")) | (col("dst") < col("src"))
    return (
        matched_entries.drop("dst_reach", "dst_parity")
        .join(index, entry_keys)
        .filter(is_dst_smaller & can_match)
        .select(*_EDGE_COLUMNS)
        .distinct()
    )


def _filter_by_prefix_overlap(
    pairs: DataFrame, prefixes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Extend both prefixes for the larger set's required ``matches``, and keep the pairs that reach that count.

    ``agreement`` is the fraction of the larger set's extended prefix that matches.
    """
    for end in _EDGE_COLUMNS:
        pairs = pairs.join(
            prefixes.select(col("set_id").alias(end), struct("*").alias(f"{end}_set")),
            end,
        )
    min_matches = col("src_set.matches")
    min_overlap = similarity.pair_overlap(col("src_set.size") + col("dst_set.size"))
    lengths = {
        end: greatest(col(f"{end}_set.shared") - min_overlap + min_matches, lit(0))
        for end in _EDGE_COLUMNS
    }
    extended_prefixes = (
        F.slice(f"{end}_set.prefix", 1, length) for end, length in lengths.items()
    )
    match_count = F.size(array_intersect(*extended_prefixes))
    return pairs.filter(match_count >= min_matches).select(
        *_EDGE_COLUMNS, (match_count / lengths["src"]).alias("agreement")
    )


def _verify_and_build_components(
    edges: DataFrame,
    candidates: DataFrame,
    sets: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the connected components of ``edges`` plus the verified candidates. Large candidate sets are verified in rounds."""
    num_sources = candidates.select("src").distinct().count()
    top_k = _ROUND_GROWTH
    while candidates.count() > _ROUND_GROWTH * top_k * num_sources:
        top_candidates = materialize_iteration(
            top_k_per_group(
                candidates,
                ["src"],
                [desc("agreement"), xxhash64(*_EDGE_COLUMNS)],
                top_k,
            )
        )
        edges = materialize_iteration(
            connected_components(
                edges.union(_verify(top_candidates, sets, similarity))
            ).toDF(*_EDGE_COLUMNS)
        )
        remaining = candidates.join(top_candidates, list(_EDGE_COLUMNS), "left_anti")
        for end in _EDGE_COLUMNS:
            remaining = remaining.join(edges.toDF(end, f"{end}_label"), end, "left")
        is_disconnected = coalesce("src_label", "src") != coalesce("dst_label", "dst")
        candidates = materialize_iteration(
            remaining.filter(is_disconnected).select(*candidates.columns)
        )
        top_k = top_k * _ROUND_GROWTH
    return connected_components(edges.union(_verify(candidates, sets, similarity)))


def _verify(
    pairs: DataFrame, sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the pairs (``src``, ``dst``) whose full shingle sets meet the Jaccard threshold."""
    for end in _EDGE_COLUMNS:
        pairs = pairs.join(
            sets.select(col("set_id").alias(end), col("shingles").alias(f"{end}_set")),
            end,
        )
    min_overlap = similarity.pair_overlap(
        F.size("src_set").cast("long") + F.size("dst_set")
    )
    return pairs.filter(
        F.size(array_intersect("src_set", "dst_set")) >= min_overlap
    ).select(*_EDGE_COLUMNS)


def _ceil_multiply(value: Column, factor: Fraction) -> Column:
    return call_function(
        "div",
        value * factor.numerator + (factor.denominator - 1),
        lit(factor.denominator),
    )
