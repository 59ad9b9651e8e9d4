"""Exact BM25 top-k search that collects neither the corpus nor the queries to the driver.

The corpus is scanned once to materialize the segments of an inverted index, which also provide the
global statistics. Segments are distributed into groups and queries into blocks of bounded size, and
a single job processes every (group, block) pair. Each task merges its segments into shards (see
``wand``) and carries each query's score threshold from one shard to the next. All shards score with
the same statistics, so merging their top-k results gives the global top-k.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    lit,
    log1p,
    monotonically_increasing_id,
    nullif,
    sequence,
    size,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
    zeroifnull,
)

from pagetide.llm.batches import map_columns, map_texts, sanitize_text
from pagetide.llm.wand import Hits, ScoredPostingLists, ShardIndex
from pagetide.llm.words import (
    to_list_array,
    counts_to_offsets,
    hash_strings,
    split_terms,
    to_byte_buffer,
)
from pagetide.operators.ordered import running_sum, with_running_aggregates
from pagetide.operators.ranking import top_k_per_group
from pagetide.session import materialize_iteration

# Approximate maximum number of shards per task. Limits recomputation when an executor is lost.
_SHARDS_PER_TASK = 16

# Sentinel for a null id; sorts after all other ids.
_NO_ID = np.iinfo(np.int64).max

# Dtypes of a segment's packed arrays: two per document, two per term, and two per posting (sorted by term).
_SEGMENT_DTYPES = {
    "doc_ids": "<i8",
    "lengths": "<i4",
    "terms": "<i8",
    "list_sizes": "<u2",
    "docs": "<u2",
    "uses": "<i4",
}


@dataclass(frozen=True)
class Bm25:
    """BM25 scoring parameters. A term that is repeated in a query counts only once."""

    k1: float = 1.2
    b: float = 0.75

    def scores(
        self, idf: np.ndarray, frequency: np.ndarray, relative_length: np.ndarray
    ) -> np.ndarray:
        """Return each posting's contribution to its document's score."""
        return (
            idf
            * frequency
            * (self.k1 + 1)
            / (frequency + self.k1 * (1 - self.b + self.b * relative_length))
        )


@dataclass(frozen=True)
class _QueryBlock:
    """A block of queries. ``terms[bounds[i]:bounds[i + 1]]`` indexes the sorted ``vocabulary`` for query ``keys[i]``."""

    keys: np.ndarray
    terms: np.ndarray
    bounds: np.ndarray
    vocabulary: np.ndarray
    idf: np.ndarray
    mean_length: float


class SearchIndex:
    """An inverted index of a corpus, materialized in the shared directory and reusable across searches.

    Terms are lowercased alphanumeric runs, compared by their 64-bit hashes.
    """

    def __init__(self, docs: DataFrame):
        doc_id = coalesce(col("doc_id").cast("long"), lit(_NO_ID))
        corpus = docs.select(coalesce(sanitize_text(), lit("")), doc_id).toDF(
            "text", "doc_id"
        )
        count_cols = ("n_docs", "n_words", "n_postings")
        schema = ", ".join(
            [
                *(f"{name} binary" for name in _SEGMENT_DTYPES),
                *(f"{name} long" for name in count_cols),
            ]
        )
        segments = map_columns(corpus, corpus.columns, _build_segment, schema, keep=())
        # Start numbering at the partition id so that segments are distributed evenly over any number of groups.
        segment_number = spark_partition_id() + monotonically_increasing_id() % (
            1 << 33
        )
        self.segments = materialize_iteration(
            segments.withColumn("number", segment_number)
        )
        sums = (zeroifnull(F.sum(name)) for name in count_cols)
        self.n_docs, self.n_words, self.n_postings = self.segments.agg(*sums).first()
        doc_freqs = map_columns(
            self.segments,
            ["terms", "list_sizes"],
            _decode_posting_list_sizes,
            "term long, docs long",
            keep=(),
        )
        self.statistics = materialize_iteration(
            doc_freqs.groupBy("term").agg(F.sum("docs").alias("docs"))
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        bm25: Bm25 = Bm25(),
        shard_postings: int = 3_000_000,
        block_terms: int = 5_000_000,
    ) -> DataFrame:
        """Return the top ``k`` documents per query (``query_id``, ``text``) as 1-based ``rank``, ``doc_id`` and ``score``.

        Scores have six decimal places, and ties are broken by ascending ``doc_id``, nulls last. Only
        documents that share a term with the query are returned, so null or empty queries and documents
        never match. Queries with the same terms are deduplicated for the search, and the results are
        joined back to every query row. ``shard_postings`` and ``block_terms`` limit memory use per
        task and do not affect the result.
        """
        if k < 1:
            raise ValueError("k must be at least 1.")
        parsed_queries = materialize_iteration(_parse_queries(queries))
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        num_groups = max(
            parallelism, math.ceil(self.n_postings / shard_postings / _SHARDS_PER_TASK)
        )
        search_fn = partial(
            _search_partition,
            k,
            bm25,
            shard_postings,
            self.n_words / max(self.n_docs, 1),
        )
        partitioned = self._cells(
            _assign_query_blocks(parsed_queries, block_terms), num_groups
        )
        hits = partitioned.mapInArrow(
            search_fn, "query long, doc_id long, score double"
        )
        # Materialize the ranking so that the join can split skewed keys (a query shared by very many rows).
        top_hits = materialize_iteration(
            top_k_per_group(hits, ["query"], [desc("score"), "doc_id"], k)
        )
        results = parsed_queries.select("query", "query_id").join(
            top_hits.withColumnRenamed("position", "rank"), "query"
        )
        return results.select(
            "query_id", "rank", nullif("doc_id", lit(_NO_ID)).alias("doc_id"), "score"
        )

    def _cells(self, queries: DataFrame, num_groups: int) -> DataFrame:
        """Build one partition per (block, group): the block's queries and IDF weights, then the group's segments."""
        num_blocks = queries.agg(zeroifnull(F.max("block")) + 1).first()[0]
        term_stats = (
            queries.select("block", explode("asks").alias("term"))
            .distinct()
            .join(self.statistics, "term", "left")
        )
        doc_freq = zeroifnull("docs")
        weight = struct(
            "term",
            log1p((self.n_docs - doc_freq + 0.5) / (doc_freq + 0.5)).alias("idf"),
        )
        weights = term_stats.groupBy("block", col("term") % 128).agg(
            collect_list(weight).alias("weights")
        )
        dfs = [
            df.withColumn("group", _explode_range(num_groups))
            for df in (queries, weights.select("block", "weights"))
        ]
        group = (col("number") % num_groups).alias("group")
        dfs.append(
            self.segments.select(
                *_SEGMENT_DTYPES, group, _explode_range(num_blocks).alias("block")
            )
        )
        combined = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        partition_id = (col("block") * num_groups + col("group")).cast("int")
        return combined.repartitionById(
            num_blocks * num_groups, partition_id
        ).sortWithinPartitions(col("terms").isNotNull())


def search_top_k(
    queries: DataFrame, docs: DataFrame, k: int = 10, **options
) -> DataFrame:
    """Index ``docs`` and run a single search; see ``SearchIndex.search``."""
    return SearchIndex(docs).search(queries, k, **options)


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _build_segment(texts: pa.Array, doc_ids: pa.Array) -> list[list]:
    words = split_terms(texts.cast(pa.large_string()))
    postings, term_freqs = np.unique_counts(
        words.codes.astype(np.int64) << 32 | words.owners
    )
    hashes = hash_strings(words.distinct)
    doc_indices = postings & 0xFFFFFFFF
    arrays = (
        doc_ids.to_numpy(),
        words.counts,
        hashes,
        np.bincount(postings >> 32),
        doc_indices,
        term_freqs,
    )
    packed = (
        array.astype(dtype).tobytes()
        for array, dtype in zip(arrays, _SEGMENT_DTYPES.values())
    )
    return [[value] for value in (*packed, len(texts), len(words.codes), len(postings))]


def _decode_posting_list_sizes(terms: pa.Array, sizes: pa.Array) -> list[np.ndarray]:
    return [
        to_byte_buffer(terms)[0].view(_SEGMENT_DTYPES["terms"]),
        to_byte_buffer(sizes)[0].view(_SEGMENT_DTYPES["list_sizes"]),
    ]


def _parse_queries(queries: DataFrame) -> DataFrame:
    """Parse queries into sorted distinct terms (``asks``) and a hash of them (``query``), dropping those with no terms."""

    def hash_distinct_terms(texts: pa.Array) -> list[pa.Array]:
        words = split_terms(texts)
        pairs = np.unique_counts(words.owners << 32 | words.codes).values
        hashes = hash_strings(words.distinct).view(np.int64)[pairs & 0xFFFFFFFF]
        return [
            to_list_array(
                hashes,
                counts_to_offsets(np.bincount(pairs >> 32, minlength=len(texts))),
            )
        ]

    parsed = map_texts(
        queries, hash_distinct_terms, "asks array<long>", ["query_id"]
    ).filter(size("asks") > 0)
    return parsed.withColumn("asks", sort_array("asks")).withColumn(
        "query", xxhash64("asks")
    )


def _assign_query_blocks(parsed_queries: DataFrame, block_terms: int) -> DataFrame:
    """Deduplicate queries and assign them to blocks that exceed ``block_terms`` terms by at most one query."""
    unique_queries = materialize_iteration(
        parsed_queries.select("query", "asks").distinct()
    )
    with_offsets = with_running_aggregates(
        unique_queries, [], ["query"], before=running_sum(size("asks").cast("long"))
    )
    return with_offsets.select(
        "query",
        "asks",
        call_function("div", col("before"), lit(block_terms)).alias("block"),
    )


def _search_partition(
    k: int,
    bm25: Bm25,
    shard_postings: int,
    mean_length: float,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the top ``k`` documents in the partition's segment group for each query in its block."""
    batches, head = iter(batches), []
    for batch in batches:
        head.append(batch)
        if batch["terms"].null_count < len(batch):
            break
    if not any(batch["query"].null_count < len(batch) for batch in head):
        return
    block = _load_query_block(pa.Table.from_batches(head), mean_length)
    queries, top_hits = np.split(block.terms, block.bounds[1:-1]), [Hits()] * len(
        block.keys
    )
    del head[:-1]
    pa.default_memory_pool().release_unused()
    for shard in _build_shards(
        _iter_segments(chain(head, batches)), block, bm25, shard_postings
    ):
        top_hits = shard.search_all(queries, k, top_hits)
        del shard
    keys = np.repeat(block.keys, [len(hits.scores) for hits in top_hits])
    yield pa.RecordBatch.from_arrays(
        [keys, *map(np.concatenate, zip(*top_hits))], ["query", "doc_id", "score"]
    )


def _load_query_block(table: pa.Table, mean_length: float) -> _QueryBlock:
    vocabulary, idf = (
        pc.list_flatten(table["weights"]).combine_chunks().sort(by="term").flatten()
    )
    queries = table.select(["query", "asks"]).drop_null()
    vocabulary, term_chunks = (
        vocabulary.to_numpy(),
        pc.list_flatten(queries["asks"]).chunks,
    )
    terms = np.concatenate(
        [np.searchsorted(vocabulary, chunk).astype(np.int32) for chunk in term_chunks]
    )
    offsets = counts_to_offsets(pc.list_value_length(queries["asks"]).to_numpy())
    return _QueryBlock(
        queries["query"].to_numpy(),
        terms,
        offsets,
        vocabulary,
        idf.to_numpy(),
        mean_length,
    )


def _iter_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    for batch in batches:
        for row in range(batch["terms"].null_count, len(batch)):
            yield [
                np.frombuffer(batch[name][row].as_py(), dtype)
                for name, dtype in _SEGMENT_DTYPES.items()
            ]


def _build_shards(
    segments: Iterable[list[np.ndarray]],
    block: _QueryBlock,
    bm25: Bm25,
    target_size: int,
) -> Iterator[ShardIndex]:
    """Merge segments into shards of about ``target_size`` scored postings, skipping terms that appear in no query."""
    posting_lists, current_size = [], 0
    for doc_ids, lengths, hashes, list_sizes, doc_indices, term_freqs in segments:
        vocab_indices = (
            np.searchsorted(block.vocabulary, hashes)
            .clip(max=len(block.vocabulary) - 1)
            .astype(np.int32)
        )
        is_query_term = block.vocabulary[vocab_indices] == hashes
        mask = np.repeat(is_query_term, list_sizes)
        terms = vocab_indices[is_query_term]
        sizes = list_sizes[is_query_term]
        relative_lengths = lengths[doc_indices[mask]] / block.mean_length
        scores = bm25.scores(
            np.repeat(block.idf[terms], sizes), term_freqs[mask], relative_lengths
        )
        posting_lists.append(
            ScoredPostingLists(
                doc_ids, lengths, terms, sizes, doc_indices[mask], scores
            )
        )
        if (current_size := current_size + len(doc_ids) + len(scores)) >= target_size:
            yield ShardIndex(posting_lists, len(block.vocabulary))
            current_size = 0
    if posting_lists:
        yield ShardIndex(posting_lists, len(block.vocabulary))
