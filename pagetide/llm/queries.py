"""The operators applied to a data folder that holds ``documents.parquet`` and ``labels.parquet``."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    format_string,
    lit,
    sha2,
    size,
    transform,
    when,
    zeroifnull,
)

from pagetide.llm import (
    alignment,
    fill_in_middle,
    packing,
    quality_classifier,
    quality_rules,
    search,
    secret_scan,
    sentence_pieces,
    sharding,
    simhash,
    similarity_join,
    token_counts,
    toxicity,
)
from pagetide.llm.batches import tokenizer_path
from pagetide.llm.labelled import is_held_out
from pagetide.session import configure

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

TOKEN_LIMIT = 1024
NUM_SHARDS = 16
END_OF_DOCUMENT = 1
QUERY_SAMPLE_INTERVAL = 20
MIN_TOXICITY = 0.5
MIN_QUALITY = 0.3
NEAR_DUPLICATE_SIMILARITY = similarity_join.SimilarityConfig(
    words=4, threshold=Fraction(85, 100)
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus, selecting only the columns in ``DOCUMENTS_SCHEMA``."""
    return (
        configure(spark)
        .read.schema(DOCUMENTS_SCHEMA)
        .parquet(f"{data_dir}/documents.parquet")
    )


def read_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    """Read ``label_column`` as ``label``, excluding the 20% of documents in the holdout set."""
    labels = configure(spark).read.parquet(f"{data_dir}/labels.parquet")
    return labels.filter(~is_held_out(col("doc_id"))).select(
        "doc_id", col(label_column).alias("label")
    )


def encode_sentence_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and check that they decode to the original text."""
    model_path = tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    encoded = sentence_pieces.encode(
        read_documents(spark, data_dir), model_path, verify=True
    )
    return encoded.select(
        "doc_id", "ids", size("ids").cast("long").alias("n_tokens"), "round_trips"
    )


def classify_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability and flag the documents held out of training."""
    docs = read_documents(spark, data_dir)
    model = toxicity.fit_toxicity(docs, read_training_labels(spark, data_dir, "toxic"))
    return _with_prediction(toxicity.score_toxicity(docs, model), MIN_TOXICITY)


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality by nearest-neighbour vote and flag the documents held out of training."""
    docs = read_documents(spark, data_dir)
    model = quality_classifier.fit_quality(
        docs, read_training_labels(spark, data_dir, "quality")
    )
    return _with_prediction(quality_classifier.score_quality(docs, model), MIN_QUALITY)


def build_training_chunks(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    memo_words: int = packing.WORD_CACHE_SIZE,
) -> DataFrame:
    """Split documents into chunks of at most 4,096 word-BPE tokens, each with its ``ids`` and their checksum."""
    vocab_path = tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    chunks = packing.tokenize_and_chunk(
        docs, vocab_path, END_OF_DOCUMENT, memo_words=memo_words
    )
    return chunks.select(
        "doc_id", "piece", "start", "length", crc32("ids").alias("ids_crc32"), "ids"
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document chunks into sequences of at most 4,096 tokens and return each chunk's position."""
    return packing.pack(
        build_training_chunks(read_documents(spark, data_dir), tokenizer_dir).drop(
            "ids"
        )
    )


def link_close_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates into connected components, using an 85% similarity threshold on four-word shingles."""
    return similarity_join.find_components(
        read_documents(spark, data_dir), NEAR_DUPLICATE_SIMILARITY
    )


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect secrets in each document using the regex patterns and the formats learned from their matches.

    ``spans`` lists every secret as ``kind:start:end``. ``base_sha256`` hashes that list for regex matches only.
    """
    docs = read_documents(spark, data_dir)
    scanned = secret_scan.find_secrets(
        docs, secret_scan.learn_formats(secret_scan.label_examples(docs))
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return scanned.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ),
        sha2(format_spans(filter_spans(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("spans")).alias("spans"),
        size(filter_spans(secret_scan.LEARNED)).cast("long").alias("n_learned"),
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards balanced by byte size, and add a checksum of its text."""
    docs = read_documents(spark, data_dir).withColumn(
        "text_crc32", zeroifnull(crc32(col("text").cast("binary")))
    )
    sharded = sharding.assign_shards(docs, NUM_SHARDS, keep=["doc_id", "text_crc32"])
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def judge_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the quality thresholds for its language and source."""
    evaluated = quality_rules.apply_rules(read_documents(spark, data_dir))
    broken_rules = array_join("broken_rules", ",").alias("broken_rules")
    return evaluated.select(
        "doc_id", *quality_rules.COUNT_COLUMNS[:5], "base_failed", "kept", broken_rules
    )


def count_document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and byte-level BPE tokens, and flag documents with more than 1,024 tokens."""
    vocab_path = tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    counts = token_counts.count_tokens(read_documents(spark, data_dir), vocab_path)
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def search_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches in the corpus, using the full text of every 20th document as a query."""
    docs = read_documents(spark, data_dir)
    queries = docs.filter(col("doc_id") % QUERY_SAMPLE_INTERVAL == 0).select(
        col("doc_id").alias("query_id"), "text"
    )
    return search.search_top_k(queries, docs, k=10)


def rearrange_for_infilling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle format and split points, with hashes of the output and restored text."""
    transformed = fill_in_middle.apply_fim(read_documents(spark, data_dir))
    return transformed.select(
        "doc_id",
        col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(fill_in_middle.invert_fim(col("output"), col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def link_close_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of four-word shingles and its connected component at Hamming distance <= 4."""
    components = simhash.find_components(
        read_documents(spark, data_dir), words=4, max_distance=4
    )
    return components.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def align_tokenizers(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Align each document's byte-level BPE and SentencePiece tokens, and score how common the alignment links are."""
    paths = (
        tokenizer_path(name, tokenizer_dir)
        for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")
    )
    aligned = alignment.align(read_documents(spark, data_dir), *paths)
    digest = when(col("groups") == "", "").otherwise(sha2("groups", 256))
    summary_cols = ["doc_id", *alignment.SIZE_COLUMNS]
    scored = alignment.score_links(
        aligned.withColumn("groups_sha256", digest),
        keep=[*summary_cols, "groups_sha256"],
    )
    return scored.select(*summary_cols, *alignment.SCORE_COLUMNS, "groups_sha256")


def _with_prediction(scored: DataFrame, threshold: float) -> DataFrame:
    held_out = is_held_out(col("doc_id")).alias("held_out")
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out, "score", predicted, *scored.columns[2:])
