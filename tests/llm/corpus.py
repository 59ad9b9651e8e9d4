"""Helpers for building small test corpora. All prose is generated from random syllables."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import strategies as st
from pyspark.sql.functions import lit

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
_SYLLABLES = ["ka", "lo", "mi", "ren", "tu", "é", "sho", "vin", "da", "pe", "or", "ü"]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score",
    "kept",
    "ids",
    "size",
    "length",
    "spans",
    "others",
    "doc",
    "key",
    "count",
    "group",
    "row_key",
    "shard",
    "position",
    "n_words",
    "offset",
    "piece",
    "label",
    "N_TOKENS",
    "component_id",
    "a.b",
)

# Short strings biased towards characters that affect token boundaries.
EDGE_CASE_TEXT = st.lists(
    st.sampled_from(
        [
            *" \t\n\r\v\x1c\x85\xa0 　'.,<é日😀▁7\0́",
            "  ",
            "'s",
            "the",
            "aaa",
            "<|endoftext|>",
        ]
    )
    | st.text(
        st.characters(max_codepoint=0x52F, exclude_categories=["Cn"]), max_size=3
    ),
    max_size=14,
).map("".join)


def prose(seed, words=120):
    rng = random.Random(seed)
    random_words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(words)
    )
    return " ".join(word + rng.choice([""] * 8 + [",", ".\n"]) for word in random_words)


def doc(doc_id, text, lang="en", source="web"):
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": len(text) if text else None,
    }


EDGE_CASE_ROWS = [
    doc(1, None),
    doc(2, ""),
    doc(3, " \t\n\v\f\r "),
    doc(4, "One"),
    doc(5, prose(5), lang=None, source=None),
    doc(6, prose(6)),
    doc(6, prose(6)),
    doc(6, prose(7)),
    doc(None, prose(8)),
    doc(-9, prose(6)),
    doc(10, prose(10, 30_000)),
    doc(11, "x" * 20_000),
    doc(12, "日本語 😀 Ünḯcode\xa0and  <|endoftext|>   'tis\r\n\r\n#1 <s> a\0b "),
]


def documents(spark, rows):
    """Create a multi-partition DataFrame from document rows."""
    return spark.createDataFrame(pa.Table.from_pylist(rows, _SCHEMA)).repartition(3)


def with_conflicting_columns(docs):
    return docs.select(
        "*", *(lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def write_corpus(data_dir, rows, labels=()):
    """Write documents and their (doc_id, quality, toxic) labels as Parquet, and return the directory path."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, _SCHEMA), Path(data_dir) / "documents.parquet"
    )
    columns = [
        pa.array([label[index] for label in labels], pa.int64()) for index in range(3)
    ]
    pq.write_table(
        pa.table(columns, ["doc_id", "quality", "toxic"]),
        Path(data_dir) / "labels.parquet",
    )
    return str(data_dir)


def read_sample(sample_dir, table_name="documents"):
    return pq.read_table(f"{sample_dir}/{table_name}.parquet").to_pylist()


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")
