"""Run vectorized functions over text on the executors, in size-bounded Arrow batches."""

from __future__ import annotations

import io
import os
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import pagetide
from pagetide.session import configure, resolve_storage_dir
from pagetide.sources.files import HadoopDirectory

# Maximum bytes of text per batch. A text that exceeds the limit gets a batch of its own.
BATCH_BYTES = 4 << 20
BATCH_ROWS = 2048

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

_prepared_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()


def map_texts(
    docs: DataFrame,
    batch_fn: Callable[[pa.Array], Sequence],
    schema: str,
    keep: Sequence[str] = ("doc_id",),
    batch_bytes: int | None = None,
) -> DataFrame:
    """Apply ``batch_fn`` to the texts in ``docs`` and return the ``keep`` columns followed by the ``schema`` columns.

    ``batch_fn`` receives a string array without nulls and returns one array per output column, with one
    value per text. If ``keep`` is empty, it may return any number of rows. Lower ``batch_bytes`` when
    the output is much larger than the input.
    """
    rows = docs.select(
        *map(named, exclude_column_names(keep, ["text"])), sanitize_text().alias("text")
    )

    def process_texts(texts: pa.Array) -> Sequence:
        return batch_fn(texts.fill_null("").cast(pa.large_string()))

    return map_columns(rows, ["text"], process_texts, schema, keep, batch_bytes)


def map_columns(
    rows: DataFrame,
    input_columns: Sequence[str],
    batch_fn: Callable[..., Sequence],
    schema: str,
    keep: Sequence[str],
    batch_bytes: int | None = None,
) -> DataFrame:
    """Like ``map_texts``, but pass ``input_columns`` to ``batch_fn`` unchanged. The first must be string or binary."""
    prepare_workers(rows.sparkSession)
    added_schema = StructType.fromDDL(schema)
    passthrough_columns = exclude_column_names(keep, added_schema.names)
    selected_columns = [
        *input_columns,
        *exclude_column_names(passthrough_columns, input_columns),
    ]
    # Alias columns by position, because Spark would parse a dot in a name as struct field access.
    rows = rows.select(
        *(named(name).alias(f"_{index}") for index, name in enumerate(selected_columns))
    )
    passthrough_indices = [
        [name.lower() for name in selected_columns].index(name.lower())
        for name in passthrough_columns
    ]
    output_schema = StructType(
        [*(rows.schema[index] for index in passthrough_indices), *added_schema]
    )
    arrow_types = to_arrow_schema(added_schema).types

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_bounded_slices(
                batch, pc.binary_length(batch.column(0)), batch_bytes
            ):
                outputs = batch_fn(*chunk.columns[: len(input_columns)])
                outputs = [
                    as_arrow(values, arrow_type)
                    for values, arrow_type in zip(outputs, arrow_types, strict=True)
                ]
                yield pa.RecordBatch.from_arrays(
                    [*(chunk.column(index) for index in passthrough_indices), *outputs],
                    output_schema.names,
                )
        # Python workers are reused and would otherwise hold this memory during JVM-only stages.
        pa.default_memory_pool().release_unused()

    return rows.mapInArrow(process_batches, output_schema).toDF(
        *passthrough_columns, *added_schema.names
    )


def sanitize_text() -> Column:
    """Return the ``text`` column as a string, with invalid UTF-8 bytes replaced by U+FFFD."""
    return make_valid_utf8(col("text").cast("string"))


def iter_bounded_slices(
    rows: pa.RecordBatch | pa.Array, sizes: pa.Array, batch_bytes: int | None = None
) -> Iterator:
    """Yield consecutive slices of at most ``BATCH_ROWS`` rows and ``batch_bytes`` bytes, unless a single row is larger."""
    byte_offsets = np.concatenate(
        [[0], np.cumsum(sizes.fill_null(0).to_numpy(), dtype=np.int64)]
    )
    start = 0
    while start < len(rows):
        rows_within_limit = (
            int(
                np.searchsorted(
                    byte_offsets,
                    byte_offsets[start] + (batch_bytes or BATCH_BYTES),
                    "right",
                )
            )
            - 1
            - start
        )
        num_rows = min(max(rows_within_limit, 1), BATCH_ROWS)
        yield rows.slice(start, num_rows)
        start += num_rows


def as_arrow(values, kind: pa.DataType) -> pa.Array:
    """Convert a list, NumPy array or Arrow array to an Arrow array of the given type."""
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)


def named(name: str) -> Column:
    """Return the column with this literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def exclude_column_names(names: Iterable[str], excluded: Iterable[str]) -> list[str]:
    """Return the distinct ``names`` that are not in ``excluded``, which is matched case-insensitively as in Spark."""
    excluded = {name.lower() for name in excluded}
    return [name for name in dict.fromkeys(names) if name.lower() not in excluded]


def nest_columns(docs: DataFrame, *top_level_columns: str) -> DataFrame:
    """Select ``text``, ``top_level_columns`` and an ``others`` struct that protects all non-text columns from name collisions."""
    return docs.select(
        "text",
        *top_level_columns,
        struct(*map(named, exclude_column_names(docs.columns, ["text"]))).alias(
            "others"
        ),
    )


def unnest_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Restore the original ``columns`` from the output of ``nest_columns``."""
    return rows.select("text", "others.*").select(*map(named, columns))


def tokenizer_path(file_name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], file_name)


def broadcast_file(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a vocabulary file so that executors do not need a local copy."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size and ship this package to Python workers, including those that start later."""
    context = configure(spark).sparkContext
    package_dir = Path(pagetide.__file__).parent
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, BATCH_BYTES * 3 // 4)
    # If the package is not a directory, it was loaded from an archive that Spark already distributes.
    if context in _prepared_contexts or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", strict_timestamps=False) as archive:
        for source in sorted(package_dir.rglob("*.py")):
            archive.write(source, source.relative_to(package_dir.parent))
    staging_dir = HadoopDirectory(spark, resolve_storage_dir(spark, None))
    staging_dir.add_bytes("pagetide.zip", zip_buffer.getvalue())
    context.addPyFile(staging_dir.child("pagetide.zip"))
    _prepared_contexts.add(context)
