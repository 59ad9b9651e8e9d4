"""Join strategies that avoid shuffling a large table when the other side is small, or that mitigate key skew."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    lit,
    log,
    octet_length,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from pagetide.functions.columns import floor_divide
from pagetide.functions.times import HOUR, to_microseconds
from pagetide.session import materialize_iteration

# Maximum number of rows to broadcast, assuming a few narrow columns.
MAX_BROADCAST_ROWS = 1_000_000

# Salts are hash-partitioned, so several per partition are needed for an even distribution.
_SALTS_PER_PARTITION = 2

# A quarter of Parquet's dictionary page size. Dictionary encoding only applies while the distinct values fit in that page.
_REPEATED_BYTES = 256 << 10

# A repeated text is replicated to one additional task per this many rows that reference it.
_ROWS_PER_COPY = 100_000

# Growth factor of the cell width between consecutive levels of the range-join grid.
_GRID_GROWTH = 8


def broadcast_if_small(rows: DataFrame, limit: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count ``rows`` and add a broadcast hint if there are at most ``limit``.

    Otherwise the join shuffles, and adaptive query execution (AQE) splits its skewed partitions.
    AQE would also detect a small side on its own, but only after shuffling the large one.
    """
    return broadcast(rows) if rows.count() <= limit else rows


def salted_left_join(
    rows: DataFrame, table: DataFrame, key: str, spread_by: Column
) -> DataFrame:
    """Left-join ``rows`` to a ``table`` with one row per ``key``, where both may be large and the key skewed.

    Each key's rows are salted across all tasks by a hash of ``spread_by``. The matching row of
    ``table`` is replicated only for the salts that occur.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = rows.withColumn(
        "_salt", pmod(xxhash64(spread_by), lit(_SALTS_PER_PARTITION * num_partitions))
    )
    replicated = salted.select(key, "_salt").distinct().join(table, key)
    return salted.join(replicated, [key, "_salt"], "left").drop("_salt")


def look_up(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: Column,
    limit: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Count ``table`` and left-join it, by broadcast if it has at most ``limit`` rows, else with ``salted_left_join``."""
    if table.count() <= limit:
        return rows.join(broadcast(table), key, "left")
    return salted_left_join(rows, table, key, spread_by)


def join_large_texts(
    rows: DataFrame, table: DataFrame, key: str, text: str, spread_by: Column
) -> DataFrame:
    """Left-join ``rows`` to a ``table`` with one row per ``key``, whose ``text`` may be large and frequently referenced.

    Such keys are joined separately, a few per partition, so that Parquet dictionary encoding stores
    each text once per file instead of once per row. A hot key's rows are salted by a hash of ``spread_by``.
    """
    ref_count = col("_uses")
    text_bytes = col("_bytes")
    num_copies = col("_copies")
    text_sizes = table.select(key, octet_length(text).alias("_bytes"))
    key_stats = (
        rows.groupBy(key)
        .agg(count("*").alias("_uses"))
        .filter(ref_count > 1)
        .join(text_sizes, key)
    )
    heavy_keys = key_stats.filter(
        (ref_count - 1) * text_bytes >= _REPEATED_BYTES
    ).withColumn("_copies", ceil(ref_count / _ROWS_PER_COPY))
    heavy_keys = materialize_iteration(heavy_keys)
    total_bytes = heavy_keys.agg(F.sum(text_bytes * num_copies)).first()[0]
    if not total_bytes:
        return rows.join(table, key, "left")
    heavy_keys = broadcast_if_small(heavy_keys.select(key, "_copies"))
    # Spark would reshuffle the join inputs if they had fewer partitions than spark.sql.shuffle.partitions.
    num_partitions = max(
        math.ceil(total_bytes / _REPEATED_BYTES),
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(heavy_keys, key)
            .withColumn("_copy", salt)
            .drop("_copies")
            .repartition(num_partitions, key, "_copy")
        )

    salted_rows = salt_and_repartition(rows, pmod(xxhash64(spread_by), num_copies))
    replicated_texts = salt_and_repartition(
        table, explode(sequence(lit(0), num_copies - 1))
    )
    regular_rows = rows.join(heavy_keys, key, "left_anti").join(
        table.join(heavy_keys, key, "left_anti"), key, "left"
    )
    return regular_rows.unionByName(
        salted_rows.join(replicated_texts.hint("merge"), [key, "_copy"]).drop("_copy")
    )


def grid_salted_join(
    left: DataFrame, right: DataFrame, key: str, cell_rows: int
) -> DataFrame:
    """Inner-join on ``key``, distributing keys that are skewed on either side over a grid of tasks.

    Each side of a skewed key is hashed into blocks of about ``cell_rows`` rows, and each pair of blocks is a grid cell.
    """
    tagged_keys = left.select(key, lit(0).alias("side")).union(
        right.select(key, lit(1))
    )
    block_counts = array(
        *(ceil(count_if(col("side") == side) / cell_rows) for side in (0, 1))
    ).alias("_blocks")
    hot_keys = materialize_iteration(
        tagged_keys.groupBy(key)
        .agg(block_counts)
        .filter(col("_blocks")[0] * col("_blocks")[1] > 1)
    )
    if hot_keys.isEmpty():
        return left.join(right, key)
    hot_keys = broadcast_if_small(hot_keys)

    def assign_cells(rows: DataFrame, side: int) -> DataFrame:
        own_blocks, other_blocks = (
            coalesce(col("_blocks")[index], lit(1)) for index in (side, 1 - side)
        )
        salted = rows.join(hot_keys, key, "left").withColumn(
            f"_block{side}", pmod(xxhash64(*rows.columns), own_blocks)
        )
        return salted.withColumn(
            f"_block{1 - side}", explode(sequence(lit(0), other_blocks - 1))
        ).drop("_blocks")

    return (
        assign_cells(left, 0)
        .join(assign_cells(right, 1), [key, "_block0", "_block1"])
        .drop("_block0", "_block1")
    )


def prefilter_by_keys(
    known: DataFrame,
    rows: DataFrame,
    keys: Sequence[str],
    limit: int = MAX_BROADCAST_ROWS,
    row_count: int | None = None,
) -> DataFrame:
    """Filter the large table ``known`` to approximately the keys of ``rows``, ahead of an exact join.

    An anti-join or outer join cannot broadcast its preserved side. If ``rows`` is small, its key
    hashes are broadcast instead to filter ``known`` during the scan, which avoids shuffling all of it.
    If the ``row_count`` of ``rows`` is given, neither side is read to make that decision.
    """
    if row_count is None:
        if known.isEmpty():
            return known
        row_count = rows.limit(limit + 1).count()
    if row_count > limit:
        return known
    key_hashes = rows.select(xxhash64(*keys).alias("_hash"))
    return known.join(
        broadcast(key_hashes), xxhash64(*keys) == col("_hash"), "left_semi"
    )


def range_join(
    points: DataFrame, time: str, ranges: DataFrame, limit: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Join each point to every range where its ``time`` is between ``start`` and ``end``, inclusive.

    Implemented as an equi-join on the cells of a multi-level time grid. Each range is assigned to the
    level whose cells are at least as wide as the range, so it covers at most two cells regardless of
    its length. Each point is probed once per level in use. Reversed and null ranges match nothing.
    """
    start = unix_micros("start")
    end = unix_micros("end")
    level = ceil(
        log(
            float(_GRID_GROWTH),
            greatest((end - start) / to_microseconds(HOUR), lit(1.0)),
        )
    )
    valid_ranges = ranges.filter(start <= end).withColumn(
        "_width", F.pow(_GRID_GROWTH, level).cast("bigint") * to_microseconds(HOUR)
    )
    range_stats = valid_ranges.agg(
        count("*"), F.min(start), F.max(end), collect_set("_width")
    ).first()
    range_count, min_start, max_end, widths = range_stats
    width = col("_width")
    range_cells = valid_ranges.withColumn(
        "_cell", explode(sequence(floor_divide(start, width), floor_divide(end, width)))
    )
    probes = (
        points.filter(
            col(time).between(
                timestamp_micros(lit(min_start)), timestamp_micros(lit(max_end))
            )
        )
        .withColumn("_width", explode(lit(sorted(widths)).cast("array<bigint>")))
        .withColumn("_cell", floor_divide(unix_micros(time), width))
    )
    return (
        probes.join(
            broadcast(range_cells) if 2 * range_count <= limit else range_cells,
            ["_width", "_cell"],
        )
        .filter(col(time).between(col("start"), col("end")))
        .drop("_width", "_cell")
    )
