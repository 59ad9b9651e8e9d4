"""A split-block Bloom filter (Putze, Sanders and Singler, 2007) stored as a DataFrame.

Each id hashes to one block and sets one bit in each of the block's eight words. Building is a
``bit_or`` aggregation and probing is an equi-join, so the filter never has to fit on one machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

_WORD_COLUMNS = [f"word_{index}" for index in range(8)]

# 40 ids per 512-bit block cost 1.6 bytes each and give a false positive rate of about 0.4%.
IDS_PER_BLOCK = 40


def build_bloom_filter(
    ids_df: DataFrame, id_col: str, ids_per_block: int = IDS_PER_BLOCK
) -> DataFrame:
    """Build a filter with one row per block, sized for the number of distinct ids. Every row has ``block_count``."""
    approx_distinct = ids_df.agg(approx_count_distinct(id_col)).first()[0]
    block_count = lit(approx_distinct // ids_per_block + 1).cast("bigint")
    word_aggs = [
        bit_or(_bit_mask(id_col, index)).alias(word_col)
        for index, word_col in enumerate(_WORD_COLUMNS)
    ]
    blocks_df = ids_df.groupBy(_block(id_col, block_count).alias("block")).agg(
        *word_aggs
    )
    return blocks_df.withColumn("block_count", block_count)


def probe_bloom_filter(
    df: DataFrame, id_col: str, blocks_df: DataFrame, output_col: str
) -> DataFrame:
    """Add a boolean ``output_col`` for filter membership, with rare false positives and no false negatives."""
    first_row = blocks_df.select("block_count").first()
    block_count = lit(first_row.block_count if first_row else 1)
    might_contain = lit(True)
    for index, word_col in enumerate(_WORD_COLUMNS):
        might_contain &= zeroifnull(word_col).bitwiseAND(_bit_mask(id_col, index)) != 0
    joined_df = df.join(blocks_df, _block(id_col, block_count) == col("block"), "left")
    return joined_df.select(*df.columns, might_contain.alias(output_col))


def _block(id_col: str, block_count: Column) -> Column:
    return pmod(xxhash64(id_col), block_count)


def _bit_mask(id_col: str, word_index: int) -> Column:
    """Return the id's single-bit mask for one word, selected by six bits of a second hash."""
    bit_position = (
        shiftright(xxhash64(id_col, lit("bits")), 6 * word_index)
        .bitwiseAND(63)
        .cast("int")
    )
    return call_function("shiftleft", lit(1).cast("bigint"), bit_position)
