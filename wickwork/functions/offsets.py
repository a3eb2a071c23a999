"""Bitmap encoding of log offsets using 64-bit words.

Offsets are dense and stored close together. Grouping by `offset_word` and taking `bit_or` of
`offset_bit` therefore deduplicates offsets exactly, and shuffles up to 64 times fewer rows than
`distinct` would.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    expr,
    lit,
    shiftright,
)

WORD_BITS = 64


def offset_word(offset_col: str) -> Column:
    """Return the index of the bitmap word that contains the offset."""
    return shiftright(offset_col, 6)


def offset_bit(offset_col: str) -> Column:
    """Return a bitmask with only the offset's bit set."""
    bit_index = col(offset_col).bitwiseAND(WORD_BITS - 1).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_index)


def offset_bitmap(offset_col: str) -> Column:
    """Aggregate offsets into a bitmap. Rows must be grouped by `offset_word`."""
    return bit_or(offset_bit(offset_col))


def count_distinct_offsets(offset_col: str) -> Column:
    """Count distinct offsets. Rows must be grouped by `offset_word`."""
    return bit_count(offset_bitmap(offset_col)).cast("long")


def start_offset_filter(
    start_offsets: Mapping[int, int],
    partition_col: str = "msg_partition",
    offset_col: str = "msg_offset",
) -> Column:
    """Build a predicate for rows at or after their partition's start offset, if any. Allows Parquet file skipping."""
    before_start_conditions = [
        f"{partition_col} = {int(partition)} AND {offset_col} < {int(start)}"
        for partition, start in start_offsets.items()
    ]
    return ~expr(" OR ".join(before_start_conditions) or "false")
