"""Bitmask packing of rows that differ only in one integer column, to reduce shuffle size.

Most of a loan's payments have the same amount and are paid on time in consecutive months. Packing
losslessly reduces dozens of rows per loan to a few. Each number maps to ``block`` ``number >> 6``
and to one bit of that block's ``bigint`` ``mask``. Unlike an array, a mask has a fixed size, so
Spark aggregates it in generated code and without sorting.

Only rows read by the same task are packed before the shuffle. The saving is therefore greatest for
files clustered by loan, as exports are; the result is the same for any layout.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bitmap_block(number_col: str) -> Column:
    """Return the index of the 64-value block that contains ``number_col``."""
    return F.shiftright(number_col, 6).alias("block")


def bitmap_mask_agg(number_col: str) -> Column:
    """Aggregate the ``number_col`` values of one block into a ``mask``."""
    return F.expr(f"bit_or(shiftleft(1L, {number_col} & 63)) AS mask")


def mask_up_to(last_col: str) -> Column:
    """Build the mask of the numbers from 1 to ``last_col`` that fall in the row's ``block``."""
    prefix_mask = f"shiftrightunsigned(-1L, 63 - least({last_col} - block * 64, 63))"
    in_range = f"block BETWEEN 0 AND shiftright({last_col}, 6)"
    return F.expr(f"IF({in_range}, {prefix_mask} & IF(block = 0, -2L, -1L), 0L)")


def lowest_number_in_mask(mask_col: str) -> Column:
    """Return the lowest number set in ``mask_col`` for the row's ``block``, or null if none is."""
    # x | -x sets every bit from the lowest set bit up. Negation overflows when only the sign bit is
    # set, but then x is already the result.
    high_bits = f"{mask_col} | coalesce(try_subtract(0L, {mask_col}), 0L)"
    return F.expr(
        f"IF({mask_col} = 0, NULL, (block + 1) * 64 - bit_count({high_bits}))"
    )


def holds(mask_col: str, number_col: str) -> Column:
    """Check whether the bit for ``number_col`` is set in ``mask_col``.

    The number must belong to the mask's block. A null mask is treated as empty.
    """
    return F.expr(f"getbit({mask_col}, {number_col} & 63) <=> 1")


def pack_bitmask(df: DataFrame, number_col: str) -> DataFrame:
    """Pack ``number_col`` into ``block``, ``mask`` and ``span`` (the mask's min and max numbers).

    Exact duplicate rows are deduplicated.
    """
    group_cols = [name for name in df.columns if name != number_col]
    return df.groupBy(*group_cols, bitmap_block(number_col)).agg(
        bitmap_mask_agg(number_col),
        F.expr(f"struct(min({number_col}) AS low, max({number_col}) AS high) AS span"),
    )


def unpack_bitmask(packed: DataFrame, number_col: str) -> DataFrame:
    """Explode ``mask`` into one row per number, repeating any columns added since packing."""
    candidates = packed.withColumn(
        number_col, F.explode(F.sequence("span.low", "span.high"))
    )
    return candidates.where(holds("mask", number_col)).drop("block", "mask", "span")
