"""Membership tests that do not shuffle the tested rows.

The members are aggregated into a broadcast bitmap, whose size is bounded regardless of the number of members.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    expr,
    lit,
    shiftright,
    xxhash64,
)

from ingot.runtime import is_large, materialize

# About one million 64-bit words. One million keys set 1.5% of the bits, and twenty million set about 25%.
_HASHED_BITS = 1 << 26


def with_membership(
    df: DataFrame,
    members: DataFrame,
    position: Column,
    flag_col: str,
    reused: bool = False,
) -> DataFrame:
    """Add `flag_col`, true if any row in `members` has the same `position`, a bigint from a bounded range.

    Set `reused` if several jobs use the result, to materialize the bitmap once in the shared scratch directory.
    """
    word_index = shiftright(position, 6)
    bit_mask = call_function("shiftleft", expr("1L"), (position % 64).cast("int"))
    bitmap = members.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    joined = df.join(
        broadcast(materialize(bitmap) if reused else bitmap),
        word_index == col("_word"),
        "left",
    )
    return joined.withColumn(
        flag_col, coalesce("_bits", lit(0)).bitwiseAND(bit_mask) != 0
    ).drop("_word", "_bits")


def split_by_possible_match(
    df: DataFrame, other: DataFrame, keys: Sequence[str], reused: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows that may match `other` on `keys` and rows that definitely do not.

    Only the first DataFrame needs a shuffle for the exact key comparison. Matching is null-safe. A small input is
    returned entirely as possible matches, since shuffling it is cheaper than an extra scan of `other`.
    """
    if not is_large(df):
        return df, df.limit(0)
    # Cast to string so that equal numbers hash the same regardless of their type's width.
    position = xxhash64(*(col(key).cast("string") for key in keys)).bitwiseAND(
        _HASHED_BITS - 1
    )
    flagged = with_membership(df, other, position, "_may_match", reused)
    return flagged.filter("_may_match").drop("_may_match"), flagged.filter(
        "NOT _may_match"
    ).drop("_may_match")
