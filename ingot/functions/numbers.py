"""Numeric string parsing and arithmetic helpers shared by reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, substring_index

# Up to 18 digits always fit in a bigint.
INTEGER_PATTERN = r"-?\d{1,18}"
DECIMAL_PATTERN = rf"{INTEGER_PATTERN}(?:\.\d+)?"


def whole_part(text: Column) -> Column:
    """Parse the integer part as a bigint ('64.5' becomes 64), avoiding the precision loss of a cast to double."""
    return substring_index(text, ".", 1).try_cast("bigint")


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(column), lit(0))
