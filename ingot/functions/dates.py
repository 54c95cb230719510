"""Parse dates in multiple formats."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    month,
    regexp_extract,
    to_date,
    trunc,
    try_to_date,
    when,
    year,
)

# A leading weekday name, as in 'Monday, March 04, 2024'. Spark can format weekday names but not parse them.
WEEKDAY_PREFIX = r"[A-Za-z]+,\s*"

_FIELD_PATTERNS = {
    "yyyy": r"(?!0000)\d{4}",
    "MMMM": r"[A-Za-z]+",
    "MMM": r"[A-Za-z]{3}",
    "MM": r"\d\d",
    "M": r"\d\d?",
    "dd": r"\d\d",
    "d": r"\d\d?",
}


def _format_to_regex(date_format: str) -> str:
    """Convert `date_format` to a regex that checks the format only, not whether the date is valid."""
    tokens = re.findall(r"y+|M+|d+|.", date_format)
    unsupported = [
        token for token in tokens if token.isalpha() and token not in _FIELD_PATTERNS
    ]
    if unsupported:
        raise ValueError(
            f"date format {date_format!r} has unsupported fields {unsupported}"
        )
    return "".join(_FIELD_PATTERNS.get(token) or re.escape(token) for token in tokens)


def parse_date(text: Column, formats: Sequence[str], prefix: str = "") -> Column:
    """Parse `text` with the first format that yields a valid date, or return null. Skips an optional `prefix`.

    Spark's parser throws an exception on a mismatch, which is far slower than a successful parse, so
    each format is guarded by a regex check. This also enforces exact digit counts.
    """

    def try_parse(date_format: str) -> Column:
        pattern = rf"\A(?:{prefix})?+({_format_to_regex(date_format)})\z"
        return when(
            text.rlike(pattern),
            try_to_date(regexp_extract(text, pattern, 1), date_format),
        )

    return coalesce(*map(try_parse, formats))


def detect_date_format(
    text: Column, formats: Sequence[str], prefix: str = ""
) -> Column:
    """Return the format that `parse_date` would use, or null if none applies."""
    return coalesce(
        *(when(parse_date(text, [fmt], prefix).isNotNull(), fmt) for fmt in formats)
    )


def month_start(date_col: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(date_col), "month")


def calendar_months_between(start_date: Column, end_date: Column) -> Column:
    """Return the number of calendar months from `start_date` to `end_date`, ignoring the day of the month."""
    return (
        (year(end_date) - year(start_date)) * 12 + month(end_date) - month(start_date)
    )
