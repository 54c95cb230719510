"""String cleaning for names, codes and other text. Nulls propagate unless documented otherwise."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sha2,
    trim,
)

# Matches from the first opening parenthesis to the last closing one.
_PARENTHESES_PATTERN = r"(?s)\((.+)\)"


def matches(text: Column, pattern: str) -> Column:
    """Check for a full regex match. Null returns false, so the predicate and its negation cover every row."""
    return coalesce(text.rlike(rf"\A(?:{pattern})\z"), lit(False))


def tidy(text: Column | str) -> Column:
    """Collapse runs of ASCII whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, r"\s+", " "))


def empty_to_null(text: Column) -> Column:
    return nullif(text, lit(""))


def replace_all(text: Column, replacements: Mapping[str, str]) -> Column:
    """Apply literal, case-sensitive replacements in order."""
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def bracketed_part(text: Column) -> Column:
    """Extract the text inside the outermost parentheses, or '' if there is none."""
    return regexp_extract(text, _PARENTHESES_PATTERN, 1)


def without_bracketed_part(text: Column) -> Column:
    return tidy(regexp_replace(text, _PARENTHESES_PATTERN, ""))


def surrogate_key(natural_key: Column | str) -> Column:
    """Return the key's SHA-256 hex digest, which is stable across runs and never collides with parent company codes."""
    return sha2(natural_key, 256)
