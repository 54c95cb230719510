"""Parse single CSV lines when the field count is needed, which `from_csv` does not expose."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    when,
)

from ingot.functions.text import empty_to_null

# Matches a comma, any quoted segments (the last may be unclosed), then everything up to the next comma.
_FIELD_PATTERN = r',((?:"[^"]*+"?)*+[^,]*+)'
_QUOTED_PATTERN = r'\A"((?:[^"]++|"")*+)"?'


def split_fields(line: Column) -> Column:
    """Split a line into raw fields. Quoted commas are not delimiters; an unclosed quote runs to the end of the line."""
    return regexp_extract_all(concat(lit(","), line), lit(_FIELD_PATTERN))


def field_text(field: Column) -> Column:
    """Unquote a field. An unquoted empty field becomes null, while a quoted one becomes an empty string."""
    unquoted = replace(
        regexp_replace(field, _QUOTED_PATTERN, "$1"), lit('""'), lit('"')
    )
    return when(field.startswith('"'), unquoted).otherwise(empty_to_null(field))


def field_value(field: Column) -> Column:
    """Unquote a field, returning null if the result is empty."""
    return empty_to_null(field_text(field))


def field_count_error(fields: Column, expected_count: int) -> Column:
    """Return the error code for a line whose field count is known to differ from `expected_count`."""
    return when(size(fields) > expected_count, "too_many_fields").otherwise(
        "too_few_fields"
    )
