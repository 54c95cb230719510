"""Reader for CSV files with one record per line, with per-file header validation.

Files of any size are split across tasks, and a malformed line never affects other records, even with an unclosed quote.
Tasks only read whole lines; Spark splits and parses them. Gzip is detected by its magic bytes.
"""

from __future__ import annotations

import gzip
import io
import math
import zlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import BinaryIO

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    bit_xor,
    coalesce,
    col,
    explode,
    get,
    left,
    length,
    lit,
    replace,
    sort_array,
    trim,
    when,
    xxhash64,
)

from ingot.functions.csv_lines import (
    field_count_error,
    field_text,
    field_value,
    split_fields,
)
from ingot.sources.files import (
    CHUNK_BYTES,
    Folder,
    split_into_byte_ranges,
    flat_map_files,
)

PROVENANCE = ("file_name", "file_size", "landed_at")
_DIGEST_BYTES = 128 << 20
_GZIP_MAGIC = b"\x1f\x8b"
# Magic prefix of the checksum files that Hadoop writes alongside an export.
_CHECKSUM_MAGIC = "crc\0"


@contextmanager
def _open_decompressed(folder: Folder, name: str) -> Iterator[BinaryIO]:
    with folder.open(name) as stream:
        yield (
            gzip.GzipFile(fileobj=stream, mode="rb")
            if stream.peek(2).startswith(_GZIP_MAGIC)
            else stream
        )


def _read_header(stream: BinaryIO) -> str | None:
    """Return the first non-blank line, without its line ending or the file's byte order mark."""
    for line_index, line in enumerate(iter(stream.readline, b"")):
        text = (
            line.decode("utf-8" if line_index else "utf-8-sig", "replace")
            .removesuffix("\n")
            .removesuffix("\r")
        )
        if text.strip(" "):
            return text
    return None


def _consume_header(stream: BinaryIO, name: str, fields: Sequence[str]) -> bool:
    """Advance past the header and return whether one was found. Raise ValueError if it does not match `fields`."""
    header = _read_header(stream)
    if header is None or header.startswith(_CHECKSUM_MAGIC):
        return False
    if header.replace('"', "").split(",") != list(fields):
        raise ValueError(f"the header of {name} is not {','.join(fields)}")
    return True


def _read_lines(stream: BinaryIO, start: int, size: int) -> Iterator[str]:
    """Yield chunks of the data lines that start in a byte range. Gzip files are read entirely in the first range."""
    end = start + size
    if isinstance(stream, gzip.GzipFile):
        end = 0 if start else math.inf
    elif start > stream.tell():
        stream.seek(start - 1)
        stream.readline()
    while stream.tell() < end and (
        chunk := stream.read(min(CHUNK_BYTES, end - stream.tell()))
    ):
        yield (chunk if chunk.endswith(b"\n") else chunk + stream.readline()).decode(
            "utf-8", "replace"
        )


def describe_files(files_df: DataFrame, folder: Folder) -> DataFrame:
    """Add each file's header (null if all lines are blank) and a content_hash of its full contents."""

    def get_header(name: str) -> str | None:
        try:
            with _open_decompressed(folder, name) as stream:
                header = _read_header(stream)
                stream.seek(0, io.SEEK_END)
                return header
        except (gzip.BadGzipFile, zlib.error, EOFError):
            return "(damaged gzip file)"

    def describe_split(split: dict) -> Iterator[dict]:
        name, start = split["file_name"], split["start"]
        yield {
            "header": None if start else get_header(name),
            "checksum": folder.checksum(name, start, _DIGEST_BYTES),
        }

    splits_df = flat_map_files(
        split_into_byte_ranges(files_df, _DIGEST_BYTES),
        describe_split,
        "header string, checksum string",
    )
    content_hash = bit_xor(xxhash64("start", "checksum"))
    return splits_df.groupBy(*files_df.columns).agg(
        F.max("header").alias("header"), content_hash.alias("content_hash")
    )


def require_headers(
    files_df: DataFrame, folder: Folder, fields: Sequence[str]
) -> DataFrame:
    """Return the files that have a header. The job fails on the first header that `read_records` would reject."""

    def validate_header(file: dict) -> Iterator[dict]:
        with _open_decompressed(folder, file["file_name"]) as stream:
            yield {"has_records": _consume_header(stream, file["file_name"], fields)}

    return (
        flat_map_files(files_df, validate_header, "has_records boolean")
        .filter("has_records")
        .drop("has_records")
    )


def read_records(
    files_df: DataFrame, folder: Folder, fields: Sequence[str]
) -> DataFrame:
    """Read each line into `record` and raw `fields` columns, with the source file's name, size and arrival time.

    Blank lines are skipped. The job fails if a file's header does not match `fields`.
    """
    split_bytes = (
        files_df.sparkSession._jsparkSession.sessionState()
        .conf()
        .filesMaxPartitionBytes()
    )

    def read_split(split: dict) -> Iterator[dict]:
        with _open_decompressed(folder, split["file_name"]) as stream:
            if _consume_header(stream, split["file_name"], fields):
                yield from (
                    {"lines": lines}
                    for lines in _read_lines(stream, split["start"], split_bytes)
                )

    chunks_df = flat_map_files(
        split_into_byte_ranges(files_df.select(*PROVENANCE), split_bytes),
        read_split,
        "lines string",
    )
    line = col("line")
    record = (
        when(line.endswith("\r"), left(line, length(line) - 1))
        .otherwise(line)
        .alias("record")
    )
    records_df = chunks_df.select(
        *PROVENANCE, explode(F.split("lines", "\n")).alias("line")
    ).select(*PROVENANCE, record)
    # Emitting the fields through explode stops Spark from re-evaluating the split for each filter on them.
    return records_df.filter(trim("record") != "").withColumn(
        "fields", explode(array(split_fields(col("record"))))
    )


def is_well_formed(fields: Sequence[str]) -> Column:
    return F.size("fields") == len(fields)


def parse_well_formed_records(
    records_df: DataFrame,
    fields: Sequence[str],
    line_break: str | None = None,
    keep_empty: bool = True,
) -> DataFrame:
    """Parse records with the expected field count into string columns. Empty fields become null.

    `line_break` is the source's placeholder for embedded newlines. With `keep_empty`, a quoted "" is an empty string.
    """

    def parse_field(index: int) -> Column:
        text = (field_text if keep_empty else field_value)(get("fields", index))
        return replace(text, lit(line_break), lit("\n")) if line_break else text

    columns = (parse_field(index).alias(name) for index, name in enumerate(fields))
    return records_df.filter(is_well_formed(fields)).select(*columns, *PROVENANCE)


def get_malformed_records(records_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return records with an unexpected field count, along with the rejection reason."""
    reason = field_count_error(col("fields"), len(fields)).alias("reason")
    return (
        records_df.filter(~is_well_formed(fields))
        .select("file_name", "record", reason, "fields")
        .hint("rebalance")
    )


def with_header_drift(files_df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add each file's header validation result and its missing and extra columns."""
    expected_columns = array(*map(lit, fields))
    actual_columns = coalesce(F.split("header", ","), array())
    verdict = (
        when(col("header").isNull(), "empty")
        .when(col("accepted"), "accepted")
        .when(actual_columns == expected_columns, "name_taken")
        .when(sort_array(actual_columns) == sort_array(expected_columns), "reordered")
        .otherwise("mismatch")
    )
    return files_df.withColumns(
        {
            "verdict": verdict,
            "missing_columns": array_except(expected_columns, actual_columns),
            "extra_columns": F.filter(actual_columns, lambda name: ~name.isin(*fields)),
        }
    )
