"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

VOCABULARY = [
    "".join(parts)
    for parts in product(["ka", "lo", "mi", "nué", "ßa", "tor", "ven", "zil"], repeat=4)
]

# Extra columns whose names collide with the operators' internal columns or require quoting in Spark.
PASSTHROUGH_COLUMNS = (
    "doc",
    "count",
    "content",
    "value",
    "start",
    "cell",
    "key",
    "terms",
    "contested",
    "a.b",
    "odd `name`",
)


def generate_text(seed: object, num_words: int) -> str:
    return " ".join(random.Random(str(seed)).choices(VOCABULARY, k=num_words))


def replace_random_words(text: str, seed: object, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words in `text` with random vocabulary words."""
    words = text.split(" ")
    rng = random.Random(str(seed))
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = rng.choice(VOCABULARY)
    return " ".join(words)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def table(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema_ddl: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame with three partitions from `rows`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(arrow_table).repartition(3)


def with_conflicting_columns(df: DataFrame, *result_columns: str) -> DataFrame:
    """Add the passthrough columns, plus `result_columns` that the operator under test must overwrite."""
    return df.withColumns(
        dict.fromkeys((*PASSTHROUGH_COLUMNS, *result_columns), lit("given"))
    )


def passthrough_columns_preserved(rows: list) -> bool:
    return bool(rows) and all(
        row[name] == "given" for row in rows for name in PASSTHROUGH_COLUMNS
    )


LONG_TEXT = generate_text("long", 120_000)

# Null, empty and blank texts, a very long text, a very long word, a duplicate row, and null IDs.
EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c"),
    (9004, LONG_TEXT),
    (9005, "x" * 300_000),
    (9006, generate_text("repeated", 60)),
    (9006, generate_text("repeated", 60)),
    (-7, "Ünïcode\u00a0no-break 😀 \x00 \x1c\u2028 end"),
    (None, generate_text("nameless", 60)),
    (None, None),
]
