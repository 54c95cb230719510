"""Helpers for processing narrow, keyed projections of documents and joining the results back to the source rows."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    explode,
    lit,
    lower,
    row_number,
    split,
    struct,
    transform,
    translate,
    xxhash64,
)

from ingot.operators.joins import lookup
from ingot.runtime import materialize

KEY_TYPE = "struct<id: long, version: long>"
MISSING_ID = 2**63 - 1


def text_or_empty() -> Column:
    return coalesce("text", lit(""))


def document_key() -> Column:
    """Build a composite (id, text hash) key that identifies and orders documents even with null or duplicate ids."""
    doc_id = coalesce(col("doc_id").cast("long"), lit(MISSING_ID))
    return struct(doc_id.alias("id"), xxhash64("text").alias("version"))


def select_keyed_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select the document key as `doc`, `text` with nulls replaced by empty strings, and any extra columns."""
    return docs.select(
        document_key().alias("doc"), text_or_empty().alias("text"), *extra_cols
    )


def temp_column_name(*dfs: DataFrame) -> str:
    """Return a temporary column name that is unused in all the given DataFrames."""
    existing_names = {name.lower() for df in dfs for name in df.columns}
    return next(
        name
        for name in map("_working_{}".format, count())
        if name not in existing_names
    )


def join_report(df: DataFrame, key: Column, report: DataFrame) -> DataFrame:
    """Left join `report` to `df`, matching `key` to the report's first column. Unmatched rows get nulls."""
    join_key, (report_key, *result_cols) = temp_column_name(df, report), report.columns
    keyed = df.withColumn(join_key, key).drop(*result_cols)
    return lookup(
        keyed,
        report.withColumnRenamed(report_key, join_key),
        [join_key],
        null_matches=True,
    ).drop(join_key)


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one arbitrary row per key. Spark drops duplicates within each partition before the shuffle."""
    row_number_col = temp_column_name(df)
    numbered = df.withColumn(
        row_number_col, row_number().over(Window.partitionBy(key).orderBy(key))
    )
    return numbered.filter(col(row_number_col) == 1).drop(row_number_col)


def drop_documents(
    docs: DataFrame,
    select_to_drop: Callable[[DataFrame], DataFrame],
    distinct: bool = False,
) -> DataFrame:
    """Drop the rows that `select_to_drop` selects by id and text. If `distinct`, also deduplicate by document key.

    The keys to drop are materialized first so Spark knows their size and, if small, joins without shuffling text.
    """
    key = temp_column_name(docs)
    keyed = docs.withColumn(key, document_key())
    keys_to_drop = materialize(
        select_to_drop(keyed.select(key, "doc_id", "text")).select(key)
    )
    return (
        (deduplicate_by_key(keyed, key) if distinct else keyed)
        .join(keys_to_drop, key, "anti")
        .drop(key)
    )


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, evaluating it once per row.

    Spark would inline a plain expression into every downstream filter that uses it, but never inlines a generator.
    """
    temp_col = temp_column_name(df)
    with_struct = df.withColumn(temp_col, explode(array(struct_expr)))
    return (
        with_struct.drop(*with_struct.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once even if `body` uses it for every element of an array."""
    return transform(array(value), lambda bound: body(bound))[0]


def split_words(text: Column, separator_pattern: str = r"\s+") -> Column:
    """Split text on a regular expression (ASCII whitespace by default) and drop empty tokens."""
    return array_remove(split(text, separator_pattern), "")


def normalised_words(text: Column) -> Column:
    """Split text into lowercase alphanumeric tokens."""
    return split_words(lower(text), r"[^\p{L}\p{N}]+")


def ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
