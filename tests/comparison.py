"""Helpers for comparing Spark and DuckDB results regardless of row order."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from ingot.definitions import load_sql_definition
from ingot.schemas import DATASETS

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "DATE": "date",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each dataset in `data_dir`."""
    connection = duckdb.connect()
    for name in DATASETS:
        path = Path(data_dir, f"{name}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def _sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that column names, column order, types and rows (including duplicates) match the DuckDB result."""
    with connect(data_dir) as connection:
        relation = connection.sql(sql)
        expected_dtypes = [
            (name, _SPARK_TYPES[str(dtype)])
            for name, dtype in zip(relation.columns, relation.types)
        ]
        expected = sorted(relation.fetchall(), key=_sort_key)
    assert (
        result_df.dtypes == expected_dtypes
    ), f"{result_df.dtypes} instead of {expected_dtypes}"
    actual = sorted(map(tuple, result_df.collect()), key=_sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row for order-independent comparison. Arrays are converted to tuples."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def get_input_files(df: DataFrame) -> set[str]:
    """Return the source file paths of the rows in `df`."""
    return {row[0] for row in df.selectExpr("input_file_name()").collect()}


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def query(data_dir: str, sql: str, *definitions: str) -> list[tuple]:
    """Run `sql` in DuckDB against the datasets in `data_dir` and the named SQL definitions."""
    with connect(data_dir) as connection:
        for name in definitions:
            connection.execute(f"CREATE VIEW {name} AS {load_sql_definition(name)}")
        return connection.sql(sql).fetchall()
