"""Named validation rules that accept or reject rows without modifying their raw values."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_remove, coalesce, col, explode, lit, when

Rules = Mapping[str, Column]


def _passes_rule(rule: Column) -> Column:
    """Treat a null result as a failure; otherwise the row would be neither accepted nor rejected."""
    return coalesce(rule, lit(False))


def passes_all_rules(rules: Rules) -> Column:
    return reduce(and_, map(_passes_rule, rules.values()))


def failed_rules(rules: Rules) -> Column:
    """Return the names of all rules that a row fails, in rule order."""
    return array_remove(
        array(*(when(rule, "").otherwise(name) for name, rule in rules.items())), ""
    )


def get_rejected_rows(df: DataFrame, rules: Rules) -> DataFrame:
    """Return the rows that fail any rule, with their `failed_rules` in reject_reasons."""
    return df.filter(~passes_all_rules(rules)).withColumn(
        "reject_reasons", failed_rules(rules)
    )


def get_invalid_id_rows(df: DataFrame, id_col: str, is_valid: Column) -> DataFrame:
    """Return the distinct rows whose ID fails `is_valid`, with the reason 'missing_id' or 'malformed_id'."""
    reason = when(col(id_col).isNull(), "missing_id").otherwise("malformed_id")
    return df.filter(~_passes_rule(is_valid)).distinct().withColumn("reason", reason)


def filter_not_null(df: DataFrame, column: str) -> DataFrame:
    """Keep the rows where an expensive derived column is not null, evaluating it only once.

    With a plain filter, predicate pushdown would duplicate the column's expression. Spark
    cannot push the filter through a generator such as `explode`.
    """
    return df.withColumn(column, explode(array(column))).filter(col(column).isNotNull())
