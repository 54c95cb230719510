"""Validate, cast and aggregate order lines.

Batch loads, streams and audits all use these functions. `products` is always the silver product table or
the result of calling `product_codes` on the export.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    isnotnull,
    lit,
    size,
    trim,
    zeroifnull,
)

from ingot.functions.dates import WEEKDAY_PREFIX, month_start, parse_date
from ingot.functions.numbers import whole_part
from ingot.functions.text import matches, surrogate_key
from ingot.operators.bitmaps import split_by_possible_match
from ingot.operators.date_lookup import with_parsed_dates
from ingot.operators.dedup import distinct_rows, max_row_per_key
from ingot.operators.validate import (
    Rules,
    failed_rules,
    passes_all_rules,
    get_rejected_rows,
)
from ingot.plans.products import (
    has_valid_product_id,
    with_known_product_id,
    with_product_code,
)
from ingot.runtime import repartition_by_range, materialize
from ingot.schemas import FACT_FIELDS, FACT_GRAIN, ORDER_KEY, ORDER_VALUES
from ingot.settings import DEFAULTS, Settings

# Ordering for lines with the same order and product: the latest arrival takes precedence.
PRECEDENCE_COLUMNS = (
    "landed_at",
    "file_name",
    "order_qty",
    "order_placement_date",
    "customer_id",
)
# Metadata columns shared by all lines from the same file.
DELIVERY_COLUMNS = ("landed_at", "file_name")


def field_rules(settings: Settings = DEFAULTS) -> Rules:
    """Return the format validation rules for raw fields. An invalid date alone never rejects a line."""
    patterns = {
        "order_id": settings.order_id_pattern,
        "product_id": settings.product_id_pattern,
        "customer_id": settings.customer_id_pattern,
        "order_qty": settings.order_qty_pattern,
    }
    return {name: matches(trim(name), pattern) for name, pattern in patterns.items()}


def line_rules(settings: Settings = DEFAULTS) -> Rules:
    """Return all rules, to apply after `with_product_code`. A malformed product id is not also flagged as unknown."""
    return {
        **field_rules(settings),
        "unknown_product": isnotnull("product_code") | ~has_valid_product_id(settings),
    }


def typed_fields(settings: Settings = DEFAULTS) -> dict[str, Column]:
    """Return the expressions that convert each raw field to its silver value."""
    order_date = parse_date(
        trim("order_placement_date"), settings.order_date_formats, WEEKDAY_PREFIX
    )
    return {
        "order_id": trim("order_id"),
        "order_placement_date": order_date,
        "customer_id": trim("customer_id").try_cast("bigint"),
        "product_id": trim("product_id"),
        "order_qty": whole_part(trim("order_qty")),
    }


def cast_lines(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Trim the fields of raw lines and cast them to their silver types."""
    exprs = typed_fields(settings)
    date_col = "order_placement_date"
    date_formats = [
        prefix + fmt for fmt in settings.order_date_formats for prefix in ("", "EEEE, ")
    ]
    expected_range = settings.first_month, settings.last_month + timedelta(days=30)
    return with_parsed_dates(
        raw, date_col, exprs.pop(date_col), date_formats, *expected_range
    ).withColumns(exprs)


def filter_valid_raw_lines(
    raw: DataFrame, products: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the raw lines that pass every rule, unchanged except for an added product_code."""
    enriched = with_known_product_id(
        raw.filter(passes_all_rules(field_rules(settings))),
        products,
        "_known",
        settings,
    )
    return (
        enriched.filter(isnotnull("_known"))
        .withColumn("product_code", surrogate_key("_known"))
        .drop("_known")
    )


def get_valid_lines(
    raw: DataFrame, products: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the typed lines that pass every rule, with their product_code. Other columns pass through.

    Duplicates are kept, which avoids a full shuffle in cases where they cannot affect the result.
    """
    return cast_lines(filter_valid_raw_lines(raw, products, settings), settings)


def deduplicate_lines(raw: DataFrame) -> DataFrame:
    """Drop exact duplicates. Lines from the same file stay co-located, since they share most of their values."""
    return distinct_rows(raw, DELIVERY_COLUMNS)


def clean_orders(
    raw: DataFrame, products: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build silver orders from the valid lines, deduplicated within each file."""
    return get_valid_lines(deduplicate_lines(raw), products, settings)


def rejected_orders(
    raw: DataFrame, products: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the distinct raw rows that `clean_orders` rejects, unchanged except for added reject_reasons."""
    invalid = (
        with_product_code(raw, products)
        .filter(~passes_all_rules(line_rules(settings)))
        .distinct()
    )
    return get_rejected_rows(invalid, line_rules(settings)).drop("product_code")


def with_reject_reasons(
    raw: DataFrame, products: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add a reject_reasons column listing the rules that each raw row fails. Duplicates are kept."""
    # The rules only check product_code for null, so the shorter product id can be used in its place.
    enriched = with_known_product_id(raw, products, "product_code", settings)
    return enriched.withColumn(
        "reject_reasons", failed_rules(line_rules(settings))
    ).drop("product_code")


def validate_orders(
    raw: DataFrame, products: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate raw rows and add reject_reasons, for loads that write both valid and rejected rows."""
    return with_reject_reasons(deduplicate_lines(raw), products, settings)


def get_accepted_lines(judged: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the valid lines from the output of `validate_orders`, in the same format as `clean_orders`."""
    typed = cast_lines(
        judged.filter(size("reject_reasons") == 0).drop("reject_reasons"), settings
    )
    return typed.withColumn("product_code", surrogate_key("product_id"))


def refused_lines(judged: DataFrame) -> DataFrame:
    """Return the rejected lines from the output of `validate_orders`, in the same format as `rejected_orders`."""
    return judged.filter(size("reject_reasons") > 0)


def get_latest_lines(
    lines: DataFrame, per: Sequence[Column] = (), **extra_aggs: Column
) -> DataFrame:
    """Return the latest line for each order and product, additionally grouped by `per` if given."""
    candidates = lines.select(*per, *ORDER_KEY, *ORDER_VALUES, "file_name", "landed_at")
    keys = candidates.columns[: len(per) + len(ORDER_KEY)]
    return max_row_per_key(candidates, keys, PRECEDENCE_COLUMNS, **extra_aggs)


def aggregate_monthly_totals(
    lines: DataFrame, per: Sequence[str] = (), **extra_aggs: Column
) -> DataFrame:
    """Aggregate typed lines to the parent company's fact schema, additionally grouped by the `per` columns.

    Lines without a date are grouped under a null date. The shuffle uses the short product id instead of its
    64-character code. The result is range-partitioned and sorted by month and product, ready to be written.
    """
    grain = ["date", "product_id", "customer_id"]
    partitioned = repartition_by_range(
        lines.withColumn("date", month_start("order_placement_date")), *grain
    )
    measures = {"sold_quantity": F.sum("order_qty"), **extra_aggs}
    totals = partitioned.groupBy(*grain, *per).agg(
        *(measure.alias(name) for name, measure in measures.items())
    )
    return totals.sortWithinPartitions(*grain).select(
        "date",
        # Spark's optimizer removes a sort that no result depends on, unless a generator follows it.
        explode(array(surrogate_key("product_id"))).alias("product_code"),
        col("customer_id").alias("customer_code"),
        *measures,
    )


def combine_totals(totals: DataFrame, other_totals: DataFrame) -> DataFrame:
    """Add the extra columns of `other_totals` to `totals`. Both have one row per month, product and customer.

    Unlike a join, this keeps a product's rows co-located, so its long code compresses well in the shuffle.
    """
    unioned = totals.withColumn("_wanted", lit(True)).unionByName(
        other_totals, allowMissingColumns=True
    )
    aggs = (
        F.max(name).alias(name) for name in unioned.columns if name not in FACT_GRAIN
    )
    return (
        repartition_by_range(unioned, *FACT_GRAIN)
        .groupBy(*FACT_GRAIN)
        .agg(*aggs)
        .filter("_wanted")
        .drop("_wanted")
    )


def with_line_subtotals(totals: DataFrame, lines: DataFrame, prefix: str) -> DataFrame:
    """Add the count and quantity of matching `lines` to monthly totals, as `<prefix>_lines` and `<prefix>_quantity`."""
    subtotals = materialize(
        aggregate_monthly_totals(lines, count=count("*")).toDF(
            *FACT_GRAIN, "quantity", "lines"
        )
    )
    candidates, unmatched = split_by_possible_match(totals, subtotals, FACT_GRAIN)
    cols = (
        zeroifnull(measure).alias(f"{prefix}_{measure}")
        for measure in ("lines", "quantity")
    )
    return (
        combine_totals(candidates, subtotals)
        .unionByName(unmatched, allowMissingColumns=True)
        .select(*FACT_FIELDS, *cols)
    )
