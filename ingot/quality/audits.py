"""Data quality metrics for records that the loads reject, drop or would process incorrectly."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    datediff,
    inline,
    isnotnull,
    isnull,
    lead,
    lit,
    posexplode,
    sequence,
    struct,
    to_date,
    trim,
    try_divide,
    when,
)

from ingot.functions.dates import (
    WEEKDAY_PREFIX,
    month_start,
    parse_date,
    detect_date_format,
)
from ingot.functions.numbers import total
from ingot.operators.joins import lookup
from ingot.operators.validate import passes_all_rules, filter_not_null
from ingot.plans.change_feed import get_line_versions
from ingot.plans.orders import (
    PRECEDENCE_COLUMNS,
    field_rules,
    get_latest_lines,
    line_rules,
    typed_fields,
    cast_lines,
)
from ingot.plans.products import with_product_code
from ingot.plans.star import StarSchema
from ingot.runtime import repartition_by_range, materialize
from ingot.schemas import FACT_GRAIN, ORDER_KEY
from ingot.settings import DEFAULTS, Settings


def compute_reject_rates(
    raw_orders: DataFrame, products: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count, per landing month and rule, the distinct lines that fail the rule and those that fail only that rule."""
    rules = line_rules(settings)
    # Pre-aggregate by combination of failed rules, which has low cardinality.
    combination_counts = (
        with_product_code(raw_orders.distinct(), products)
        .groupBy(
            month_start("landed_at").alias("landing_month"),
            *((~rule).alias(f"breaks_{name}") for name, rule in rules.items()),
        )
        .count()
        .withColumn("broken", sum(col(f"breaks_{name}").cast("int") for name in rules))
    )
    failure_flags = [col(f"breaks_{name}").alias(name) for name in rules]
    row_count = col("count")
    failed = col("failed")
    return (
        combination_counts.unpivot(
            ["landing_month", "count", "broken"], failure_flags, "reason", "failed"
        )
        .groupBy("landing_month", "reason")
        .agg(
            F.sum(row_count).alias("checked_rows"),
            total(when(failed, row_count)).alias("failed_rows"),
            total(when(failed & (col("broken") == 1), row_count)).alias("sole_rows"),
        )
        .withColumn("failure_rate", col("failed_rows") / col("checked_rows"))
    )


def reconcile_layers(
    raw_orders: DataFrame, products: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile each file's bronze row count with its duplicate, rejected and silver row counts."""
    is_valid = col("valid")
    has_product = isnotnull("product_code")
    line_counts = with_product_code(
        raw_orders.groupBy(*raw_orders.columns).count(), products
    )
    return (
        cast_lines(
            line_counts.withColumn("valid", passes_all_rules(field_rules(settings))),
            settings,
        )
        .groupBy("file_name")
        .agg(
            F.sum("count").alias("bronze_rows"),
            F.sum(col("count") - 1).alias("duplicate_rows"),
            count_if(~is_valid).alias("invalid_rows"),
            count_if(is_valid & ~has_product).alias("unknown_product_rows"),
            count_if(is_valid & has_product).alias("silver_rows"),
            count_if(is_valid & has_product & isnull("order_placement_date")).alias(
                "undated_rows"
            ),
            total(when(is_valid & has_product, col("order_qty"))).alias("silver_units"),
        )
    )


def audit_date_formats(
    raw_orders: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count total, ambiguously dated and future-dated rows per landing month and date format."""
    # A day's files contain few distinct date strings, so parse each once rather than once per row.
    date_counts = raw_orders.groupBy(
        to_date("landed_at").alias("landed_on"), "order_placement_date"
    ).count()
    date_str = trim("order_placement_date")
    date_format = detect_date_format(
        date_str, settings.order_date_formats, WEEKDAY_PREFIX
    )
    parsed = date_counts.withColumns(
        {
            "date_form": when(date_str.isNull(), "missing").otherwise(
                coalesce(date_format, lit("unreadable"))
            ),
            "as_read": typed_fields(settings)["order_placement_date"],
            "month_first": parse_date(date_str, ["MM/dd/yyyy"], WEEKDAY_PREFIX),
        }
    )
    row_count = col("count")
    parsed_date = col("as_read")
    return parsed.groupBy(
        month_start("landed_on").alias("landing_month"), "date_form"
    ).agg(
        F.sum(row_count).alias("row_count"),
        total(when(parsed_date != col("month_first"), row_count)).alias(
            "ambiguous_rows"
        ),
        total(when(parsed_date > col("landed_on"), row_count)).alias("future_rows"),
    )


def summarize_late_arrivals(orders: DataFrame) -> DataFrame:
    """Summarize order volume and arrival delay by landing month and order month."""
    delay_days = datediff(to_date("landed_at"), "order_placement_date")
    return (
        filter_not_null(orders, "order_placement_date")
        .groupBy(
            month_start("landed_at").alias("landing_month"),
            month_start("order_placement_date").alias("order_month"),
        )
        .agg(
            count("*").alias("order_lines"),
            F.sum("order_qty").alias("units"),
            count_if(delay_days > 0).alias("late_lines"),
            avg(delay_days).alias("mean_delay_days"),
            F.max(delay_days).alias("max_delay_days"),
        )
    )


def find_restated_months(orders: DataFrame) -> DataFrame:
    """Find the month and product pairs whose current units differ from their units at month-end close.

    Each line version is valid from its load until the next version's, so all closing totals are computed in one pass.
    """
    next_version = lead("version").over(
        Window.partitionBy(*ORDER_KEY).orderBy("version")
    )
    versions = get_line_versions(orders).withColumns(
        {"replaced_in": next_version, "month": month_start("order_placement_date")}
    )
    month = col("month")
    quantity = col("order_qty")
    is_current = isnull("replaced_in")
    valid_at_close = (col("version") <= month) & (
        is_current | (col("replaced_in") > month)
    )
    return (
        versions.filter(month.isNotNull())
        .groupBy(month, "product_id")
        .agg(
            total(when(valid_at_close, quantity)).alias("closed_units"),
            total(when(is_current, quantity)).alias("current_units"),
        )
        .withColumn("difference", col("current_units") - col("closed_units"))
        .filter("difference != 0")
    )


def _find_conflicts(source: str, df: DataFrame, keys: Sequence[str]) -> DataFrame:
    conflicts = (
        df.distinct()
        .groupBy(*keys)
        .agg(count("*").alias("versions"))
        .filter("versions > 1")
    )
    merge_key = concat_ws("|", *(col(key).cast("string") for key in keys))
    return conflicts.select(
        lit(source).alias("source"), merge_key.alias("merge_key"), "versions"
    )


def find_key_conflicts(
    customer_versions: DataFrame, product_versions: DataFrame, prices: DataFrame
) -> DataFrame:
    """Find merge keys that still have conflicting values after cleaning, which a load must resolve."""
    dated_prices = filter_not_null(prices, "month").select(
        "product_id", "month", "gross_price"
    )
    conflicts = [
        _find_conflicts("customers", customer_versions, ["customer_code"]),
        _find_conflicts("products", product_versions, ["product_id"]),
        _find_conflicts("prices", dated_prices, ["product_id", "month"]),
    ]
    return reduce(DataFrame.unionByName, conflicts)


def audit_referential_integrity(star: StarSchema) -> DataFrame:
    """Count the fact rows and units that lack a dimension match, nonzero price or quantity in the dashboard view."""

    def read_with_match_flag(name: str) -> DataFrame:
        # Dimension attributes are nullable, so an explicit flag is needed to tell whether the join matched.
        return star.read(name).withColumn(f"in_{name}", lit(True))

    flagged = StarSchema(read_with_match_flag)
    joined = flagged.with_month(
        flagged.with_product(flagged.with_amount(flagged.with_customer(star.facts)))
    )
    checks = {
        "no_month": isnull("in_dim_date"),
        "no_customer": isnull("in_dim_customers"),
        "no_product": isnull("in_dim_products"),
        "no_price": isnull("price_inr"),
        "zero_price": col("price_inr") == 0,
        "no_quantity": isnull("sold_quantity"),
    }

    def summarize_check(name: str, failed: Column) -> Column:
        return struct(
            lit(name).alias("check_name"),
            count_if(failed).alias("failed_rows"),
            total(when(failed, col("sold_quantity"))).alias("failed_units"),
            try_divide(count_if(failed), count("*")).alias("failed_share"),
        )

    check_results = array(
        *(summarize_check(name, failed) for name, failed in checks.items())
    )
    return joined.agg(check_results.alias("outcomes")).select(inline("outcomes"))


def compute_superseded_volume(orders: DataFrame) -> DataFrame:
    """Compute, per order month, the silver volume that was superseded by resent or corrected lines.

    The monthly totals include every silver line, so they overstate sales by this amount.
    """
    lines = materialize(orders.select(*ORDER_KEY, *PRECEDENCE_COLUMNS))

    def sum_by_month(df: DataFrame, prefix: str) -> DataFrame:
        grouped = df.groupBy(month_start("order_placement_date").alias("month"))
        return grouped.agg(
            count("*").alias(f"{prefix}_lines"),
            F.sum("order_qty").alias(f"{prefix}_units"),
        )

    joined = lookup(
        sum_by_month(lines, "booked"),
        sum_by_month(get_latest_lines(lines), "standing"),
        ["month"],
        null_matches=True,
    )
    superseded_units = col("booked_units") - col("standing_units")
    return joined.fillna(0).withColumns(
        {
            "superseded_units": superseded_units,
            "superseded_share": try_divide(superseded_units, "booked_units"),
        }
    )


def audit_delivery_volumes(
    raw_orders: DataFrame, lookback_days: int = 28, factor: int = 2
) -> DataFrame:
    """Compare daily row counts, from the first delivery to the last, with the mean of the previous `lookback_days`.

    Status is 'missing' with no rows, 'low' or 'high' if off the mean by a ratio above `factor`, and otherwise 'usual'.
    """
    day = col("landed_on")
    row_count = col("row_count")
    rolling_mean = col("usual_rows")
    # An unpartitioned window is safe here: it holds at most one row per calendar day.
    date_window = Window.orderBy(day)
    daily_counts = (
        raw_orders.groupBy(to_date("landed_at").alias("landed_on"))
        .agg(count_distinct("file_name").alias("files"), count("*").alias("row_count"))
        .withColumn("until", coalesce(lead(day).over(date_window) - 1, day))
    )
    exploded = daily_counts.select(
        posexplode(sequence(day, "until")).alias("since", "landed_on"),
        "files",
        row_count,
    )
    gap_filled = exploded.select(
        day,
        *(
            when(col("since") == 0, col(name)).otherwise(0).alias(name)
            for name in ("files", "row_count")
        ),
    )
    status = (
        when(row_count == 0, "missing")
        .when(row_count * factor < rolling_mean, "low")
        .when(row_count > rolling_mean * factor, "high")
    )
    with_mean = gap_filled.withColumn(
        "usual_rows", avg(row_count).over(date_window.rowsBetween(-lookback_days, -1))
    )
    return with_mean.withColumn("status", status.otherwise("usual"))


def preview_merge_outcomes(totals: DataFrame, facts: DataFrame) -> DataFrame:
    """Dry-run a merge of `totals` into `facts` on all four columns, and summarize the outcomes per month.

    A total is 'new' if its month, product and customer have no facts, 'present' if it already exists, or 'rival' if it
    would be inserted alongside conflicting quantities. stored_units sums the existing facts for those keys.
    """
    is_source = col("offered")
    quantity = col("sold_quantity")
    combined = totals.withColumn("offered", lit(True)).unionByName(
        facts.withColumn("offered", lit(False)), True
    )
    outcome = (
        when(bool_or(is_source & (col("count") > 0) & quantity.isNotNull()), "present")
        .when(F.sum("count") > 0, "rival")
        .otherwise("new")
    )
    return (
        repartition_by_range(combined, *FACT_GRAIN)
        .groupBy(*FACT_GRAIN, "sold_quantity")
        .agg(bool_or(is_source).alias("offered"), count_if(~is_source).alias("count"))
        .groupBy(*FACT_GRAIN)
        .agg(
            outcome.alias("outcome"),
            bool_or(is_source).alias("offered"),
            F.max(when(is_source, quantity)).alias("sold_quantity"),
            F.sum(quantity * col("count")).alias("stored"),
        )
        .filter("offered")
        .groupBy("date", "outcome")
        .agg(
            count("*").alias("totals"),
            F.sum("sold_quantity").alias("units"),
            total("stored").alias("stored_units"),
        )
    )
