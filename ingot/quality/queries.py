"""Audit, review and repair jobs that read from `source`, a warehouse or a directory of Parquet extracts.

Jobs that persist review tables write them to the warehouse at `location`. By default, a new warehouse is
created in the session's shared scratch directory.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, trim

from ingot.operators.profile import frequent_values, profile_columns
from ingot.plans.customers import (
    clean_customer_versions,
    deduplicate_customers,
    get_rejected_customers,
)
from ingot.plans.history import store_history
from ingot.plans.layers import Source, open_layers
from ingot.plans.orders import aggregate_monthly_totals
from ingot.plans.prices import get_rejected_prices
from ingot.plans.products import clean_product_versions, get_rejected_products
from ingot.quality import audits, reviews
from ingot.runtime import run_in_parallel, materialize
from ingot.schemas import ORDER_FIELDS, PRICE_FIELDS
from ingot.sources.warehouse import Warehouse


def orders_quarantine(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Quarantine rejected order lines with their raw values and all reject reasons."""
    rejected = open_layers(spark, source).rejected_orders()
    quarantined = store_history(Warehouse(spark, location), "review.orders", rejected)
    return quarantined.select(*ORDER_FIELDS, "file_name", "reject_reasons")


def dimension_quarantine(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Quarantine customer, product and price rows with invalid ids, in one review table per dataset."""
    layers = open_layers(spark, source)
    warehouse = Warehouse(spark, location)
    rejected = {
        "customers": get_rejected_customers(layers["raw_customers"], layers.settings),
        "products": get_rejected_products(layers["raw_products"], layers.settings),
        "prices": get_rejected_prices(
            layers["raw_prices"], layers.product_codes(), layers.settings
        ),
    }
    write_tasks = [
        partial(warehouse.store, f"review.{name}", df) for name, df in rejected.items()
    ]
    return reviews.union_rejected_dimension_rows(
        dict(zip(rejected, run_in_parallel(spark, *write_tasks)))
    )


def missing_attribute_review(
    spark: SparkSession, source: Source, location: str | None = None
) -> DataFrame:
    """Write customers missing a city and products missing a division to a review table, with their order volume."""
    layers = open_layers(spark, source)
    incomplete_records = reviews.missing_attributes(
        layers.customers(), layers.products(), layers.orders()
    )
    return Warehouse(spark, location).store(
        "review.missing_attributes", incomplete_records
    )


def quarantine_review_sample(
    spark: SparkSession, source: Source, size: int = 200
) -> DataFrame:
    """Return an unbiased, deterministic sample of rejected order lines, stratified by reject reason."""
    return reviews.sample_rejected_orders(
        open_layers(spark, source).rejected_orders(), size
    )


def unknown_products_review(spark: SparkSession, source: Source) -> DataFrame:
    """Find product ids referenced by orders or prices but missing from the product export."""
    layers = open_layers(spark, source)
    return reviews.find_unknown_products(
        layers["raw_orders"],
        layers["raw_prices"],
        layers.product_codes(),
        layers.settings,
    )


def city_sibling_review(spark: SparkSession, source: Source) -> DataFrame:
    """Find customers exported without a city whose chain has exactly two known cities."""
    layers = open_layers(spark, source)
    customers = deduplicate_customers(
        layers["raw_customers"], layers["value_maps"], layers.settings
    )
    return reviews.suggest_cities_from_chains(customers)


def city_spelling_review(spark: SparkSession, source: Source) -> DataFrame:
    """List every city spelling with its mapped value, or a suggested match if it is unmapped."""
    layers = open_layers(spark, source)
    return reviews.match_city_spellings(layers["raw_customers"], layers["value_maps"])


def quantity_outlier_review(
    spark: SparkSession, source: Source, factor: int = 20
) -> DataFrame:
    """Find order lines whose quantity passes validation but is an outlier for the product."""
    return reviews.find_quantity_outliers(open_layers(spark, source).orders(), factor)


def orders_reject_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Count, per month and rule, the order lines that fail the rule and those that fail only that rule."""
    layers = open_layers(spark, source)
    return audits.compute_reject_rates(
        layers["raw_orders"], layers.product_codes(), layers.settings
    )


def layer_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile each file's order line counts between bronze and silver."""
    layers = open_layers(spark, source)
    return audits.reconcile_layers(
        layers["raw_orders"], layers.product_codes(), layers.settings
    )


def date_format_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report the date formats in the order files, with counts of unparseable, ambiguous and future dates."""
    layers = open_layers(spark, source)
    return audits.audit_date_formats(layers["raw_orders"], layers.settings)


def late_arrival_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report order line arrival delays and the earlier order months affected by each landing month."""
    return audits.summarize_late_arrivals(open_layers(spark, source).orders())


def merge_key_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find source keys with conflicting values, which would make an upsert ambiguous."""
    layers = open_layers(spark, source)
    customers = clean_customer_versions(
        layers["raw_customers"], layers["value_maps"], layers.settings
    )
    return audits.find_key_conflicts(
        customers,
        clean_product_versions(layers["raw_products"], layers.settings),
        layers.prices(),
    )


def star_integrity_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the fact rows with no matching month, customer, product or price in the dashboard view."""
    return audits.audit_referential_integrity(open_layers(spark, source).star())


def bronze_column_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Profile every raw price and order field: counts, min/max, mean and dispersion."""
    layers = open_layers(spark, source)

    def profile_table(table_name: str, columns: tuple[str, ...]) -> DataFrame:
        return profile_columns(layers[table_name], columns).select(
            lit(table_name).alias("table_name"), "*"
        )

    tasks = [
        partial(profile_table, "raw_prices", PRICE_FIELDS),
        partial(profile_table, "raw_orders", ORDER_FIELDS),
    ]
    return reduce(DataFrame.unionByName, run_in_parallel(spark, *tasks))


def approx_frequent_ids(
    spark: SparkSession, source: Source, share: float = 0.005
) -> DataFrame:
    """Estimate the most frequent customer and product ids in raw orders, such as key accounts and placeholders."""
    id_columns = [trim(name).alias(name) for name in ("customer_id", "product_id")]
    frequent_ids = frequent_values(
        open_layers(spark, source)["raw_orders"].select(*id_columns), share
    )
    return frequent_ids.toDF("column_name", "id_value", "estimated_rows")


def month_restatement(spark: SparkSession, source: Source) -> DataFrame:
    """Find products whose monthly units have changed since month-end close."""
    return audits.find_restated_months(open_layers(spark, source).orders_with_repeats())


def unknown_customers_review(spark: SparkSession, source: Source) -> DataFrame:
    """Find customer ids referenced by valid orders but missing from the customer export, with their order volume."""
    layers = open_layers(spark, source)
    return reviews.find_unknown_customers(layers.orders(), layers.customers())


def unpriced_sales_review(spark: SparkSession, source: Source) -> DataFrame:
    """Find products sold without a price on that year's closing list, and the revenue missing from dashboards."""
    layers = open_layers(spark, source)
    return reviews.find_unpriced_sales(layers.orders(), layers.prices())


def superseded_volume_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Measure how much each month's totals are overstated by lines that were later resent or corrected."""
    return audits.compute_superseded_volume(open_layers(spark, source).orders())


def delivery_volume_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report file and row counts per landing day, flagging missing deliveries and unusually low or high volumes."""
    return audits.audit_delivery_volumes(open_layers(spark, source)["raw_orders"])


def fact_merge_preview(spark: SparkSession, source: Source) -> DataFrame:
    """Dry-run the fact merge, counting per month the totals that are new, already present, or conflicting."""
    layers = open_layers(spark, source)
    return audits.preview_merge_outcomes(
        materialize(aggregate_monthly_totals(layers.orders())), layers["fact_orders"]
    )
