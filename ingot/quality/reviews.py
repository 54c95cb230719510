"""Data quality reports listing the issues that need business input, along with their impact."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    levenshtein,
    lit,
    lower,
    struct,
    to_date,
    transform,
    trim,
    when,
    year,
    zeroifnull,
)

from ingot.functions.text import surrogate_key, tidy
from ingot.operators.joins import asof_lookup, lookup, translate
from ingot.operators.ranking import lower_median, sample_per_group
from ingot.operators.validate import filter_not_null
from ingot.plans.common import dictionary
from ingot.plans.prices import get_closing_prices, get_latest_prices
from ingot.plans.products import get_unknown_product_rows
from ingot.runtime import materialize
from ingot.schemas import ORDER_FIELDS
from ingot.settings import DEFAULTS, Settings

# The columns of each export: the ID column first, followed by its two value columns.
_REJECTED_FIELDS = {
    "customers": ("customer_id", "customer_name", "city"),
    "products": ("product_id", "product_name", "category"),
    "prices": ("product_id", "month", "gross_price"),
}


def union_rejected_dimension_rows(review_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the 'customers', 'products' and 'prices' review tables into a common schema."""
    rejected_dfs = [
        df.select(lit(source), *_REJECTED_FIELDS[source], "reason")
        for source, df in review_tables.items()
    ]
    return reduce(DataFrame.union, rejected_dfs).toDF(
        "source", "raw_id", "first_value", "second_value", "reason"
    )


def sample_rejected_orders(rejected: DataFrame, sample_size: int) -> DataFrame:
    """Return a uniform, deterministic sample of `sample_size` rejected lines per reason, with the population size."""
    lines = materialize(
        rejected.select(explode("reject_reasons").alias("reason"), "*").drop(
            "reject_reasons"
        )
    )
    reason_counts = lines.groupBy("reason").agg(count("*").alias("population_rows"))
    return lookup(
        sample_per_group(lines, ["reason"], sample_size), reason_counts, ["reason"]
    ).select("reason", "population_rows", *ORDER_FIELDS, "file_name")


def find_unknown_products(
    raw_orders: DataFrame,
    raw_prices: DataFrame,
    products: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return well-formed IDs used in orders or prices but missing from the product export, with usage counts."""
    product_id = trim("product_id").alias("product_id")
    order_refs = get_unknown_product_rows(raw_orders, products, settings).select(
        product_id, "file_name", "landed_at"
    )
    price_refs = get_unknown_product_rows(raw_prices, products, settings).select(
        product_id
    )
    return (
        order_refs.unionByName(price_refs, allowMissingColumns=True)
        .groupBy("product_id")
        .agg(
            count("file_name").alias("order_lines"),
            count_if(isnull("file_name")).alias("price_rows"),
            count_distinct("file_name").alias("files"),
            to_date(F.min("landed_at")).alias("first_landed"),
            to_date(F.max("landed_at")).alias("last_landed"),
        )
    )


def missing_attributes(
    customers: DataFrame, products: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return silver customers without a city and products without a division, with their order volumes."""
    missing_city = customers.filter(isnull("city")).selectExpr(
        "'city' AS attribute",
        "CAST(customer_code AS string) AS entity_id",
        "shop_name AS name",
    )
    missing_division = products.filter(isnull("division")).selectExpr(
        "'division' AS attribute",
        "product_id AS entity_id",
        "product_name AS name",
        "category",
    )
    entity_id_columns = [
        col("customer_id").cast("string").alias("city"),
        col("product_id").alias("division"),
    ]
    volumes = (
        orders.unpivot("order_qty", entity_id_columns, "attribute", "entity_id")
        .groupBy("attribute", "entity_id")
        .agg(count("*").alias("order_lines"), F.sum("order_qty").alias("units"))
    )
    incomplete_entities = missing_city.unionByName(
        missing_division, allowMissingColumns=True
    )
    return incomplete_entities.join(volumes, ["attribute", "entity_id"], "left").fillna(
        0, ["order_lines", "units"]
    )


def suggest_cities_from_chains(customers: DataFrame) -> DataFrame:
    """Return customers without a city whose chain (shops sharing a name) has exactly two known cities."""
    chains = (
        customers.groupBy("shop_name")
        .agg(
            F.min("city").alias("first_city"),
            F.max("city").alias("second_city"),
            count("*").alias("chain_customers"),
            count_distinct("city").alias("cities"),
        )
        .filter("cities = 2")
        .drop("cities")
    )
    return lookup(
        customers.filter(isnull("city")).drop("city"), chains, ["shop_name"], "inner"
    )


def match_city_spellings(
    raw_customers: DataFrame, value_maps: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return each city spelling with its mapped value or, if unmapped, the closest allowed city by edit distance.

    The list of allowed cities is small and does not grow with the data, so it is collected into a single
    array and compared with each distinct spelling.
    """
    city_mapping = dictionary(value_maps, "city")
    spellings = (
        raw_customers.distinct()
        .groupBy(tidy("city").alias("spelling"))
        .agg(count("*").alias("row_count"))
        .filter(col("spelling") != "")
    )
    candidates = transform(
        "allowed",
        lambda city: struct(
            levenshtein(lower("spelling"), lower(city), max_distance).alias("distance"),
            city.alias("city"),
        ),
    )
    best_match = array_min(
        F.filter(candidates, lambda candidate: candidate["distance"] >= 0)
    )
    return (
        translate(spellings, "spelling", city_mapping, into="mapped_city")
        .withColumn("allowed", city_mapping.agg(collect_set("mapped_value")).scalar())
        .withColumn("nearest", when(isnull("mapped_city"), best_match))
        .selectExpr(
            "spelling",
            "row_count",
            "mapped_city",
            "nearest.city AS suggested_city",
            "nearest.distance",
        )
    )


def find_quantity_outliers(orders: DataFrame, factor: int) -> DataFrame:
    """Return valid order lines whose quantity is not positive or exceeds `factor` times the product's median."""
    lines = materialize(
        orders.select("order_id", "product_id", "customer_id", "file_name", "order_qty")
    )
    quantity = col("order_qty")
    medians = materialize(
        lower_median(
            lines.filter(quantity > 0), ["product_id"], "order_qty", "typical_qty"
        )
    )
    reason = when(quantity <= 0, "not_positive").when(
        quantity > factor * col("typical_qty"), "too_large"
    )
    return (
        lookup(lines, medians, ["product_id"])
        .withColumn("reason", reason)
        .filter(isnotnull("reason"))
    )


def find_unknown_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return customer IDs in silver orders but not in the customer export. They have no channel on dashboards."""
    volumes = orders.groupBy("customer_id").agg(
        count("*").alias("order_lines"),
        F.sum("order_qty").alias("units"),
        to_date(F.min("landed_at")).alias("first_landed"),
        to_date(F.max("landed_at")).alias("last_landed"),
    )
    return volumes.join(
        customers.select(col("customer_code").alias("customer_id")),
        "customer_id",
        "anti",
    )


def find_unpriced_sales(orders: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the units per product and year that have no revenue because the closing price is missing or 0.

    Missing revenue is estimated from the latest positive price as of the end of that year, if there is one.
    """
    prices = materialize(prices)
    sales = (
        filter_not_null(orders, "order_placement_date")
        .groupBy("product_id", year("order_placement_date").alias("year"))
        .agg(F.sum("order_qty").alias("units"))
        .withColumn("product_code", surrogate_key("product_id"))
    )
    unpriced = lookup(
        sales, get_closing_prices(prices), ["product_code", "year"]
    ).filter(zeroifnull("price_inr") == 0)
    fallback_prices = get_latest_prices(
        prices.filter("gross_price > 0")
    ).withColumnRenamed("price_inr", "last_price_inr")
    return asof_lookup(
        unpriced, fallback_prices, ["product_code"], on="year", value="last_price_inr"
    ).select(
        "product_id",
        "year",
        when(isnull("price_inr"), "not_listed").otherwise("zero_price").alias("reason"),
        "units",
        "last_price_inr",
        (col("units") * col("last_price_inr")).alias("missing_revenue_inr"),
    )
