"""Sales reports by product."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    collect_list,
    count_distinct,
    desc,
    explode,
    isnull,
    lag,
    map_from_entries,
    struct,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from ingot.functions.dates import month_start
from ingot.functions.numbers import total
from ingot.functions.text import surrogate_key
from ingot.operators.joins import asof_lookup, lookup
from ingot.operators.ranking import running_sums, top_per_group
from ingot.operators.validate import filter_not_null
from ingot.plans.prices import get_latest_prices, get_non_imputed_prices
from ingot.plans.star import StarSchema, sales_measures
from ingot.runtime import materialize


def compute_product_performance(star: StarSchema) -> DataFrame:
    """Compute units, revenue, category share and category rank per product name. Ties share a rank."""
    product_totals = materialize(
        star.with_product(star.yearly_product_sales())
        .groupBy("category", "product")
        .agg(count_distinct("product_code").alias("product_codes"), *sales_measures())
    )
    rank_keys = ["category", "revenue_inr"]
    tie_count = col("count")
    revenue = col("revenue_inr")
    revenue_ranks = running_sums(
        product_totals.groupBy(*rank_keys).count(),
        ["category"],
        [revenue.desc()],
        ranked=tie_count,
        earned=tie_count * revenue,
    ).select(
        *rank_keys,
        try_divide(revenue, "earned_total").alias("category_share"),
        (col("ranked") - tie_count + 1).alias("category_rank"),
    )
    return lookup(product_totals, revenue_ranks, rank_keys, null_matches=True)


def find_best_sellers(star: StarSchema, limit: int = 5) -> DataFrame:
    """Return the top `limit` product variants by revenue for each division and year."""
    sales = star.with_product(star.yearly_product_sales()).dropna(
        subset=["year", "division"]
    )
    totals = sales.withColumns(
        {
            "units": zeroifnull("sold_quantity"),
            "revenue_inr": zeroifnull("total_amount_inr"),
        }
    )
    top_variants = top_per_group(
        totals, ["year", "division"], [desc("revenue_inr"), asc("product_code")], limit
    )
    return top_variants.select(
        "year",
        "division",
        "position",
        "product_code",
        "product",
        "variant",
        "units",
        "revenue_inr",
    )


def build_monthly_series(star: StarSchema) -> DataFrame:
    """Return a row for every product and month in the reporting period, with year-to-date and prior-year revenue."""
    sales = star.with_month(star.product_sales(col("date")), "inner")
    map_entry = struct("date", struct("sold_quantity", "total_amount_inr"))
    # Collect each product's monthly sales into one small map, so missing months are only filled after the last shuffle.
    sales_maps = sales.groupBy("product_code").agg(
        map_from_entries(collect_list(map_entry)).alias("by_month")
    )
    all_products = (
        star.read("dim_products")
        .select("product_code")
        .join(sales_maps, "product_code", "left")
    )

    month = col("month_start_date")
    month_sales = try_element_at("by_month", month)
    series = (
        all_products.repartition("product_code")
        .withColumn("months", star.read("dim_date").agg(collect_list(month)).scalar())
        .withColumn("month_start_date", explode("months"))
        .select(
            "product_code",
            month,
            zeroifnull(month_sales["sold_quantity"]).alias("units"),
            zeroifnull(month_sales["total_amount_inr"]).alias("revenue_inr"),
        )
    )
    ytd_window = Window.partitionBy("product_code", F.year(month)).orderBy(month)
    return series.withColumns(
        {
            "ytd_revenue_inr": F.sum("revenue_inr").over(ytd_window),
            "prior_year_revenue_inr": lag("revenue_inr", 12).over(
                Window.partitionBy("product_code").orderBy(month)
            ),
        }
    )


def compute_revenue_bridge(star: StarSchema, base_year: int, year: int) -> DataFrame:
    """Split each product's revenue change between two years into a volume effect and a price effect."""

    def get_value_for_year(target_year: int, column: str) -> Column:
        return when(col("year") == target_year, col(column))

    prices = (
        star.read("dim_gross_price")
        .groupBy("product_code")
        .agg(
            F.max(get_value_for_year(base_year, "price_inr")).alias("old"),
            F.max(get_value_for_year(year, "price_inr")).alias("new"),
        )
        .dropna()
    )
    in_base_year, in_report_year = (
        col("date").between(date(y, 1, 1), date(y, 12, 31)) for y in (base_year, year)
    )
    volumes = (
        star.facts.filter(in_base_year | in_report_year)
        .withColumn("year", F.year("date"))
        .groupBy("product_code")
        .agg(
            *(
                total(get_value_for_year(y, "sold_quantity")).alias(f"units_{y}")
                for y in (base_year, year)
            )
        )
    )
    old_units = col(f"units_{base_year}")
    new_units = col(f"units_{year}")
    volume_effect = (new_units - old_units) * col("old")
    price_effect = (col("new") - col("old")) * new_units
    return volumes.join(prices, "product_code").select(
        "product_code",
        old_units,
        new_units,
        volume_effect.alias("volume_effect_inr"),
        price_effect.alias("price_effect_inr"),
        (volume_effect + price_effect).alias("revenue_change_inr"),
    )


def compute_revenue_at_effective_prices(
    orders: DataFrame, prices: DataFrame
) -> DataFrame:
    """Compute monthly revenue per product at both the price as of each order date and the year's latest price."""
    prices = materialize(prices)
    daily_sales = (
        filter_not_null(orders, "order_placement_date")
        .groupBy("product_id", col("order_placement_date").alias("day"))
        .agg(F.sum("order_qty").alias("units"))
    )
    price_history = get_non_imputed_prices(prices).withColumnRenamed("priced_on", "day")
    units = col("units")
    monthly_sales = (
        asof_lookup(
            daily_sales, price_history, ["product_id"], on="day", value="gross_price"
        )
        .groupBy(month_start("day").alias("month"), "product_id")
        .agg(
            total(units).alias("units"),
            total(when(isnull("gross_price"), units)).alias("unpriced_units"),
            total(units * col("gross_price")).alias("revenue_inr"),
        )
    )
    with_join_keys = monthly_sales.withColumns(
        {"product_code": surrogate_key("product_id"), "year": F.year("month")}
    )
    return with_join_keys.join(
        get_latest_prices(prices), ["product_code", "year"], "left"
    ).select(
        *monthly_sales.columns,
        (units * col("price_inr")).alias("yearly_price_revenue_inr"),
    )
