"""Star schema access for jobs that pre-aggregate facts and join only the dimensions they need."""

from __future__ import annotations

from collections.abc import Callable
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, explode_outer, struct, trunc, year

from ingot.functions.numbers import total
from ingot.operators.joins import lookup
from ingot.runtime import materialize


class StarSchema:
    """The fact table and its four dimensions.

    The `with_` methods join a dimension's attributes to fact rows or their aggregates. By default they never
    drop or duplicate rows: a null or unmatched join key yields null attributes.
    """

    def __init__(self, read_table: Callable[[str], DataFrame]):
        """`read_table` returns a gold table by name, such as 'dim_products'. It is called once per table used."""
        self.read = cache(read_table)

    @property
    def facts(self) -> DataFrame:
        return self.read("fact_orders")

    def with_month(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join the month dimension. An inner join keeps only rows dated on a month start in the reporting period."""
        months = self.read("dim_date").withColumnRenamed("month_start_date", "date")
        if how == "inner" and (
            month_starts := [row.date for row in months.select("date").collect()]
        ):
            # Unlike the join, a range predicate is pushed down to the fact table scan.
            df = df.filter(col("date").between(min(month_starts), max(month_starts)))
        return lookup(df, months, ["date"], how)

    def with_customer(self, df: DataFrame) -> DataFrame:
        return lookup(df, self.read("dim_customers"), ["customer_code"])

    def with_product(self, df: DataFrame) -> DataFrame:
        return lookup(df, self.read("dim_products"), ["product_code"])

    def with_amount(self, df: DataFrame) -> DataFrame:
        """Add the product's price_inr for the year of `date`, and total_amount_inr (sold_quantity * price_inr)."""
        prices = self.read("dim_gross_price").withColumnRenamed("year", "_price_year")
        priced = lookup(
            df.withColumn("_price_year", year("date")),
            prices,
            ["product_code", "_price_year"],
        )
        amount = col("sold_quantity") * col("price_inr")
        return priced.withColumn("total_amount_inr", amount).drop("_price_year")

    @cached_property
    def _priced_products(self) -> DataFrame:
        yearly_prices = collect_list(struct("year", "price_inr")).alias("_prices")
        prices = self.read("dim_gross_price").groupBy("product_code").agg(yearly_prices)
        return materialize(
            self.read("dim_products").join(prices, "product_code", "full")
        )

    def with_priced_product(self, df: DataFrame) -> DataFrame:
        """Combine `with_amount` and `with_product` in a single join, so wide rows are shuffled at most once."""
        enriched = lookup(df, self._priced_products, ["product_code"])
        prices_for_year = F.filter(
            "_prices", lambda price: price["year"] == year("date")
        )
        priced = enriched.withColumn(
            "price_inr", explode_outer(prices_for_year["price_inr"])
        ).drop("_prices")
        return priced.withColumn(
            "total_amount_inr", col("sold_quantity") * col("price_inr")
        )

    def product_sales(self, period: Column) -> DataFrame:
        """Return units and revenue per product and `period`, which must be a date in the same year as the fact.

        A product has one price per year, so aggregating before the join gives the same amounts from far fewer
        rows and avoids skew on hot product keys.
        """
        grouped = self.facts.groupBy(period.alias("date"), "product_code")
        return self.with_amount(
            grouped.agg(F.sum("sold_quantity").alias("sold_quantity"))
        )

    def yearly_product_sales(self) -> DataFrame:
        return self.product_sales(trunc("date", "year")).withColumn(
            "year", year("date")
        )


def sales_measures() -> list[Column]:
    """Return the units and revenue aggregates shared by all dashboards."""
    return [
        total("sold_quantity").alias("units"),
        total("total_amount_inr").alias("revenue_inr"),
    ]
