"""Table access for reports, audits and models, backed by a warehouse or by Parquet extracts cleaned on read."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ingot.plans.common import read_required
from ingot.plans.customers import clean_customers
from ingot.plans.months import build_month_dimension
from ingot.plans.orders import clean_orders, rejected_orders, get_valid_lines
from ingot.plans.prices import clean_prices
from ingot.plans.products import clean_products, product_codes
from ingot.plans.star import StarSchema
from ingot.settings import DEFAULTS, Settings
from ingot.sources.datasets import read_dataset
from ingot.sources.warehouse import Warehouse


@dataclass(frozen=True)
class Layers:
    """A folder of Parquet extracts, accessed by name as in `layers["raw_orders"]`. Silver is computed on read."""

    spark: SparkSession
    folder: str
    settings: Settings = DEFAULTS

    def __getitem__(self, name: str) -> DataFrame:
        if name == "dim_date":
            return build_month_dimension(self.spark, self.settings)
        return read_dataset(self.spark, self.folder, name)

    def star(self) -> StarSchema:
        return StarSchema(self.__getitem__)

    def customers(self) -> DataFrame:
        return clean_customers(
            self["raw_customers"],
            self["value_maps"],
            self["city_corrections"],
            self.settings,
        )

    def products(self) -> DataFrame:
        return clean_products(self["raw_products"], self["value_maps"], self.settings)

    def product_codes(self) -> DataFrame:
        return product_codes(self["raw_products"], self.settings)

    def prices(self) -> DataFrame:
        return clean_prices(self["raw_prices"], self.product_codes(), self.settings)

    def orders(self) -> DataFrame:
        return clean_orders(self["raw_orders"], self.product_codes(), self.settings)

    def orders_with_repeats(self) -> DataFrame:
        """Return valid lines that may include duplicates. Never costlier than `orders`; use if duplicates are harmless."""
        return get_valid_lines(self["raw_orders"], self.product_codes(), self.settings)

    def rejected_orders(self) -> DataFrame:
        return rejected_orders(self["raw_orders"], self.product_codes(), self.settings)


class StoredLayers(Layers):
    """Layers backed by persisted warehouse tables, so that cleaning is not repeated."""

    def _stored(self, table_name: str) -> DataFrame:
        return read_required(Warehouse(self.spark, self.folder), table_name).drop(
            "origin"
        )

    def __getitem__(self, name: str) -> DataFrame:
        if name.startswith("raw_"):
            return self._stored(f"bronze.{name.removeprefix('raw_')}")
        return self._stored(
            f"gold.{name}" if name.startswith(("dim_", "fact_")) else f"business.{name}"
        )

    def customers(self) -> DataFrame:
        return self._stored("silver.customers")

    def products(self) -> DataFrame:
        return self._stored("silver.products")

    def product_codes(self) -> DataFrame:
        return self.products().select("product_id", "product_code")

    def prices(self) -> DataFrame:
        return self._stored("silver.prices")

    def orders(self) -> DataFrame:
        return self._stored("silver.orders")

    def orders_with_repeats(self) -> DataFrame:
        return self.orders()

    def rejected_orders(self) -> DataFrame:
        return self._stored("review.orders")


Source = str | Layers


def open_layers(
    spark: SparkSession, source: Source, settings: Settings = DEFAULTS
) -> Layers:
    """Open a warehouse or a folder of extracts. An existing `Layers` instance is returned with its own settings."""
    if isinstance(source, Layers):
        return source
    layers_cls = StoredLayers if Warehouse(spark, source).exists() else Layers
    return layers_cls(spark, str(source), settings)
