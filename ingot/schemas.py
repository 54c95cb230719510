"""Schema definitions for the CSV exports, Parquet datasets and warehouse tables."""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

CUSTOMER_FIELDS = ("customer_id", "customer_name", "city")
PRODUCT_FIELDS = ("product_name", "product_id", "category")
PRICE_FIELDS = ("product_id", "month", "gross_price")
ORDER_FIELDS = (
    "order_id",
    "order_placement_date",
    "customer_id",
    "product_id",
    "order_qty",
)
FACT_FIELDS = ("date", "product_code", "customer_code", "sold_quantity")

FACT_GRAIN = ("date", "product_code", "customer_code")
ORDER_KEY = ("order_id", "product_id")
ORDER_VALUES = ("order_placement_date", "customer_id", "order_qty")
SILVER_ORDER_COLUMNS = (*ORDER_FIELDS, "file_name", "file_size", "product_code")

# Values of `origin` in the order tables. A backfill overwrites the history rows and preserves the landing rows.
HISTORY = "history"
LANDING = "landing"


def string_columns_ddl(names: Iterable[str]) -> str:
    return ", ".join(f"{name} string" for name in names)


_PROVENANCE = "file_name string, file_size bigint, landed_at timestamp_ntz"
_RAW_ORDER = f"{string_columns_ddl(ORDER_FIELDS)}, {_PROVENANCE}"
_ORDER = "order_id string, order_placement_date date, customer_id bigint, product_id string, order_qty bigint"
_SILVER_ORDER = f"{_ORDER}, {_PROVENANCE}, product_code string, origin string"
_KEYED_ORDER = "order_id string, product_id string, order_placement_date date, customer_id bigint, order_qty bigint"
_FACT = "date date, product_code string, customer_code bigint, sold_quantity bigint"
_DIM_CUSTOMER = "customer_code bigint, customer string, market string, platform string, channel string"
_DIM_PRODUCT = "product_code string, division string, category string, product string, variant string"
_DIM_PRICE = "product_code string, price_inr bigint, year int"
_MONTH = "date_key int, year int, month_name string, month_short_name string, quarter string, year_quarter string"
_VALUE_MAP = "raw_value string, map_name string, mapped_value string"
_CITY_CORRECTION = "customer_id bigint, city string"
_BAD_RECORD = "file_name string, record string, reason string, fields array<string>"
_REASONS = "reject_reasons array<string>"

DATASETS = {
    "raw_customers": string_columns_ddl(CUSTOMER_FIELDS),
    "raw_products": string_columns_ddl(PRODUCT_FIELDS),
    "raw_prices": string_columns_ddl(PRICE_FIELDS),
    "raw_orders": _RAW_ORDER,
    "raw_parent_facts": f"{string_columns_ddl(FACT_FIELDS)}, file_name string",
    "landing_files": "file_name string, landed_at timestamp_ntz, content string",
    "value_maps": _VALUE_MAP,
    "city_corrections": _CITY_CORRECTION,
    "dim_customers": _DIM_CUSTOMER,
    "dim_products": _DIM_PRODUCT,
    "dim_gross_price": _DIM_PRICE,
    "fact_orders": _FACT,
}


class TableSpec(NamedTuple):
    """A table's DDL schema and optional partition column."""

    columns: str
    partition_by: str | None = None


TABLES = {
    # Reference data maintained by the business.
    "business.value_maps": TableSpec(_VALUE_MAP),
    "business.city_corrections": TableSpec(_CITY_CORRECTION),
    # Raw rows, with all source columns stored as strings.
    "bronze.customers": TableSpec(string_columns_ddl(CUSTOMER_FIELDS)),
    "bronze.products": TableSpec(string_columns_ddl(PRODUCT_FIELDS)),
    "bronze.prices": TableSpec(string_columns_ddl(PRICE_FIELDS)),
    "bronze.orders": TableSpec(f"{_RAW_ORDER}, origin string", "origin"),
    "bronze.first_seen_orders": TableSpec(string_columns_ddl(ORDER_FIELDS)),
    # Cleaned and typed rows.
    "silver.customers": TableSpec(
        "customer_code bigint, shop_name string, city string, customer_name string, "
        "market string, platform string, channel string"
    ),
    "silver.products": TableSpec(
        "product_id string, product_code string, product_name string, variant string, "
        "category string, division string"
    ),
    "silver.prices": TableSpec(
        "product_code string, product_id string, month date, gross_price bigint, price_imputed boolean"
    ),
    "silver.orders": TableSpec(_SILVER_ORDER, "origin"),
    "silver.latest_orders": TableSpec(
        f"{_KEYED_ORDER}, file_name string, landed_at timestamp_ntz, bucket int",
        "bucket",
    ),
    "silver.order_changes": TableSpec(
        f"version date, change_type string, {_KEYED_ORDER}, recording int, sign int",
        "version",
    ),
    # The acquired company's data, conformed to the parent company's schemas.
    "gold.acquired_customers": TableSpec(_DIM_CUSTOMER),
    "gold.acquired_products": TableSpec(_DIM_PRODUCT),
    "gold.acquired_prices": TableSpec(_DIM_PRICE),
    "gold.monthly_orders": TableSpec(f"{_FACT}, new_lines bigint", "date"),
    "gold.corrected_monthly_orders": TableSpec(f"{_FACT}, order_lines bigint", "date"),
    "gold.live_monthly_orders": TableSpec(_FACT, "date"),
    # The combined star schema for both companies, and the dashboard tables derived from it.
    "gold.dim_customers": TableSpec(_DIM_CUSTOMER),
    "gold.dim_products": TableSpec(_DIM_PRODUCT),
    "gold.dim_gross_price": TableSpec(_DIM_PRICE),
    "gold.dim_date": TableSpec(f"month_start_date date, {_MONTH}"),
    "gold.fact_orders": TableSpec(_FACT, "date"),
    "gold.customer_code_map": TableSpec("retired_code bigint, customer_code bigint"),
    "gold.dashboard_rows": TableSpec(
        f"date date, product_code string, customer_code bigint, {_MONTH}, customer string, market string, "
        "platform string, channel string, division string, category string, product string, variant string, "
        "sold_quantity bigint, price_inr bigint, total_amount_inr bigint",
        "date",
    ),
    "gold.dashboard_subtotals": TableSpec(
        "by_quarter boolean, by_division boolean, by_channel boolean, year_quarter string, "
        "division string, channel string, units bigint, revenue_inr bigint, customers bigint"
    ),
    "gold.live_division_revenue": TableSpec(
        "month date, division string, fact_rows bigint, units bigint, revenue_inr bigint"
    ),
    # Rows flagged for business review.
    "review.customers": TableSpec(
        f"{string_columns_ddl(CUSTOMER_FIELDS)}, reason string"
    ),
    "review.products": TableSpec(
        f"{string_columns_ddl(PRODUCT_FIELDS)}, reason string"
    ),
    "review.prices": TableSpec(f"{string_columns_ddl(PRICE_FIELDS)}, reason string"),
    "review.customers_without_city": TableSpec(
        "customer_code bigint, shop_name string"
    ),
    "review.orders": TableSpec(f"{_RAW_ORDER}, origin string, {_REASONS}", "origin"),
    "review.recovered_orders": TableSpec(
        f"{_RAW_ORDER}, origin string, {_REASONS}, product_code string, new_customer_id bigint, new_order_qty bigint"
    ),
    "review.withdrawn_orders": TableSpec(_SILVER_ORDER),
    "review.latest_orders": TableSpec(
        f"{_RAW_ORDER}, {_REASONS}, bucket int", "bucket"
    ),
    "review.moved_facts": TableSpec(f"{_FACT}, retired_code bigint"),
    "review.parent_facts": TableSpec(
        f"{string_columns_ddl(FACT_FIELDS)}, file_name string, {_REASONS}"
    ),
    "review.missing_attributes": TableSpec(
        "attribute string, entity_id string, name string, category string, order_lines bigint, units bigint"
    ),
    "review.daily_quality": TableSpec(
        "landed_on date, row_count bigint, bad_order_id bigint, bad_product_id bigint, "
        "bad_customer_id bigint, bad_order_qty bigint, rejected_rows bigint, alert boolean"
    ),
    # CSV lines with the wrong number of fields.
    "bad_records.customers": TableSpec(_BAD_RECORD),
    "bad_records.products": TableSpec(_BAD_RECORD),
    "bad_records.prices": TableSpec(_BAD_RECORD),
    "bad_records.order_history": TableSpec(_BAD_RECORD),
    "bad_records.landed_orders": TableSpec(_BAD_RECORD),
    "bad_records.parent_facts": TableSpec(_BAD_RECORD),
    # Control tables tracking which files have been ingested and which totals have been merged into the fact table.
    "control.landed_files": TableSpec(
        f"{_PROVENANCE}, modified_at timestamp_ntz, header string, content_hash bigint, accepted boolean"
    ),
    "control.parent_files": TableSpec(_PROVENANCE),
    "control.withdrawn_files": TableSpec("file_name string"),
    "control.archive_manifest": TableSpec(
        f"{_PROVENANCE}, checksum string, duplicate_of string, delivered_as string, run int"
    ),
    "control.fact_bookings": TableSpec(f"{_FACT}, offers bigint, fact_rows bigint"),
}
