"""Import CSV tables that need no cleaning: the parent company's star schema and business reference data."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ingot.operators.merge import upsert
from ingot.sources.tables import Cursor
from ingot.sources.warehouse import Warehouse

_TABLE_KEYS = {
    "gold.dim_customers": ("customer_code",),
    "gold.dim_products": ("product_code",),
    "gold.dim_gross_price": ("product_code", "year"),
    "business.value_maps": ("map_name", "raw_value"),
}


def import_table(
    spark: SparkSession, source: str, location: str, table_name: str
) -> None:
    """Import CSV files into a table, failing on any header, record or value that does not match its schema.

    Dimensions and value maps are upserted, which preserves the acquired company's rows. City corrections are
    overwritten. The parent company's historical facts are imported once; later files go through `copy_parent_facts`.
    """
    table = Warehouse(spark, location).table(table_name)
    df = spark.read.csv(
        source,
        table.schema,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
        escape='"',
    )
    if table_name in _TABLE_KEYS:
        upsert(table, df, _TABLE_KEYS[table_name])
    elif table_name == "gold.fact_orders":
        table.append(df, Cursor("import", 1))
    elif table_name == "business.city_corrections":
        table.overwrite(df)
    else:
        raise ValueError(f"{table_name} is written by the loads and cannot be imported")
