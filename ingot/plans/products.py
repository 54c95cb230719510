"""Load the acquired company's product export into the parent company's product dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, initcap, trim, when

from ingot.functions.text import (
    bracketed_part,
    matches,
    replace_all,
    surrogate_key,
    tidy,
    without_bracketed_part,
)
from ingot.operators.bitmaps import with_membership
from ingot.operators.dedup import min_row_per_key
from ingot.operators.joins import lookup, translate
from ingot.operators.merge import upsert
from ingot.operators.validate import get_invalid_id_rows
from ingot.plans.common import dictionary, ingest_export, read_required
from ingot.runtime import run_in_parallel, is_large
from ingot.settings import DEFAULTS, Settings
from ingot.sources.warehouse import Warehouse

# All ids matching this pattern fit in a 12.5 MB bitmap.
_EIGHT_DIGITS = r"\d{8}"


def has_valid_product_id(settings: Settings) -> Column:
    """Check whether a raw product, price or order row has a well-formed product_id."""
    return matches(trim("product_id"), settings.product_id_pattern)


def get_rejected_products(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    return get_invalid_id_rows(raw, "product_id", has_valid_product_id(settings))


def product_codes(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the product_id and product_code of silver products, for jobs that need only the keys."""
    ids = (
        raw.filter(has_valid_product_id(settings))
        .select(trim("product_id").alias("product_id"))
        .distinct()
    )
    return ids.withColumn("product_code", surrogate_key("product_id"))


def with_product_code(
    df: DataFrame, products: DataFrame, how: str = "left"
) -> DataFrame:
    """Look up product_code using the trimmed product_id as the join key. The product_id column is unchanged."""
    code_lookup = products.select(
        col("product_id").alias("_trimmed_id"), "product_code"
    )
    with_join_key = df.withColumn("_trimmed_id", trim("product_id"))
    return lookup(with_join_key, code_lookup, ["_trimmed_id"], how).drop("_trimmed_id")


def with_known_product_id(
    df: DataFrame, products: DataFrame, out_col: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """For raw rows with a well-formed product_id, set `out_col` to the trimmed id if it is in `products`, else null.

    Large batch inputs are checked against an exact bitmap of the ids when the id pattern allows it. A join would
    shuffle every row once the product table is too large to broadcast.
    """
    if (
        settings.product_id_pattern != _EIGHT_DIGITS
        or df.isStreaming
        or not is_large(df)
    ):
        ids = products.select("product_id", col("product_id").alias("product_code"))
        return with_product_code(df, ids).withColumnRenamed("product_code", out_col)
    trimmed_id = trim("product_id")
    valid_products = products.filter(has_valid_product_id(settings))
    flagged = with_membership(
        df, valid_products, trimmed_id.try_cast("bigint"), out_col, reused=True
    )
    return flagged.withColumn(out_col, when(col(out_col), trimmed_id))


def get_unknown_product_rows(
    df: DataFrame, products: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the distinct raw rows whose product_id is well-formed but not in `products`."""
    return with_product_code(
        df.filter(has_valid_product_id(settings)), products, "anti"
    ).distinct()


def clean_product_versions(raw: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Clean every export row with a valid id: rename brands, extract the variant, apply title case and fix typos."""

    def normalise_text(text: Column) -> Column:
        return replace_all(initcap(text), settings.typo_fixes)

    name = replace_all(tidy("product_name"), settings.brand_renames)
    return raw.filter(has_valid_product_id(settings)).select(
        trim("product_id").alias("product_id"),
        normalise_text(without_bracketed_part(name)).alias("product_name"),
        bracketed_part(name).alias("variant"),
        normalise_text(tidy("category")).alias("category"),
    )


def clean_products(
    raw: DataFrame, value_maps: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build silver products: one row per product_id, with its surrogate key and its category's division."""
    versions = clean_product_versions(raw, settings)
    deduplicated = min_row_per_key(
        versions, ["product_id"], by=["category", "product_name", "variant"]
    )
    return translate(
        deduplicated, "category", dictionary(value_maps, "division"), into="division"
    ).select(
        "product_id",
        surrogate_key("product_id").alias("product_code"),
        "product_name",
        "variant",
        "category",
        "division",
    )


def as_product_dimension(silver: DataFrame) -> DataFrame:
    return silver.withColumnRenamed("product_name", "product").drop("product_id")


def load_products(
    spark: SparkSession, source: str, location: str, settings: Settings = DEFAULTS
) -> None:
    """Load the product export at `source` into the warehouse at `location`. Run before loading prices or orders.

    Every step is an idempotent overwrite or upsert, so an interrupted load can safely be rerun.
    """
    warehouse = Warehouse(spark, location)
    value_maps = read_required(warehouse, "business.value_maps")
    silver = warehouse.table("silver.products")
    gold = warehouse.table("gold.acquired_products")

    raw = ingest_export(warehouse, "products", source, settings)
    run_in_parallel(
        spark,
        lambda: silver.overwrite(clean_products(raw, value_maps, settings)),
        lambda: warehouse.table("review.products").overwrite(
            get_rejected_products(raw, settings)
        ),
    )
    gold.overwrite(as_product_dimension(silver.read()))
    upsert(warehouse.table("gold.dim_products"), gold.read(), ["product_code"])
