"""Cross-sell recommendations: popular products in a customer's peer group that the customer has not bought yet.

Peer groups come from one iteration of label propagation over the purchases, so the cost scales with the number
of purchases. No step cross joins customers with products or self-joins a customer's products.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bool_or,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    isnull,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from ingot.operators.dedup import max_row_per_key
from ingot.operators.joins import lookup
from ingot.operators.ranking import running_sums, top_per_group
from ingot.runtime import materialize, repartition_for_parallelism

_PAGE_SIZE = 100


def _assign_peer_groups(purchases: DataFrame) -> DataFrame:
    """Return (customer_code, peers, owned): each customer's peer group and number of distinct products bought.

    Each customer is first labelled with their most frequently bought product. Each product then takes the most
    common label among its buyers, and each customer takes the label that covers the most of their purchases.
    """
    buyer_counts = purchases.groupBy("product_code").agg(F.count("*").alias("buyers"))
    initial_groups = max_row_per_key(
        lookup(purchases, buyer_counts, ["product_code"]),
        ["customer_code"],
        by=["purchases", "buyers"],
    ).select("customer_code", col("product_code").alias("peers"))

    votes = (
        lookup(purchases, initial_groups, ["customer_code"])
        .groupBy("product_code", "peers")
        .count()
    )
    product_groups = max_row_per_key(votes, ["product_code"], by=["count"]).drop(
        "count"
    )

    affinities = (
        lookup(purchases, product_groups, ["product_code"])
        .groupBy("customer_code", "peers")
        .agg(F.sum("purchases").alias("purchases"), F.count("*").alias("products"))
    )
    customer_groups = max_row_per_key(
        affinities, ["customer_code"], by=["purchases"], owned=F.sum("products")
    )
    return customer_groups.select("customer_code", "peers", "owned")


def _paginate_product_rankings(purchases: DataFrame, groups: DataFrame) -> DataFrame:
    """Rank each group's products by buyer count and paginate them. Null `peers` marks the global ranking."""
    buyer_counts = (
        lookup(purchases, groups, ["customer_code"])
        .groupingSets(
            [["peers", "product_code"], ["product_code"]], "peers", "product_code"
        )
        .count()
    )
    ranked = running_sums(
        buyer_counts, ["peers"], [desc("count"), asc("product_code")], rank=lit(1)
    )
    sorted_products = sort_array(collect_list(struct("rank", "product_code")))[
        "product_code"
    ]
    pages = ranked.groupBy("peers", ceil(col("rank") / _PAGE_SIZE).alias("page"))
    return pages.agg(
        sorted_products.alias("products"), F.max("rank_total").alias("chart_size")
    )


def _generate_candidates(groups: DataFrame, pages: DataFrame, count: int) -> DataFrame:
    """Return the top (customer_code, product_code, rank) candidates for each customer.

    Candidates come from the peer group's ranking, followed by the global ranking if that is too short. For a
    customer who bought n products, the top n + count entries are enough to find `count` new ones.
    """
    depth = col("owned") + count
    page_offset = (col("page") - 1) * _PAGE_SIZE
    ranking_keys = when(col("chart_size") >= depth, array("peers")).otherwise(
        array("peers", lit(None))
    )
    required_pages = (
        lookup(
            groups, pages.filter("page = 1").select("peers", "chart_size"), ["peers"]
        )
        .withColumn("peers", explode(ranking_keys))
        .withColumn("page", explode(sequence(lit(1), ceil(depth / _PAGE_SIZE))))
    )
    # Include the page in the partition key to avoid skew from customers with very many products.
    required_pages = repartition_for_parallelism(
        required_pages, "customer_code", "page"
    )
    fallback_offset = when(isnull("peers"), col("chart_size")).otherwise(0)
    return (
        lookup(
            required_pages,
            pages.drop("chart_size"),
            ["peers", "page"],
            null_matches=True,
        )
        .select(
            "*",
            posexplode(F.slice("products", 1, depth - page_offset)).alias(
                "line", "product_code"
            ),
        )
        .groupBy("customer_code", "product_code")
        .agg(F.min(fallback_offset + page_offset + col("line")).alias("rank"))
    )


def recommend_products(facts: DataFrame, cutoff: date, count: int = 10) -> DataFrame:
    """Recommend `count` new products to each customer with purchases before `cutoff`, training only on that period.

    Falls back to the global ranking when the peer group's ranking is exhausted. `bought_later` indicates whether
    the customer bought the product on or after `cutoff`.
    """
    before_cutoff = col("date") < cutoff
    keys = ["customer_code", "product_code"]
    history = materialize(
        facts.dropna()
        .filter("sold_quantity > 0")
        .groupBy(*keys)
        .agg(
            count_if(before_cutoff).alias("purchases"),
            bool_or(~before_cutoff).alias("bought_later"),
        )
    )
    purchases = history.filter("purchases > 0").drop("bought_later")
    groups = materialize(_assign_peer_groups(purchases))
    candidates = _generate_candidates(
        groups, materialize(_paginate_product_rankings(purchases, groups)), count
    )
    unpurchased = candidates.join(history, keys, "left").filter(
        zeroifnull("purchases") == 0
    )
    recommendations = top_per_group(
        unpurchased, ["customer_code"], [asc("rank")], count
    )
    return recommendations.select(
        "customer_code", "position", "product_code", "bought_later"
    ).fillna(False)
