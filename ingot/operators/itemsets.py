"""Exact, level-wise frequent itemset mining.

As in Eclat (Zaki, 2000), a frequent itemset is represented by the baskets that contain it, and two itemsets that
differ only in their last item are combined by intersecting their baskets. Every step is a join or a count over
(set, basket) rows, so a basket's items are never collected into one row.

Pair generation is quadratic in basket size. However, a frequent itemset occurs in more baskets than the few largest
of either parent, so a pair is not generated in a large basket that ranks among the largest for both itemsets. The
other baskets determine the candidate pairs, and only those candidates are checked against the deferred baskets.

Itemsets and baskets have numeric IDs. Within a level, itemset IDs are assigned in ascending order of support, and an
itemset is only combined with higher IDs, so the most frequent items have the fewest extensions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    try_divide,
)

from ingot.operators.joins import lookup
from ingot.operators.ranking import top_per_group
from ingot.runtime import materialize, estimate_partition_count, task_count

_PAIR_COLUMNS = ["first", "second"]
# Up to this basket size, generating all pairs is cheaper than maintaining lists of deferred baskets.
_LARGE_BASKET_THRESHOLD = 256


def _assign_set_ids(itemsets: DataFrame) -> DataFrame:
    ranked = materialize(itemsets).orderBy("baskets", "items")
    return materialize(ranked.withColumn("set", monotonically_increasing_id()))


def _find_cooccurrences(memberships: DataFrame) -> DataFrame:
    """Return (first, second, basket) for co-occurring sibling itemsets, skipping baskets deferred for both."""
    non_deferred = memberships.filter(isnull("position")).select(
        "parent", "basket", col("set").alias("other")
    )
    pairs = memberships.join(non_deferred, ["basket", "parent"]).filter(
        "position IS NOT NULL OR other < set"
    )
    return pairs.select(least("set", "other"), greatest("set", "other"), "basket").toDF(
        *_PAIR_COLUMNS, "basket"
    )


def _with_pair_values(pairs: DataFrame, values: DataFrame) -> DataFrame:
    """Add first_value and second_value to each pair by looking up its itemsets in the (set, value) rows."""
    for side in _PAIR_COLUMNS:
        pairs = lookup(pairs, values.toDF(side, f"{side}_value"), [side])
    return pairs


def _extend_itemsets(
    itemsets: DataFrame,
    memberships: DataFrame,
    large_baskets: DataFrame,
    min_baskets: int,
) -> tuple[DataFrame, DataFrame]:
    """Extend the frequent k-itemsets and their (parent, set, basket) memberships to size k + 1.

    The memberships omit itemsets without siblings, since those cannot be extended.
    """
    max_deferred = min_baskets * 9 // 10
    large_memberships = lookup(
        memberships.drop("parent"), large_baskets, ["basket"], "inner"
    )
    deferred = materialize(
        top_per_group(
            large_memberships, ["set"], [desc("size"), desc("basket")], max_deferred
        ).drop("size")
    )
    ranked_memberships = lookup(memberships, deferred, ["set", "basket"])

    # Most pairs occur only once or twice, so partial aggregation before the shuffle would waste memory.
    num_partitions = max(
        task_count(memberships.sparkSession), estimate_partition_count(memberships)
    )
    pair_counts = (
        _find_cooccurrences(ranked_memberships)
        .repartition(num_partitions, *_PAIR_COLUMNS)
        .groupBy(*_PAIR_COLUMNS)
        .count()
    )
    candidates = pair_counts.filter(col("count") + max_deferred >= min_baskets)
    shared_baskets = coalesce(array_intersect("first_value", "second_value"), array())
    with_shared = _with_pair_values(
        candidates, deferred.groupBy("set").agg(collect_list("basket"))
    ).withColumn("shared", shared_baskets)
    support_counts = with_shared.select(
        *_PAIR_COLUMNS, "shared", (col("count") + size("shared")).alias("baskets")
    )
    frequent_pairs = _with_pair_values(
        support_counts.filter(col("baskets") >= min_baskets),
        itemsets.select("set", "items"),
    )
    items = sort_array(array_union("first_value", "second_value"))
    next_itemsets = _assign_set_ids(
        frequent_pairs.select(*support_counts.columns, items.alias("items"))
    )

    siblings = materialize(
        lookup(
            next_itemsets,
            next_itemsets.groupBy("first").count().filter("count > 1"),
            ["first"],
            "semi",
        )
    )
    parent_memberships = lookup(
        ranked_memberships,
        siblings.select(explode(array(*_PAIR_COLUMNS)).alias("set")).distinct(),
        ["set"],
        "semi",
    )
    next_memberships = lookup(
        _find_cooccurrences(parent_memberships),
        siblings.select(*_PAIR_COLUMNS, "set"),
        _PAIR_COLUMNS,
        "inner",
    ).select("first", "set", "basket")
    return next_itemsets, next_memberships.union(
        siblings.select("first", "set", explode("shared"))
    ).toDF("parent", "set", "basket")


def find_frequent_itemsets(
    lines: DataFrame, basket_col: str, item_col: str, min_baskets: int
) -> DataFrame:
    """Return (items, baskets, support) for each set of two or more string items in at least `min_baskets` baskets."""
    basket_items = materialize(
        lines.select(col(basket_col).alias("name"), col(item_col).alias("item"))
        .dropna()
        .distinct()
    )
    basket_sizes = basket_items.groupBy("name").agg(count("*").alias("size"))
    baskets = materialize(
        basket_sizes.withColumn("basket", monotonically_increasing_id())
    )
    large_baskets = materialize(
        baskets.filter(col("size") > _LARGE_BASKET_THRESHOLD).drop("name")
    )

    frequent_items = (
        basket_items.groupBy("item")
        .agg(count("*").alias("baskets"))
        .filter(col("baskets") >= min_baskets)
    )
    itemsets = _assign_set_ids(frequent_items.withColumn("items", array("item")))
    occurrences = lookup(
        basket_items, itemsets.select("item", "set"), ["item"], "inner"
    )
    occurrences = lookup(occurrences, baskets.filter("size > 1"), ["name"], "inner")
    memberships = occurrences.select(
        lit(0).cast("bigint").alias("parent"), "set", "basket"
    )
    levels = []
    while (
        not levels
        or not itemsets.groupBy("first").count().filter("count > 1").isEmpty()
    ):
        itemsets, memberships = _extend_itemsets(
            itemsets, materialize(memberships), large_baskets, min_baskets
        )
        levels.append(itemsets.select("items", "baskets"))
    return reduce(DataFrame.union, levels).withColumn(
        "support", try_divide("baskets", lit(baskets.count()))
    )
