"""Brute-force reference implementations used to verify the Spark jobs."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping
from itertools import combinations


def edit_distance(source: str, target: str) -> int:
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
    return row[-1]


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, set[int]]:
    """Map each node to its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = component_by_node[src] | component_by_node[dst]
        component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def shop_clusters(
    shops: Mapping[int, tuple[str | None, str | None]],
) -> list[tuple[int, int, int]]:
    """Cluster shops by comparing all pairs on name and city. Return (code, min code in cluster, cluster size) tuples."""
    valid_shops = [
        (code, name.lower(), city)
        for code, (name, city) in shops.items()
        if None not in (name, city)
    ]
    edges = [
        (code, other_code)
        for (code, name, city), (other_code, other_name, other_city) in combinations(
            valid_shops, 2
        )
        if city == other_city
        and abs(len(name) - len(other_name)) <= 1
        and edit_distance(name, other_name) <= 1
    ]
    return [
        (code, min(cluster), len(cluster))
        for code, cluster in components(shops, edges).items()
    ]


def frequent_itemsets(
    basket_items: Iterable[tuple[str, str]], min_baskets: int
) -> dict[tuple[str, ...], int]:
    """Return support counts for itemsets of two or more items that occur in at least `min_baskets` baskets."""
    baskets_by_item = defaultdict(set)
    for basket, item in basket_items:
        baskets_by_item[item].add(basket)
    baskets_by_item = {
        item: baskets
        for item, baskets in baskets_by_item.items()
        if len(baskets) >= min_baskets
    }
    support_counts, level = {}, {
        (item,): baskets for item, baskets in baskets_by_item.items()
    }
    while level:
        level = {
            (*itemset, item): common_baskets
            for itemset, baskets in level.items()
            for item in baskets_by_item
            if item > itemset[-1]
            and len(common_baskets := baskets & baskets_by_item[item]) >= min_baskets
        }
        support_counts.update(
            {itemset: len(baskets) for itemset, baskets in level.items()}
        )
    return support_counts
