"""Test shard assignment against a partition tree built in plain Python."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from itertools import accumulate

from ingot.llm.sharding import assign_shards, write_shards
from tests.comparison import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    passthrough_columns_preserved,
    generate_text,
    table,
    with_conflicting_columns,
)


def group_by_shard(rows: list) -> dict[int, list]:
    shards = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.slot):
        shards[row.shard].append(row)
    assert all(
        [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return shards


def test_splits_at_weighted_median_of_widest_dimension(spark):
    rng = random.Random(3)
    texts = [generate_text(seed, rng.randint(2, 40)) for seed in range(600)]
    documents = [
        (doc_id, text, rng.random(), rng.gauss(0, 50))
        for doc_id, text in enumerate(texts)
    ]
    sizes = [len(text.encode()) + 1 for text in texts]

    def compute_range(node: list, axis: int) -> float:
        return max(row[axis] for row in node) - min(row[axis] for row in node)

    def build_leaves(node: list, num_shards: int) -> list[list[int]]:
        if num_shards == 1:
            return [sorted(row[0] for row in node)]
        axis = max(
            (2, 3),
            key=lambda axis: compute_range(node, axis) / compute_range(documents, axis),
        )
        node = sorted(node, key=lambda row: row[axis])
        weights = [sizes[row[0]] for row in node]
        num_left_shards = num_shards // 2
        split_index = sum(
            (end - size / 2) / sum(weights) < num_left_shards / num_shards
            for end, size in zip(accumulate(weights), weights)
        )
        return build_leaves(node[:split_index], num_left_shards) + build_leaves(
            node[split_index:], num_shards - num_left_shards
        )

    docs_df = table(spark, documents, "doc_id long, text string, x double, y double")
    shards = group_by_shard(
        assign_shards(docs_df, ["x", "y"], target_bytes=sum(sizes) // 5 + 1).collect()
    )
    assert [
        [row.doc_id for row in shards[shard]] for shard in range(len(shards))
    ] == build_leaves(documents, 5)
    assert all(
        abs(sum(row.size for row in shard_rows) - sum(sizes) / 5) < max(sizes)
        for shard_rows in shards.values()
    )


def test_splits_skewed_source_and_large_duplicate_group_but_not_small_group(spark):
    texts = [
        *[generate_text("huge", 10)] * 400,
        *[generate_text("small", 10)] * 5,
        *(generate_text(seed, 10) for seed in range(595)),
    ]
    documents = [
        (doc_id, text, "hot" if doc_id % 3 else str(doc_id % 7))
        for doc_id, text in enumerate(texts)
    ]
    docs_df = table(spark, documents, "doc_id long, text string, source string")
    rows = assign_shards(docs_df, ["source"], shards=4).collect()
    sizes = [
        sum(row.size for row in shard_rows)
        for shard_rows in group_by_shard(rows).values()
    ]
    assert len(sizes) == 4 and max(sizes) < 1.03 * min(sizes)
    assert (
        len({row.shard for row in rows if row.text == generate_text("small", 10)}) == 1
    )


def test_edge_case_rows_are_assigned_slots_and_written(spark, tmp_path):
    scores = [None, math.nan, math.inf, -1.0, 2.0] * 2
    documents = [(*row, None, score) for row, score in zip(EDGE_CASE_DOCUMENTS, scores)]
    docs_df = with_conflicting_columns(
        table(spark, documents, "doc_id long, text string, lang string, score double"),
        "shard",
        "size",
    )
    write_shards(
        assign_shards(docs_df, ["lang", "score"], shards=2), str(tmp_path / "shards")
    )
    rows = spark.read.parquet(str(tmp_path / "shards")).collect()
    expected = [
        (doc_id, len((text or "").encode()) + 1) for doc_id, text in EDGE_CASE_DOCUMENTS
    ]
    assert to_multiset((row.doc_id, row.size) for row in rows) == to_multiset(expected)
    assert group_by_shard(rows).keys() == {0, 1} and passthrough_columns_preserved(rows)


def test_empty_table(spark):
    assert assign_shards(table(spark, []), ["doc_id"], shards=2).collect() == []
