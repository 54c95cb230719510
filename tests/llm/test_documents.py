"""Test that distinct texts are treated as separate documents, even with duplicate or null IDs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5

from ingot.llm.decontamination import find_contamination
from ingot.llm.documents import drop_documents
from ingot.llm.near_duplicates import group_near_duplicates
from ingot.llm.substrings import remove_repeated_passages
from tests.comparison import to_multiset
from tests.llm.corpus import table


@pytest.fixture(scope="module")
def lookalikes(spark) -> tuple[str, str]:
    """Return two single-word texts with a 32-bit hash collision, which is expected among a few hundred thousand texts."""
    texts_df = spark.range(400_000).select(md5(col("id").cast("string")).alias("text"))
    hash_buckets_df = texts_df.groupBy(F.hash("text")).agg(
        F.min("text").alias("one"), F.max("text").alias("other")
    )
    return tuple(
        hash_buckets_df.filter("one != other")
        .select("one", "other")
        .orderBy("one")
        .first()
    )


@pytest.mark.parametrize("doc_id", [None, 7])
def test_texts_with_colliding_hashes_are_not_deduplicated(spark, lookalikes, doc_id):
    docs_df = table(spark, [(doc_id, text) for text in lookalikes])
    assert to_multiset(
        drop_documents(docs_df, lambda df: df.limit(0), distinct=True)
    ) == to_multiset(docs_df)


def test_texts_with_colliding_hashes_each_get_one_independent_result(spark, lookalikes):
    duplicate_text, unique_text = lookalikes
    docs_df = table(
        spark, [(1, duplicate_text), (None, duplicate_text), (None, unique_text)]
    )
    benchmark_df = table(spark, [(1, duplicate_text)], "item_id long, text string")
    results = {
        "NOT kept": group_near_duplicates(docs_df),
        "contaminated": find_contamination(docs_df, benchmark_df),
        "n_removed > 0": remove_repeated_passages(docs_df, window=1),
    }
    for flag_expr, df in results.items():
        assert to_multiset(
            df.filter("doc_id IS NULL").selectExpr("text", flag_expr)
        ) == to_multiset([(duplicate_text, True), (unique_text, False)])
