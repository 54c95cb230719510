"""Build training shards from a crawled corpus: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output, and the corpus directory, which contains
`documents.parquet`, `labels.parquet` and `benchmark.parquet`. The first four stages only filter rows and preserve
every input column, regardless of its name. Empty input produces empty output. Null and duplicate
ids follow the conventions of `ingot.llm`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ingot.llm.decontamination import find_contamination
from ingot.llm.documents import drop_documents
from ingot.llm.near_duplicates import group_near_duplicates
from ingot.llm.quality import apply_quality_model, learn_quality_model
from ingot.llm.queries import mix_documents, read_table, shard_documents
from ingot.llm.sharding import sort_by_shard
from ingot.runtime import materialize

_OPERATOR_INPUT_COLUMNS = ("doc_id", "text", "lang", "source")


def _filter_by_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], condition: str
) -> DataFrame:
    """Filter rows on the operator's output. Extra columns are temporarily renamed so it cannot overwrite them."""
    aliases = [
        name if name in _OPERATOR_INPUT_COLUMNS else f"_hidden_{i}"
        for i, name in enumerate(docs.columns)
    ]
    return (
        operator(docs.toDF(*aliases))
        .filter(expr(condition))
        .select(*aliases)
        .toDF(*docs.columns)
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or the rules learned from labels, including null and empty texts."""
    model = learn_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return _filter_by_operator(docs, lambda df: apply_quality_model(df, model), "kept")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group. Texts with no words are all kept."""
    return drop_documents(
        docs, lambda df: group_near_duplicates(df).filter("NOT kept"), distinct=True
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts never match."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    return drop_documents(
        docs, lambda df: find_contamination(df, benchmark).filter("contaminated")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample to the target mix. A null source or language is its own group; texts with no words are dropped."""
    return _filter_by_operator(docs, mix_documents, "copies > 0")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row to a shard. Adds `size`, `shard` and `slot`, overwriting any columns with those names."""
    return sort_by_shard(shard_documents(docs))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each stage's output in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
