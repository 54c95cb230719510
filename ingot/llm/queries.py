"""Queries that run each operator with production parameters on the `<name>.parquet` tables in a corpus directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    log2,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
    when,
)

from ingot.llm.chat import format_conversations
from ingot.llm.decontamination import find_contamination
from ingot.llm.documents import text_or_empty
from ingot.llm.identifiers import IDENTIFIER_KINDS
from ingot.llm.licenses import scan_licenses
from ingot.llm.mixing import mix_to_targets, vocabulary_topic
from ingot.llm.near_duplicates import group_near_duplicates
from ingot.llm.personal_data import sanitise
from ingot.llm.quality import apply_quality_model, learn_quality_model
from ingot.llm.sharding import assign_shards, stored_bytes
from ingot.llm.substrings import remove_repeated_passages
from ingot.llm.url_filter import ALLOW, BLOCK, Rule, judge_urls, create_rule_table
from ingot.sources.datasets import dataset_path

SHARDS = 16
TOPICS = 8

# Smoothing exponents for the observed token proportions: sources are smoothed most, topics least.
MIXTURE = {"source": 0.5, "lang": 0.7, "topic": 0.9}
MIXTURE_SHARE = 0.5

# Explicit site allow/block rules, and keywords that block a host when no site rule matches.
SITE_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)
BLOCKED_HOST_WORDS = ("casino", "poker", "porn", "xxx", "viagra", "pills")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(dataset_path(data_dir, name))


def shard_documents(docs: DataFrame) -> DataFrame:
    """Shard documents by language, source and log-scaled size."""
    return assign_shards(docs, ["lang", "source", log2(stored_bytes())], shards=SHARDS)


def mix_documents(docs: DataFrame) -> DataFrame:
    """Sample half of the tokens, reweighted by source, language and a vocabulary-derived topic."""
    return mix_to_targets(
        docs.withColumn("topic", vocabulary_topic(TOPICS)),
        MIXTURE,
        keep_share=MIXTURE_SHARE,
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text checksum and its shard and slot across 16 size-balanced shards."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "text_crc32", crc32(text_or_empty())
    )
    return shard_documents(docs).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed, with the matching site `rule` or fallback `word_rule`."""
    host_patterns = ("{}.*", "{}-*", "*-{}.*", "*-{}-*")
    word_rules = (
        Rule(BLOCK, pattern.format(word), priority=-1)
        for word in BLOCKED_HOST_WORDS
        for pattern in host_patterns
    )
    evaluated = judge_urls(
        read_table(spark, data_dir, "pages"),
        create_rule_table(spark, [*SITE_RULES, *word_rules]),
    )
    site_rule, word_rule = (
        when(col("priority") == priority, col("rule")) for priority in (0, -1)
    )
    return evaluated.select(
        "page_id",
        "host",
        "path",
        site_rule.alias("rule"),
        "verdict",
        word_rule.alias("word_rule"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence and all licences it mentions."""
    scanned = scan_licenses(read_table(spark, data_dir, "documents"))
    licenses = array_join(sort_array("findings.license"), ",")
    return scanned.select(
        "doc_id", "license", "family", "dice", licenses.alias("licenses")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated sampling probability and whether it was sampled."""
    mixed = mix_documents(read_table(spark, data_dir, "documents"))
    is_sampled = (col("copies") > 0).alias("kept")
    return mixed.select(
        "doc_id", *MIXTURE, "n_tokens", col("rate").alias("probability"), is_sampled
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each conversation's roles and format it as training text."""
    chats = format_conversations(read_table(spark, data_dir, "conversations"))
    spans = transform(
        "assistant_spans", lambda span: concat_ws(":", span.start, span.end)
    )
    return chats.withColumns(
        {"roles": array_join("roles", ","), "assistant_spans": array_join(spans, ",")}
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.85."""
    grouped = group_near_duplicates(
        read_table(spark, data_dir, "documents"), threshold=0.85
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the base and learned rules."""
    docs = read_table(spark, data_dir, "documents")
    evaluated = apply_quality_model(
        docs, learn_quality_model(docs, read_table(spark, data_dir, "labels"))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and hash the matching item ids."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids, 256).alias("items_sha256"),
        "contaminated",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that duplicate an earlier 20-word passage, and hash the retained words."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    retained_words = trim(regexp_replace("kept_text", r"\s{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2(retained_words, 256).alias("kept_sha256")
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spans of each document's direct identifiers and of the terms that disclose them."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return sanitise(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ),
        sha2(format_spans(filter_spans(*IDENTIFIER_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
