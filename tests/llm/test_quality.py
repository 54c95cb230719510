"""Test text statistics against a Python reference and learned rules on held-out labels. Junk texts are synthetic."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql.functions import avg, col, expr, when

from ingot.llm.decision_list import Condition, learn_rules
from ingot.llm.quality import QualityModel, apply_quality_model, learn_quality_model
from ingot.llm.queries import read_table
from tests.comparison import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    passthrough_columns_preserved,
    generate_text,
    split,
    table,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int, toxic int"


def base_statistics(text: str | None) -> tuple:
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def test_statistics_and_base_rules_on_boundaries_and_edge_cases(spark):
    repeated_phrase = generate_text("refrain", 15)
    rng = random.Random(3)
    texts = [
        generate_text(1, 49),
        generate_text(1, 50),
        f"{repeated_phrase} {generate_text(2, 30)} {repeated_phrase}",
        f"{repeated_phrase} {generate_text(2, 29)} {repeated_phrase}",
        "a b\n\n \na b\na b \na b\r\n \n<b>#1</b> & 50% | $*",
        "go go go",
        "go " * 100_000,
        *(" ".join(rng.choices("abc", k=rng.randrange(40))) for _ in range(30)),
    ]
    documents = [*enumerate(texts), *EDGE_CASE_DOCUMENTS]
    rows = apply_quality_model(
        with_conflicting_columns(table(spark, documents), "n_words", "kept"),
        QualityModel(),
    ).collect()
    columns = (
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    expected = [(doc_id, *base_statistics(text)) for doc_id, text in documents]
    assert to_multiset([row[name] for name in columns] for row in rows) == to_multiset(
        expected
    )
    assert all(
        row.kept != row.base_failed for row in rows
    ) and passthrough_columns_preserved(rows)


def test_reports_first_matching_rule(spark):
    is_long = Condition("n_words", True, 60)
    is_mostly_uppercase = Condition("capital_share", True, 0.5)
    model = QualityModel(
        [
            (is_long, is_mostly_uppercase),
            (Condition("n_flagged_words", True, 0),),
            (is_mostly_uppercase,),
        ],
        ["fiddlesticks"],
    )
    texts = [
        generate_text(1, 70).upper(),
        generate_text(1, 55).upper(),
        f"{generate_text(1, 55).upper()} Fiddlesticks!",
        generate_text(1, 70),
    ]
    result_df = apply_quality_model(table(spark, enumerate(texts)), model).select(
        "doc_id", "rule", "kept"
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, "n_words > 60 and capital_share > 0.5", False),
        (1, "capital_share > 0.5", False),
        (2, "n_flagged_words > 0", False),
        (3, None, True),
    ]


def test_learns_conjunction_and_second_rule_despite_label_noise():
    rng = random.Random(1)
    features = {
        name: [rng.random() for _ in range(3000)] for name in ("a", "b", "c", "noise")
    }
    true_labels = [
        a > 0.6 and b <= 0.5 or c > 0.9
        for a, b, c in zip(features["a"], features["b"], features["c"])
    ]
    train_features = {name: values[:2000] for name, values in features.items()}
    rules = learn_rules(
        train_features, [label != (rng.random() < 0.02) for label in true_labels[:2000]]
    )

    def predict(index: int) -> bool:
        return any(
            all(
                (features[name][index] > threshold) == above
                for name, above, threshold in rule
            )
            for rule in rules
        )

    assert len(rules) <= 4
    assert (
        sum(predict(index) == true_labels[index] for index in range(2000, 3000)) >= 975
    )


def test_learns_no_rules_from_single_class_or_empty_input():
    assert (
        learn_rules({"a": [1, 2, 3]}, [False] * 3)
        == learn_rules({"a": [1, 2, 3]}, [True] * 3)
        == []
    )
    assert learn_rules({"a": []}, []) == []


def test_learned_rules_generalize_to_held_out_labels(spark, folders):
    docs_df, labels_df = (
        read_table(spark, folders["large"], name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 4 == 0
    result_df = apply_quality_model(
        docs_df, learn_quality_model(docs_df, labels_df.filter(~is_held_out))
    ).filter("NOT base_failed")
    label_class = (
        when(col("quality") == 0, "junk")
        .when(col("toxic") == 1, "toxic")
        .otherwise("clean")
    )
    keep_rates = dict(
        result_df.join(labels_df.filter(is_held_out), "doc_id")
        .groupBy(label_class)
        .agg(avg(expr("int(kept)")))
        .collect()
    )
    assert (
        keep_rates["clean"] >= 0.98
        and keep_rates["junk"] <= 0.1
        and keep_rates["toxic"] <= 0.1
    )


def test_held_out_toxic_texts_are_rejected_in_every_language(spark, folders):
    docs_df, labels_df = (
        read_table(spark, folders["large"], name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 4 == 0
    toxic_df = docs_df.join(
        labels_df.filter(is_held_out).filter("toxic = 1 AND quality = 1"), "doc_id"
    )
    result_df = apply_quality_model(
        toxic_df, learn_quality_model(docs_df, labels_df.filter(~is_held_out))
    ).filter("NOT base_failed")
    recall = dict(result_df.groupBy("lang").agg(avg(expr("int(NOT kept)"))).collect())
    assert recall.keys() == {"de", "en", "es", "fr"} and min(recall.values()) >= 0.8


def test_edge_case_labels_and_empty_tables_produce_no_rules(spark):
    labels_df = table(
        spark,
        [(None, 0, 1), (9001, 0, None), (9006, None, None), (9006, 1, 0), (404, 0, 0)],
        LABEL_SCHEMA,
    )
    assert learn_quality_model(table(spark, EDGE_CASE_DOCUMENTS), labels_df).rules == []
    model = learn_quality_model(table(spark, []), table(spark, [], LABEL_SCHEMA))
    assert (
        model.rules == []
        and apply_quality_model(table(spark, []), model).collect() == []
    )
