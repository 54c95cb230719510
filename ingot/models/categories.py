"""Product category prediction from the words in the product name, using multinomial naive Bayes.

The model consists only of counts, stored as DataFrames so that it scales to any vocabulary size. Subtracting a
product's own counts gives an exact leave-one-out model, so a mislabelled product cannot bias its own prediction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    inline,
    isnotnull,
    lit,
    log,
    lower,
    size,
    split,
    struct,
    when,
)

from ingot.operators.dedup import max_row_per_key
from ingot.operators.joins import lookup
from ingot.runtime import materialize


def _fixed_point_log(value: Column) -> Column:
    """Return log(value) * 1e9 as a bigint. Integer sums are order-independent, so ties break deterministically."""
    return F.round(log(value) * 1e9).cast("bigint")


def predict_categories(
    products: DataFrame, smoothing: float = 0.1, min_labelled: int = 10
) -> DataFrame:
    """Predict a category for every named silver product, training on the other products that have a division."""
    tokenised = materialize(
        products.filter(col("product_name") != "").select(
            "product_id",
            "category",
            "division",
            isnotnull("division").alias("labelled"),
            array_distinct(split(lower("product_name"), " ")).alias("words"),
        )
    )
    candidate = col("category").alias("candidate")
    num_words = size("words")
    occurrences = tokenised.withColumn("word", explode("words"))
    self_count = (col("labelled") & (col("category") == col("candidate"))).cast("int")

    # Base score per category, assuming every word in the name is unseen. The category dictionary bounds the
    # size of the collected list.
    categories = (
        tokenised.filter("labelled")
        .groupBy(candidate, col("division").alias("candidate_division"))
        .agg(count("*").alias("members"), F.sum(num_words).alias("all_words"))
        .agg(when(F.sum("members") >= min_labelled, collect_list(struct("*"))))
    )
    vocab_size = occurrences.agg(count_distinct("word"))
    unseen_word_prob = smoothing / (
        col("all_words") - self_count * num_words + smoothing * vocab_size.scalar()
    )
    base_scores = (
        tokenised.withColumn("categories", categories.scalar())
        .select("*", inline("categories"))
        .filter(col("members") > self_count)
        .withColumn(
            "score",
            _fixed_point_log(col("members") - self_count)
            + num_words * _fixed_point_log(unseen_word_prob),
        )
    )

    # Log-likelihood adjustment for each word that does occur in the category.
    word_counts = occurrences.filter("labelled").groupBy("word", candidate).count()
    word_scores = lookup(occurrences, word_counts, ["word"], "inner").withColumns(
        {
            "score": _fixed_point_log((col("count") - self_count) / smoothing + 1),
            "candidate_division": lit(None),
        }
    )

    product_cols = ["product_id", "category", "labelled"]
    score_cols = ["candidate", "candidate_division", "score"]
    scores = (
        base_scores.select(*product_cols, *score_cols)
        .union(word_scores.select(*product_cols, *score_cols))
        .groupBy(*product_cols, col("candidate").alias("predicted_category"))
        .agg(
            F.max("candidate_division").alias("predicted_division"),
            F.sum("score").alias("score"),
        )
        .filter(isnotnull("predicted_division"))
    )
    predictions = max_row_per_key(
        scores.drop("category", "labelled"), ["product_id"], by=["score"]
    ).drop("score")
    return tokenised.select(*product_cols).join(predictions, "product_id", "left")
