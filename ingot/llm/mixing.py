"""Sample a corpus so that its token distribution matches target shares in several dimensions at once.

Tokens are summed per cell, where a cell is one combination of the target dimensions (e.g. source, language, topic).
Iterative proportional fitting (Deming and Stephan, 1940) then scales the cells to each dimension's shares in
turn until convergence. A cell's fitted weight divided by its token count gives the sampling rate of its documents.

For a fixed-size mixture without replacement, each weight is capped at its cell's capacity, as in the truncated
calibration of Deville and Särndal (1992). A tiny source is then included in full instead of limiting the others.
"""

from __future__ import annotations

import math
import warnings
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    coalesce,
    col,
    concat,
    expr,
    floor,
    least,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from ingot.llm.documents import join_report, document_key, text_or_empty, split_words
from ingot.operators.joins import lookup
from ingot.runtime import materialize

Target = Mapping[object, float] | float


def token_count() -> Column:
    """Approximate the token count by the word count, which requires no tokenizer vocabulary."""
    return size(split_words(text_or_empty())).cast("long")


def vocabulary_topic(num_topics: int) -> Column:
    """Assign a pseudo-topic from 0 to `num_topics` - 1 using a MinHash of the words with eight or more letters.

    Texts that share more long words are more likely to share a topic. A text with no long words gets null.
    """
    long_words = regexp_extract_all(text_or_empty(), lit(r"\p{L}{8,}"), 0)
    return pmod(
        array_min(transform(long_words, lambda word: F.hash(lower(word)))),
        lit(num_topics),
    )


def _dimension_value(dimension: str) -> Column:
    return col("cell").getField(dimension)


def _compute_marginal(cells: DataFrame, axis: int, dimension: str) -> DataFrame:
    """Aggregate each value's target (`goal`), `weight`, capacity (`room`) and unsaturated weight (`growing`)."""
    return cells.groupBy(_dimension_value(dimension).alias("value")).agg(
        F.max(col("goals")[axis]).alias("goal"),
        F.sum(least("weight", "room")).alias("weight"),
        F.sum("room").alias("room"),
        F.sum(when(col("weight") < col("room"), col("weight"))).alias("growing"),
    )


def _compute_marginals(cells: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Union the marginals of all dimensions, with `axis` identifying the dimension."""
    marginals = (
        _compute_marginal(cells, axis, name).withColumn("axis", lit(axis))
        for axis, name in enumerate(dimensions)
    )
    return reduce(DataFrame.union, (marginal.drop("value") for marginal in marginals))


def _with_marginal(cells: DataFrame, dimension: str, marginal: DataFrame) -> DataFrame:
    return lookup(
        cells.withColumn("value", _dimension_value(dimension)),
        marginal,
        ["value"],
        null_matches=True,
    ).drop("value")


def _with_target_weights(cells: DataFrame, targets: Mapping[str, Target]) -> DataFrame:
    """Add `goals`, the target weight of the cell's value in each dimension, and keep cells where all are positive."""
    eligible_cells = cells.withColumn("goals", array())
    for dimension, target in targets.items():
        if isinstance(target, Mapping):
            weight_cases = (
                when(col("value").eqNullSafe(value), float(weight))
                for value, weight in target.items()
            )
            target_weight = coalesce(*weight_cases, lit(0.0))
        else:
            target_weight = F.pow("tokens", float(target))
        token_totals = cells.groupBy(_dimension_value(dimension).alias("value")).agg(
            F.sum("tokens").alias("tokens")
        )
        eligible_cells = _with_marginal(
            eligible_cells,
            dimension,
            token_totals.select("value", target_weight.alias("goal")),
        ).filter("goal > 0")
        eligible_cells = eligible_cells.withColumn(
            "goals", concat("goals", array("goal"))
        ).drop("goal")
    return eligible_cells


def _with_target_shares(cells: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Scale the target weights so that each dimension sums to 1 once every value is capped at its capacity.

    Each iteration redistributes the shortfall of saturated values to the rest, until no further values saturate.
    """
    marginals, scales = materialize(_compute_marginals(cells, dimensions)), [0.0] * len(
        dimensions
    )
    while True:
        is_saturated = col("goal") * lit(scales)[col("axis")] >= col("room")
        required_scale = (
            1 - F.sum(when(is_saturated, col("room")).otherwise(0.0))
        ) / F.sum(when(~is_saturated, col("goal")))
        scale_rows = (
            marginals.groupBy("axis")
            .agg(required_scale.alias("scale"))
            .dropna()
            .collect()
        )
        increased_scales = {
            axis: scale
            for axis, scale in scale_rows
            if scale > scales[axis] and not math.isclose(scale, scales[axis])
        }
        if not increased_scales:
            return cells.withColumn(
                "goals",
                zip_with("goals", lit(scales), lambda target, scale: target * scale),
            )
        scales = [
            increased_scales.get(axis, scale) for axis, scale in enumerate(scales)
        ]


def _scaling_factor() -> Column:
    """Return the scaling factor for a value's cells. Saturated cells are capped, so the rest absorb any shortfall."""
    target, weight = col("goal"), col("weight")
    growth_factor = 1 + (target - weight) / coalesce("growing", "weight")
    return (
        when(target >= col("room"), math.inf)
        .when(target > weight, growth_factor)
        .otherwise(target / weight)
    )


def rake(
    cells: DataFrame,
    targets: Mapping[str, Target],
    tolerance: float,
    max_sweeps: int,
    keep_share: float | None = None,
) -> DataFrame:
    """Fit a `weight` for each row of `cells` (cell, tokens) so that the marginals match the target shares.

    Each weight is capped at its cell's capacity (`room`): the cell's token count divided by the mixture size, which
    is `keep_share` of the eligible tokens. Without `keep_share`, weights are uncapped.
    """
    cells = materialize(_with_target_weights(cells, targets))
    observed_share = col("tokens") / (cells.agg(F.sum("tokens")).first()[0] or 1)
    capacity = lit(math.inf) if keep_share is None else observed_share / keep_share
    cells = _with_target_shares(
        cells.withColumns({"weight": observed_share, "room": capacity}), list(targets)
    )
    for _ in range(max_sweeps):
        for axis, dimension in enumerate(targets):
            factors = _compute_marginal(cells, axis, dimension).select(
                "value", _scaling_factor().alias("factor")
            )
            cells = _with_marginal(cells, dimension, factors)
            cells = cells.withColumn("weight", expr("weight * factor")).drop("factor")
        cells = materialize(cells)
        max_error = (
            _compute_marginals(cells, list(targets))
            .agg(F.max(expr("abs(weight / least(goal, room) - 1)")))
            .first()[0]
        )
        if max_error is None or max_error <= tolerance:
            break
    else:
        warnings.warn(
            f"the targets still conflict after {max_sweeps} sweeps; the last one prevails",
            stacklevel=2,
        )
    return cells.withColumn("weight", least("weight", "room"))


def mix_to_targets(
    docs: DataFrame,
    targets: Mapping[str, Target],
    budget: int | None = None,
    tokens: Column | None = None,
    tolerance: float = 0.001,
    max_sweeps: int = 20,
    seed: int = 0,
    keep_share: float | None = None,
) -> DataFrame:
    """Add `n_tokens`, the calibrated sampling `rate`, and `copies`: the number of times the document is sampled.

    `targets` maps each column to its target token shares, in one of two forms: weights by value, where unlisted
    values get zero, or an exponent applied to the observed shares, from 1 (unchanged) to 0 (uniform).
    The expected shares match the targets within the relative `tolerance`; conflicting targets trigger a
    warning. The mixture size is set in one of three ways:

    - `keep_share` samples that fraction of the eligible tokens without replacement. A value with too few tokens for
      its share is included in full, and the remainder is split among the others in proportion to their targets.
    - `budget` samples that many tokens. A rate of 2.3 then gives two copies, or three with probability 0.3.
    - With neither, the size is the largest that meets every share without upsampling, limited by the scarcest value.

    Sampling depends only on the document and `seed`, so it is deterministic across task retries and duplicate rows.
    Null is treated as a regular dimension value. A null or empty text has no tokens and is never sampled. Null ids,
    column name collisions and empty tables follow the package conventions.
    """
    if not targets:
        raise ValueError("mixing needs at least one target")
    if keep_share is not None and (budget is not None or not 0 < keep_share <= 1):
        raise ValueError(
            "keep_share must lie above 0 and at most at 1, and cannot go with a budget"
        )
    n_tokens = coalesce(token_count() if tokens is None else tokens, lit(0))
    cell_key = struct(*targets)
    token_totals = (
        docs.groupBy(cell_key.alias("cell"))
        .agg(F.sum(n_tokens).alias("tokens"))
        .filter("tokens > 0")
    )
    cells = rake(materialize(token_totals), targets, tolerance, max_sweeps, keep_share)

    weight_per_token = col("weight") / col("tokens")
    if keep_share is not None:
        rate = col("weight") / col("room")
    elif budget is not None:
        rate = weight_per_token * budget
    else:
        rate = weight_per_token / (cells.agg(F.max(weight_per_token)).first()[0] or 1.0)
    docs_with_rate = join_report(
        docs.withColumn("n_tokens", n_tokens),
        cell_key,
        cells.select("cell", rate.alias("rate")),
    )
    docs_with_rate = docs_with_rate.withColumn(
        "rate", when(col("n_tokens") > 0, coalesce("rate", lit(0.0))).otherwise(0.0)
    )
    uniform_draw = shiftrightunsigned(xxhash64(lit(seed), document_key()), 16) / float(
        1 << 48
    )
    return docs_with_rate.withColumn(
        "copies", floor(col("rate") + uniform_draw).cast("int")
    )
