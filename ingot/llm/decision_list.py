"""Decision lists learned by sequential covering, as in Cohen's "Fast Effective Rule Induction" (1995).

Each rule is a conjunction of thresholds. It is grown on two thirds of the examples that no earlier rule covers,
pruned on the other third, and kept if it meets the minimum precision. Sets of examples are stored as integer bitmasks.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate, groupby, pairwise
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import lit, when


class Condition(NamedTuple):
    """A threshold predicate: `feature > threshold` if `above`, else `feature <= threshold`."""

    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"

    def column(self, features: Mapping[str, Column]) -> Column:
        value = features[self.feature]
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def first_matching_rule(
    rules: Sequence[Rule], features: Mapping[str, Column]
) -> Column:
    """Build a CASE expression that returns the text of the first matching rule, or null if none matches."""
    case_expr = when(lit(False), lit(""))
    for rule in rules:
        case_expr = case_expr.when(
            reduce(and_, (cond.column(features) for cond in rule)),
            " and ".join(map(str, rule)),
        )
    return case_expr


def _find_candidate_splits(
    features: Mapping[str, Sequence[float]], positives: int
) -> dict[Condition, int]:
    """Map candidate splits to the examples they cover. Thresholds are midpoints where the class can change."""
    split_masks = {}
    for feature, values in features.items():
        value_groups = groupby(
            sorted(range(len(values)), key=values.__getitem__), values.__getitem__
        )
        value_masks = (
            (value, sum(1 << example for example in examples))
            for value, examples in value_groups
        )
        below_mask = 0
        for (low, low_mask), (high, high_mask) in pairwise(value_masks):
            below_mask |= low_mask
            if (low_mask | high_mask) & positives and (
                low_mask | high_mask
            ) & ~positives:
                split_masks[Condition(feature, False, (low + high) / 2)] = below_mask
    return split_masks


def _get_coverage(split_masks: Mapping[Condition, int], condition: Condition) -> int:
    below_mask = split_masks[condition._replace(above=False)]
    return ~below_mask if condition.above else below_mask


def _grow_rule(
    split_masks: Mapping[Condition, int], positives: int, negatives: int
) -> list[Condition]:
    """Greedily add the condition with the highest FOIL gain until no negatives remain or no gain is positive."""
    rule = []
    while positives and negatives:
        n_pos = positives.bit_count()
        n_neg = negatives.bit_count()
        base_precision = n_pos / (n_pos + n_neg)
        best_condition = None
        best_gain = 1e-9
        for condition, below_mask in split_masks.items():
            below_counts = (below_mask & positives).bit_count(), (
                below_mask & negatives
            ).bit_count()
            for above, (tp, fp) in enumerate(
                [below_counts, (n_pos - below_counts[0], n_neg - below_counts[1])]
            ):
                if (
                    tp
                    and (gain := tp * math.log2(tp / (tp + fp) / base_precision))
                    > best_gain
                ):
                    best_condition = condition._replace(above=bool(above))
                    best_gain = gain
        if best_condition is None:
            break
        rule.append(best_condition)
        positives = positives & _get_coverage(split_masks, best_condition)
        negatives = negatives & _get_coverage(split_masks, best_condition)
    return rule


def learn_rules(
    features: Mapping[str, Sequence[float]],
    labels: Sequence[bool],
    min_precision: float = 0.9,
    min_support: int = 3,
) -> list[Rule]:
    """Learn ordered rules that cover the positive examples. `features` maps each feature to its per-example values.

    Shuffle the examples first, because every third one is held out for pruning. Learning stops at the first rule
    that covers fewer than `min_support` new examples, covers no held-out example, or falls below `min_precision`
    on either all newly covered examples or the held-out subset. Returns an empty list unless both classes are present.
    """
    positives = sum(1 << example for example, label in enumerate(labels) if label)
    held_out = sum(1 << example for example in range(2, len(labels), 3))
    split_masks = _find_candidate_splits(features, positives)
    uncovered = (1 << len(labels)) - 1
    rules = []

    def score_coverage(covered: int) -> int:
        return (covered & positives).bit_count() - (covered & ~positives).bit_count()

    def is_precise(covered: int) -> bool:
        return (
            (covered & positives).bit_count() >= min_precision * covered.bit_count() > 0
        )

    while rule := _grow_rule(
        split_masks,
        uncovered & ~held_out & positives,
        uncovered & ~held_out & ~positives,
    ):
        prefix_masks = list(
            accumulate(
                (_get_coverage(split_masks, cond) for cond in rule),
                and_,
                initial=uncovered,
            )
        )
        valid_lengths = [
            length
            for length in range(1, len(prefix_masks))
            if is_precise(prefix_masks[length])
        ]
        length = max(
            valid_lengths,
            key=lambda length: score_coverage(prefix_masks[length] & held_out),
            default=None,
        )
        if (
            length is None
            or prefix_masks[length].bit_count() < min_support
            or not is_precise(prefix_masks[length] & held_out)
        ):
            break
        rules.append(tuple(rule[:length]))
        uncovered &= ~prefix_masks[length]
    return rules
