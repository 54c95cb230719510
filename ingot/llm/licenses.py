"""Detect licenses using the Dice coefficient of word bigram sets: twice the intersection over the sum of the sizes.

A notice is usually a small part of its document, so the full text, each paragraph, each line and each sentence are
scored separately, as is each sliding window with the same word count as a template. The scan is a single per-row
expression and requires no shuffle.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    concat,
    exists,
    flatten,
    from_json,
    get,
    greatest,
    least,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from ingot.llm.documents import (
    bind,
    normalised_words,
    text_or_empty,
    with_struct_fields,
)
from ingot.llm.license_templates import DEFAULT_TEMPLATES, Template

# Paragraph, line and sentence delimiters, in that order.
_PASSAGE_DELIMITERS = (r"\n[^\p{L}\p{N}\n]*+\n", r"\n", r"[.!?]\s")


def _template_words(template: Template) -> list[str]:
    return re.findall(r"[^\W_]+", template.text.lower())


def _template_bigrams(template: Template) -> list[str]:
    """Return the template's distinct bigrams, longest first."""
    pairs = pairwise(_template_words(template))
    return sorted(set(map(" ".join, pairs)), key=lambda bigram: (-len(bigram), bigram))


def _select_prefix_bigrams(template: Template, threshold: Fraction) -> list[str]:
    """Select enough of the template's longest bigrams that any passage meeting the threshold must contain one."""
    bigrams = _template_bigrams(template)
    return bigrams[
        : len(bigrams) - math.ceil(len(bigrams) * threshold / (2 - threshold)) + 1
    ]


def _bigram_at(words: Column, pos: Column) -> Column:
    return concat(get(words, pos), lit(" "), get(words, pos + 1))


def _word_bigrams(words: Column) -> Column:
    return array_compact(transform(words, lambda _, pos: _bigram_at(words, pos)))


def _has_prefix_bigram(text: Column, prefix_bigrams: Sequence[str]) -> Column:
    first_words = sorted({bigram.partition(" ")[0] for bigram in prefix_bigrams})

    def find_prefix_matches(words: Column) -> Column:
        return F.filter(
            words,
            lambda word, pos: word.isin(first_words)
            & _bigram_at(words, pos).isin(prefix_bigrams),
        )

    return size(bind(normalised_words(text), find_prefix_matches)) > 0


def _meets_threshold(
    shared_count: Column, passage_size: Column, template: Column, threshold: Fraction
) -> Column:
    """Check the Dice threshold for `passage_size` distinct bigrams, `shared_count` of which are in the template."""
    total_size = passage_size + size(template.bigrams)
    return (
        shared_count.cast("long") * 2 * threshold.denominator
        >= total_size.cast("long") * threshold.numerator
    )


def _count_shared_bigrams(bigrams: Column, template: Column) -> Column:
    return size(array_intersect(bigrams, template.bigrams))


def _dice_coefficient(bigrams: Column, template: Column, threshold: Fraction) -> Column:
    """Return the Dice coefficient between distinct bigrams and a template, or null if it is below the threshold."""
    passage_size = size(bigrams)
    template_size = size(template.bigrams)

    def compute_dice(shared_count: Column) -> Column:
        return when(
            _meets_threshold(shared_count, passage_size, template, threshold),
            2 * shared_count / (passage_size + template_size),
        )

    within_size_bounds = _meets_threshold(
        least(passage_size, template_size), passage_size, template, threshold
    )
    return when(
        within_size_bounds, bind(_count_shared_bigrams(bigrams, template), compute_dice)
    )


def _build_match_struct(dice: Column, template: Column, passage: Column) -> Column:
    license_fields = (template[field].alias(field) for field in ("license", "family"))
    return struct(dice.alias("dice"), *license_fields, passage.alias("passage"))


def _best_match(passage: Column, templates: Column, threshold: Fraction) -> Column:
    """Return the best template match as (dice, license, family, passage), or null if none meets the threshold."""

    def select_best_template(bigrams: Column) -> Column:
        def score_template(template: Column) -> Column:
            score = _dice_coefficient(bigrams, template, threshold)
            return bind(
                score,
                lambda dice: when(
                    dice.isNotNull(), _build_match_struct(dice, template, passage)
                ),
            )

        return array_max(transform(templates, score_template))

    return bind(
        array_distinct(bind(normalised_words(passage), _word_bigrams)),
        select_best_template,
    )


def _find_matching_windows(
    words: Column,
    bigrams: Column,
    prefix_positions: Column,
    template: Column,
    threshold: Fraction,
) -> Column:
    """Return the template-sized windows that meet the threshold. Only those covering a prefix bigram can match.

    `support` is the fraction of the template's bigrams found in or next to the window. It breaks ties between
    templates that differ only just outside the window, such as in a trailing version number.
    """
    width = template.n_words - 1

    def count_shared_in_range(first: Column, last: Column) -> Column:
        start = greatest(first, lit(0))
        return _count_shared_bigrams(
            F.slice(bigrams, start + 1, last - start + 1), template
        )

    def is_candidate(pos: Column) -> Column:
        nearby_count = count_shared_in_range(pos - width + 1, pos + width - 1)
        can_meet_threshold = bind(
            nearby_count,
            lambda shared_count: _meets_threshold(
                shared_count, shared_count, template, threshold
            ),
        )
        return array_contains(template.cues, get(bigrams, pos)) & can_meet_threshold

    def score_window(start: Column) -> Column:
        def build_window_match(dice: Column) -> Column:
            support = count_shared_in_range(
                start - width, start + 2 * width - 1
            ) / size(template.bigrams)
            finding = _build_match_struct(
                dice,
                template,
                array_join(F.slice(words, start + 1, template.n_words), " "),
            )
            fields = {
                "dice": dice,
                "support": support,
                "finding": finding,
                "first": start,
                "last": start + width,
            }
            return when(
                dice.isNotNull(),
                struct(*(value.alias(name) for name, value in fields.items())),
            )

        window_bigrams = array_distinct(F.slice(bigrams, start + 1, width))
        return bind(
            bind(
                window_bigrams,
                lambda bigram_set: _dice_coefficient(bigram_set, template, threshold),
            ),
            build_window_match,
        )

    starts = flatten(
        transform(
            F.filter(prefix_positions, is_candidate),
            lambda pos: sequence(pos - width + 1, pos),
        )
    )
    valid_starts = F.filter(
        array_distinct(starts),
        lambda start: (start >= 0) & (start + width <= size(bigrams)),
    )
    return array_compact(transform(valid_starts, score_window))


def _best_window_matches(
    words: Column, templates: Column, prefix_bigrams: Sequence[str], threshold: Fraction
) -> Column:
    """Return the window matches, keeping the best of any that overlap so that each notice maps to one license."""

    def find_windows(bigrams: Column) -> Column:
        def match_templates(positions: Column) -> Column:
            return transform(
                templates,
                lambda template: _find_matching_windows(
                    words, bigrams, positions, template, threshold
                ),
            )

        prefix_positions = transform(
            bigrams, lambda bigram, pos: when(bigram.isin(prefix_bigrams), pos)
        )
        return flatten(bind(array_compact(prefix_positions), match_templates))

    def append_if_disjoint(acc: Column, window: Column) -> Column:
        overlaps = exists(
            acc,
            lambda other: (other.first <= window.last) & (window.first <= other.last),
        )
        return when(overlaps, acc).otherwise(concat(acc, array(window)))

    ranked = sort_array(bind(_word_bigrams(words), find_windows), asc=False)
    return bind(
        ranked,
        lambda windows: aggregate(windows, F.slice(windows, 1, 0), append_if_disjoint),
    ).getField("finding")


def _summarise_matches(findings: Column) -> Column:
    """Build the struct of result columns. `findings` must be sorted by descending score."""
    licenses = array_distinct(findings.license)
    best = get(findings, 0)
    best_per_license = transform(
        licenses,
        lambda name: F.filter(findings, lambda finding: finding.license == name)[0],
    )
    return struct(
        *(best[field].alias(field) for field in ("license", "family", "dice")),
        best_per_license.alias("findings"),
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = DEFAULT_TEMPLATES,
    threshold: float = 0.8,
) -> DataFrame:
    """Add the best matching `license` with its `family` and `dice` score, and `findings`: the best match per license.

    Texts are normalised to lowercase alphanumeric tokens. A passage is compared only with templates whose distinct
    bigram count allows it to reach `threshold`, and is assigned to the highest-scoring one. Ties go to the license
    that sorts last. A text without any prefix bigram cannot match and is not split into passages.

    Sliding windows detect notices inside longer sentences. Each is compared with the template that set its size,
    and is dropped if it overlaps a better window. Its passage is reported as normalised words.

    A text without a license, including a null or empty text, has no findings and nulls in the other columns. A
    template with fewer than two words matches nothing. Ids are unused, so null ids and duplicate rows need no
    special handling. Column name collisions and empty tables follow the package conventions.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie above 0 and at most at 1")
    min_dice = Fraction(threshold).limit_denominator(10**6)
    text = text_or_empty()
    template_records = [
        {
            **template._asdict(),
            "bigrams": _template_bigrams(template),
            "cues": _select_prefix_bigrams(template, min_dice),
            "n_words": len(_template_words(template)),
        }
        for template in templates
    ]
    template_array = from_json(
        lit(
            json.dumps(
                [template for template in template_records if template["bigrams"]]
            )
        ),
        "array<struct<license: string, family: string, bigrams: array<string>, cues: array<string>, n_words: int>>",
    )
    prefix_bigrams = sorted(
        {bigram for template in template_records for bigram in template["cues"]}
    )

    passages = array_distinct(
        concat(array(text), *(split(text, pattern) for pattern in _PASSAGE_DELIMITERS))
    )
    candidates = F.filter(
        passages, lambda passage: _has_prefix_bigram(passage, prefix_bigrams)
    )

    def find_matches(parsed_templates: Column) -> Column:
        def add_window_matches(passage_matches: Column) -> Column:
            def improves_score(window: Column) -> Column:
                return ~exists(
                    passage_matches,
                    lambda other: (other.license == window.license)
                    & (other.dice >= window.dice),
                )

            windows = bind(
                normalised_words(text),
                lambda words: _best_window_matches(
                    words, parsed_templates, prefix_bigrams, min_dice
                ),
            )
            return concat(passage_matches, F.filter(windows, improves_score))

        best_matches = transform(
            candidates, lambda passage: _best_match(passage, parsed_templates, min_dice)
        )
        return bind(array_compact(best_matches), add_window_matches)

    findings = when(
        _has_prefix_bigram(text, prefix_bigrams),
        sort_array(bind(template_array, find_matches), asc=False),
    ).otherwise(array())
    return with_struct_fields(docs, bind(findings, _summarise_matches))
