"""Test column expressions on individual values. The malformed inputs are synthetic."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import col, explode, lit, transform

from ingot.functions.csv_lines import field_value, split_fields
from ingot.functions.dates import WEEKDAY_PREFIX, parse_date, detect_date_format
from ingot.functions.numbers import whole_part
from ingot.functions.text import (
    bracketed_part,
    matches,
    replace_all,
    surrogate_key,
    tidy,
    without_bracketed_part,
)
from ingot.settings import DEFAULTS, Settings
from tests.samples import code_of


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column expression maps each input string to its expected value."""

    def compare(expression, expected: dict) -> None:
        input_df = spark.range(1).select(explode(lit(list(expected))).alias("text"))
        assert (
            dict(input_df.select("text", expression(col("text"))).collect()) == expected
        )

    return compare


def test_parse_date_supports_all_order_formats_and_prefers_day_first(check):
    expected_date = date(2024, 3, 4)
    check(
        lambda text: parse_date(text, DEFAULTS.order_date_formats, WEEKDAY_PREFIX),
        {
            "Monday, March 04, 2024": expected_date,
            "monday,MARCH 04, 2024": expected_date,
            "March 04, 2024": expected_date,
            "2024/03/04": expected_date,
            "04-03-2024": expected_date,
            "04/03/2024": expected_date,
            "Monday, 2024-03-04": expected_date,
            "03/13/2024": date(2024, 3, 13),
        },
    )


def test_parse_date_returns_null_for_invalid_or_malformed_dates(check):
    invalid_dates = [
        None,
        "",
        "2023-02-29",
        "31/04/2024",
        "2024-3-4",
        "March 4, 2024",
        "Mar 04, 2024",
        "0000-01-01",
    ]
    check(
        lambda text: parse_date(text, DEFAULTS.order_date_formats, WEEKDAY_PREFIX),
        dict.fromkeys(invalid_dates),
    )


def test_detect_date_format_returns_first_format_that_parses(check):
    expected = {
        "12/01/2024": "dd/MM/yyyy",
        "01/13/2024": "MM/dd/yyyy",
        "13/13/2024": None,
    }
    check(lambda text: detect_date_format(text, DEFAULTS.order_date_formats), expected)


def test_date_formats_are_configurable(check):
    expected = {
        "4 Mar 2024": date(2024, 3, 4),
        "14.3.2024": date(2024, 3, 14),
        "14x3x2024": None,
    }
    check(lambda text: parse_date(text, ["d MMM yyyy", "d.M.yyyy"]), expected)
    with pytest.raises(ValueError, match="unsupported fields"):
        parse_date(col("text"), ["yyyy-MM-dd HH"])


def test_matches_requires_full_match_and_returns_false_for_null(check):
    check(
        lambda text: matches(text, r"\d\d|x"),
        {"12": True, "x": True, "123": False, "12\n": False, None: False},
    )


def test_tidy_normalizes_only_ascii_whitespace(check):
    check(tidy, {" a \t\n b ": "a b", "a\u00a0b": "a\u00a0b", "\t": "", None: None})


def test_replacements_are_literal_and_case_sensitive(check):
    check(
        lambda text: replace_all(text, {"a.": "$1"}),
        {"a.ab": "$1ab", "A.": "A.", None: None},
    )


def test_bracketed_part_spans_first_to_last_parenthesis(check):
    check(
        bracketed_part,
        {
            "Bar (60g)": "60g",
            "A (b) c (d) e": "b) c (d",
            "Bar ()": "",
            ") (": "",
            None: None,
        },
    )
    check(
        without_bracketed_part,
        {"Bar (60g)": "Bar", "A (b) c (d) e": "A e", "Bar ()": "Bar ()", None: None},
    )


def test_whole_part_truncates_toward_zero(check):
    check(
        whole_part,
        {
            "64.0": 64,
            "2.99999999999999999": 2,
            "-0.5": 0,
            "-3.9": -3,
            "many": None,
            None: None,
        },
    )


def test_surrogate_key_is_sha256_of_id(check):
    check(surrogate_key, {"10000001": code_of("10000001"), None: None})


def test_csv_lines_are_split_at_commas_outside_quotes(check):
    check(
        lambda line: transform(split_fields(line), field_value),
        {
            'a,"b,c", d': ["a", "b,c", " d"],
            ',"",': [None, None, None],
            '"say ""hi""",x': ['say "hi"', "x"],
            'a,"cut, off': ["a", "cut, off"],
            "a;b": ["a;b"],
            f'"{"long, " * 50_000}"': ["long, " * 50_000],
        },
    )


def test_settings_are_read_from_json():
    settings = Settings.from_json('{"market": "Nepal", "last_month": "2026-06-01"}')
    assert (settings.market, settings.last_month, settings.channel) == (
        "Nepal",
        date(2026, 6, 1),
        DEFAULTS.channel,
    )
    with pytest.raises(TypeError, match="markt"):
        Settings.from_json('{"markt": "Nepal"}')
