"""Test URL filtering against brute-force matching of every rule on every URL. All URLs are synthetic."""

from __future__ import annotations

import random
import re

from ingot.llm.queries import SITE_RULES
from ingot.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    index_rules,
    judge_urls,
    create_rule_table,
)
from tests.comparison import to_multiset
from tests.llm.corpus import (
    passthrough_columns_preserved,
    table,
    with_conflicting_columns,
)

PAGE_SCHEMA = "page_id long, url string"


def test_longest_match_wins_and_malformed_urls_match_no_rule(spark):
    long_path = "/" + "a/" * 100_000
    expected = {
        "https://WWW.Example.ORG/es/1?x#y": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        "http://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "http://org/": ("org", "/", "org/", ALLOW),
        "http://example.org": ("example.org", "", None, ALLOW),
        "http://example.org?/es/": ("example.org", "", None, ALLOW),
        "http://example.org:80/es/": ("example.org:80", "/es/", None, ALLOW),
        "x://a.net/b.com/de/?to=http://c.com/de/": ("a.net", "/b.com/de/", None, ALLOW),
        "://É\n.com/de/\n": ("É\n.com", "/de/\n", "com/de/", BLOCK),
        f"http://a.org{long_path}": ("a.org", long_path, "org/", ALLOW),
        "example.com/de/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages = [*enumerate(expected), *((None, url) for url in expected)]
    invalid_rules = [Rule("unheard of", "org", "/ES/"), Rule(None, None, None, None)]
    rules_df = create_rule_table(spark, [*SITE_RULES, *SITE_RULES, *invalid_rules])
    rows = judge_urls(
        with_conflicting_columns(table(spark, pages, PAGE_SCHEMA), "host", "verdict"),
        rules_df,
    ).collect()
    actual = [(row.page_id, row.host, row.path, row.rule, row.verdict) for row in rows]
    assert to_multiset(actual) == to_multiset(
        (page_id, *expected[url]) for page_id, url in pages
    )
    assert passthrough_columns_preserved(rows)


def test_indexed_wildcard_matching_equals_brute_force(spark):
    rng = random.Random(7)

    def generate_string(fragments: list[str], max_fragments: int) -> str:
        return "".join(rng.choices(fragments, k=rng.randint(1, max_fragments)))

    def matches_rule(rule: Rule, host: str, path: str) -> bool:
        host_regex, path_regex = (
            re.escape(pattern).replace(r"\*", ".*")
            for pattern in (rule.host, rule.path)
        )
        return bool(
            re.fullmatch(rf"(.*\.)?{host_regex}", host) and re.match(path_regex, path)
        )

    host_fragments = ["a", "bb", ".", ".", "-", "é"]
    path_fragments = ["a", "bb", "/", "/", "+", "(", "\\", "$"]
    addresses = [
        (generate_string(host_fragments, 6), "/" + generate_string(path_fragments, 5))
        for _ in range(400)
    ]
    rules = [
        Rule(
            rng.choice([ALLOW, BLOCK]),
            generate_string([*host_fragments, "*"], 4),
            "/" + generate_string([*path_fragments, "*"], 3),
            i % 2,
        )
        for i in range(300)
    ]
    pages_df = table(
        spark,
        enumerate(f"http://{host}{path}" for host, path in addresses),
        PAGE_SCHEMA,
    )
    rules_df = table(
        spark, rules, "action string, host string, path string, priority int"
    )
    rows = judge_urls(pages_df, rules_df, default="unknown").collect()
    for row in rows:
        matching_rules = [
            rule for rule in rules if matches_rule(rule, row.host, row.path)
        ]
        sort_keys = [
            (
                rule.priority,
                len(rule.host + rule.path),
                rule.action,
                rule.host + rule.path,
            )
            for rule in matching_rules
        ]
        assert (row.verdict, row.rule) == max(
            sort_keys, default=(0, 0, "unknown", None)
        )[2:]
    assert len({row.rule for row in rows}) > 20


def test_rule_is_indexed_by_rarest_complete_token(spark):
    tokens_df = table(
        spark,
        [(token,) for token in [""] * 9 + ["org"] * 5 + ["example"] * 3 + ["en"] * 4],
        "token string",
    )
    rules = [
        Rule(BLOCK, "example.org", "/en/1"),
        Rule(BLOCK, "*example.org", "/en/"),
        Rule(BLOCK, "*casino*"),
    ]
    indexed_df = index_rules(create_rule_table(spark, rules), tokens_df).select(
        "outcome.rule", "token"
    )
    assert dict(indexed_df.collect()) == {
        "example.org/en/1": "example",
        "*example.org/en/": "en",
        "*casino*": "",
    }


def test_empty_tables(spark):
    assert (
        judge_urls(
            table(spark, [], PAGE_SCHEMA), create_rule_table(spark, SITE_RULES)
        ).collect()
        == []
    )
    page_df = table(spark, [(1, "http://a.org/")], PAGE_SCHEMA)
    assert judge_urls(page_df, create_rule_table(spark, [])).first().verdict == ALLOW
