"""Rule-based URL filtering, using an inverted index to avoid evaluating every rule against every URL.

URLs and patterns are tokenised into runs of ASCII letters and digits. A complete literal token in a pattern occurs
in every URL that the pattern matches. Each rule is therefore indexed by one such token, the least frequent among
the URLs, and a URL is only tested against the regular expressions of the rules indexed by its own tokens.
"""

from __future__ import annotations

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    inline,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    struct,
)

from ingot.llm.documents import ascii_lower, join_report, split_words
from ingot.operators.joins import lookup
from ingot.runtime import materialize

ALLOW, BLOCK = "allow", "block"

# Added to every URL's tokens. Used as the index key for rules with no complete literal token.
_WILDCARD_TOKEN = ""


class Rule(NamedTuple):
    """Matches `host` and its subdomains when the path starts with `path`. Both support the `*` wildcard."""

    action: str
    host: str
    path: str = ""
    priority: int = 0


def create_rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Create a DataFrame from a small set of rules. Read large sets from files with the same four columns."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rows = rows.cast(
        "array<struct<action: string, host: string, path: string, priority: int>>"
    )
    return spark.range(1).select(inline(typed_rows))


def split_url(url: Column) -> Column:
    """Return a struct of the lowercase `host` after the first `://` and the `path` without query or fragment."""
    host, path = (
        regexp_extract(coalesce(url, lit("")), "://([^/?#]*)([^?#]*)", group)
        for group in (1, 2)
    )
    return struct(ascii_lower(host).alias("host"), path.alias("path"))


def _compile_rules(rules: DataFrame) -> DataFrame:
    """Compile each distinct rule into an `outcome` that sorts by precedence, a `regex` and its literal `tokens`."""
    host = ascii_lower(coalesce("host", lit("*")))
    path = coalesce("path", lit(""))

    def glob_to_regex(pattern: Column, wildcard: str) -> Column:
        return regexp_replace(
            regexp_replace(pattern, r"[\p{Punct}&&[^*]]", r"\\$0"), r"\*+", wildcard
        )

    # Hosts and paths never contain `?`, so it is a safe separator in the string being matched.
    regex = concat(
        lit(r"^(?:[^?]*\.)?"),
        glob_to_regex(host, "[^?]*"),
        lit(r"\?"),
        glob_to_regex(path, "[^?]*"),
    )
    tokens = regexp_extract_all(
        concat_ws("?", host, path), lit(r"(?<![\p{Alnum}*])\p{Alnum}++(?=[^*])"), 0
    )
    name = concat(host, path)
    outcome = struct(
        coalesce("priority", lit(0)).alias("priority"),
        length(name).alias("length"),
        "action",
        name.alias("rule"),
    )
    valid_rules = rules.filter(col("action").isin(ALLOW, BLOCK))
    return valid_rules.select(
        outcome.alias("outcome"), regex.alias("regex"), tokens.alias("tokens")
    ).distinct()


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return (outcome, regex, token) for each rule, choosing its token that occurs in the fewest URLs."""
    rule_tokens = _compile_rules(rules).select(
        "outcome",
        "regex",
        explode(array_append("tokens", _WILDCARD_TOKEN)).alias("token"),
    )
    token_counts = lookup(rule_tokens, url_tokens.groupBy("token").count(), ["token"])
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    return token_counts.groupBy("outcome", "regex").agg(
        F.min(sort_key).getField("token").alias("token")
    )


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = ALLOW) -> DataFrame:
    """Add the `host` and `path` of each `url`, the applied `rule` with its `priority`, and the `verdict`.

    `rules` has the columns of `Rule`. Matching rules are ranked by highest priority, then longest pattern, then
    block over allow. If no rule matches, `rule` is null and the verdict is `default`.

    A null URL, or one without `://`, has an empty host and path. In a rule, a null host or path matches any host
    or path. Rules with an unknown action are ignored. Rules and URLs are deduplicated before matching.
    Column name collisions and empty tables follow the package conventions.
    """
    address = split_url(col("url"))
    match_text = concat_ws("?", "address.host", "address.path")
    tokens = array_append(
        array_distinct(split_words(match_text, r"\P{Alnum}+")), _WILDCARD_TOKEN
    )
    url_tokens = (
        pages.select(address.alias("address"))
        .distinct()
        .withColumn("token", explode(tokens))
    )

    candidates = lookup(
        url_tokens, materialize(index_rules(rules, url_tokens)), ["token"], "inner"
    )
    best_matches = (
        candidates.filter(regexp_like(match_text, "regex"))
        .groupBy("address")
        .agg(F.max("outcome").alias("outcome"))
    )
    report = best_matches.select(
        "address",
        "outcome.rule",
        "outcome.priority",
        col("outcome.action").alias("verdict"),
    )
    return join_report(pages, address, report).withColumns(
        {
            "host": address["host"],
            "path": address["path"],
            "verdict": coalesce("verdict", lit(default)),
        }
    )
