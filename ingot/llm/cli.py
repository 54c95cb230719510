"""Command-line interface for the training-data operators. Each reads a Parquet table and writes a new one."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ingot.llm.chat import format_conversations
from ingot.llm.decontamination import find_contamination
from ingot.llm.licenses import scan_licenses
from ingot.llm.mixing import mix_to_targets
from ingot.llm.near_duplicates import group_near_duplicates
from ingot.llm.personal_data import sanitise
from ingot.llm.quality import apply_quality_model, learn_quality_model
from ingot.llm.sharding import assign_shards, write_shards
from ingot.llm.substrings import remove_repeated_passages
from ingot.llm.url_filter import ALLOW, BLOCK, judge_urls
from ingot.runtime import scratch_scope
from ingot.session import build_session
from ingot.sources.storage import Storage

# Options whose value is the path to an additional Parquet table.
_TABLE_OPTIONS = ("labels", "benchmark", "rules")


def _train_and_apply_quality_model(
    docs: DataFrame, labels: DataFrame, **limits: int
) -> DataFrame:
    """Learn quality rules from the labels, then add each text's statistics, the `rule` that rejects it and `kept`."""
    return apply_quality_model(docs, learn_quality_model(docs, labels, **limits))


def build_parser() -> argparse.ArgumentParser:
    """Build the parser. Option names match operator parameters, and omitted options use the operator's defaults."""
    parser = argparse.ArgumentParser(
        prog="python -m ingot.llm", description="Turn a corpus into training data."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit gives one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, help_text: str, operator: Callable[..., DataFrame]
    ) -> Callable[..., argparse.Action]:
        doc = inspect.getdoc(operator)
        subparser = subparsers.add_parser(
            name, help=help_text, description=doc, argument_default=argparse.SUPPRESS
        )
        subparser.set_defaults(operator=operator)
        subparser.add_argument("source", help="a Parquet table")
        subparser.add_argument("output", help="a new Parquet folder")
        if operator is not assign_shards:
            subparser.add_argument(
                "--where", help="an SQL condition on the result, such as 'kept'"
            )
            subparser.add_argument(
                "--select",
                nargs="+",
                help="SQL expressions to write instead of all columns",
            )
        return subparser.add_argument

    add_option = add_command(
        "quality",
        "judge documents by rules learned from labels",
        _train_and_apply_quality_model,
    )
    add_option("--labels", required=True, help="a table of doc_id, quality and toxic")
    add_option("--max-examples", type=int)

    add_option = add_command(
        "duplicates", "group copies and edited copies", group_near_duplicates
    )
    add_option("--threshold", type=float)
    add_option("--shingle-words", type=int)

    add_option = add_command(
        "repeats", "cut out passages that occurred before", remove_repeated_passages
    )
    add_option("--window", type=int)

    add_option = add_command(
        "contamination", "find passages of a benchmark", find_contamination
    )
    add_option("--benchmark", required=True, help="a table of item_id and text")
    add_option("--window", type=int)
    add_option("--containment", type=float)

    add_option = add_command("sanitise", "mask personal data", sanitise)
    add_option("--max-disclosure", type=float)
    add_option("--min-support", type=int)

    add_option = add_command(
        "licenses", "name the licences in each text", scan_licenses
    )
    add_option("--threshold", type=float)

    add_option = add_command("urls", "allow or block pages by their URLs", judge_urls)
    add_option(
        "--rules", required=True, help="a table of action, host, path and priority"
    )
    add_option("--default", choices=(ALLOW, BLOCK))

    add_command("chats", "repair and render conversations", format_conversations)

    add_option = add_command("mix", "sample to target shares of tokens", mix_to_targets)
    add_option(
        "--targets",
        required=True,
        type=json.loads,
        help='such as {"source": 0.5, "lang": {"en": 3, "de": 1}}',
    )
    add_option(
        "--keep-share",
        type=float,
        help="the share of the tokens to draw, without repeats",
    )
    add_option(
        "--budget",
        type=int,
        help="the number of tokens to draw, with repeats where needed",
    )
    add_option("--seed", type=int)

    add_option = add_command(
        "shard", "write shards of nearly equal bytes, one folder each", assign_shards
    )
    add_option(
        "--dimensions", required=True, nargs="+", help="the columns to split along"
    )
    add_option("--target-bytes", type=int)
    add_option("--shards", type=int)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    master, operator, source, output = map(
        options.pop, ("master", "operator", "source", "output")
    )
    condition = options.pop("where", "true")
    columns = options.pop("select", ["*"])
    spark = build_session(master)
    # Fail fast: Spark also rejects an existing output path, but only after the operator has scanned the corpus.
    if Storage(spark, output).exists("."):
        raise SystemExit(f"ingot: {output} exists already")
    tables = {
        name: spark.read.parquet(options[name])
        for name in _TABLE_OPTIONS
        if name in options
    }
    with scratch_scope(spark):
        result = operator(spark.read.parquet(source), **options | tables)
        if operator is assign_shards:
            write_shards(result, output)
        else:
            result.filter(condition).selectExpr(*columns).write.parquet(output)
