"""CLI tests for every operator, with Parquet input and output. Addresses and chat turns are synthetic."""

from __future__ import annotations

from itertools import count
from pathlib import Path

import pytest

from ingot.llm.cli import main
from tests.llm.corpus import generate_text, table

QUESTION = generate_text("question", 12)
ARTICLE = generate_text("article", 60)
TEXTS = [
    ARTICLE,
    ARTICLE,
    QUESTION,
    "Write to ada@example.org today",
    "Released under the MIT License.",
]


@pytest.fixture
def store(spark, tmp_path):
    paths = (str(tmp_path / f"table-{index}") for index in count())

    def write_parquet(rows: list[tuple], schema_ddl: str) -> str:
        table(spark, rows, schema_ddl).write.parquet(path := next(paths))
        return path

    return write_parquet


@pytest.fixture
def docs(store) -> str:
    return store(
        [(*row, "web") for row in enumerate(TEXTS)],
        "doc_id long, text string, source string",
    )


@pytest.fixture
def run(spark, tmp_path):
    """Run a CLI command and return its sorted output rows."""

    def run_command(command: str, input_path: str, *options: str) -> list[tuple]:
        main([command, input_path, str(tmp_path / command), *options])
        return sorted(map(tuple, spark.read.parquet(str(tmp_path / command)).collect()))

    return run_command


def test_filter_commands_write_rows_matching_where_clause(run, store, docs):
    labels_path = store([(0, 1, 0)], "doc_id long, quality int, toxic int")
    benchmark_path = store([(1, QUESTION)], "item_id long, text string")
    select_args = ("--select", "doc_id")
    assert run(
        "quality", docs, "--labels", labels_path, "--where", "kept", *select_args
    ) == [(0,), (1,)]
    assert run(
        "duplicates", docs, "--threshold", "0.9", "--where", "NOT kept", *select_args
    ) == [(1,)]
    assert run(
        "contamination",
        docs,
        "--benchmark",
        benchmark_path,
        "--where",
        "contaminated",
        *select_args,
    ) == [(2,)]
    assert run("licenses", docs, "--where", "license IS NOT NULL", *select_args) == [
        (4,)
    ]


def test_select_can_replace_text_with_rewritten_column(run, docs):
    assert run("repeats", docs, "--select", "doc_id", "kept_text AS text") == list(
        enumerate([ARTICLE, "", *TEXTS[2:]])
    )
    masked_text = "[REMOVED] [REMOVED] [EMAIL] [REMOVED]"
    assert run("sanitise", docs, "--select", "doc_id", "sanitised_text AS text")[3] == (
        3,
        masked_text,
    )


def test_urls_and_chats_commands(run, store):
    pages_path = store(
        [(1, "https://example.org/"), (2, "https://example.com/")],
        "page_id long, url string",
    )
    rules_path = store(
        [("allow", "org", "/", 0)],
        "action string, host string, path string, priority int",
    )
    verdicts = run(
        "urls",
        pages_path,
        "--rules",
        rules_path,
        "--default",
        "block",
        "--select",
        "page_id",
        "verdict",
    )
    assert verdicts == [(1, "allow"), (2, "block")]

    turns = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Hello")]
    conversations_path = store(
        turns, "conv_id long, turn long, role string, text string"
    )
    assert run("chats", conversations_path, "--select", "roles") == [
        (["user", "assistant"],)
    ]


def test_mix_samples_each_document_twice_when_budget_is_double_corpus_size(run, docs):
    budget = str(2 * sum(len(text.split()) for text in TEXTS))
    assert (
        run(
            "mix",
            docs,
            "--targets",
            '{"source": 0.5}',
            "--budget",
            budget,
            "--select",
            "copies",
        )
        == [(2,)] * 5
    )


def test_shard_writes_partition_directories_and_refuses_to_overwrite(
    spark, run, docs, tmp_path
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    entries_before = set(checkpoint_dir.iterdir())
    assert [
        row[1] for row in run("shard", docs, "--dimensions", "source", "--shards", "2")
    ] == TEXTS
    assert set(checkpoint_dir.iterdir()) == entries_before
    with pytest.raises(SystemExit, match="exists already"):
        run("shard", docs, "--dimensions", "source")
    assert sorted(path.name for path in tmp_path.glob("shard/shard=*")) == [
        "shard=0",
        "shard=1",
    ]
