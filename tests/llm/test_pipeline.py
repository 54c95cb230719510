"""End-to-end pipeline tests on a corpus with one test case per stage. Low-quality and toxic texts are synthetic."""

from __future__ import annotations

import pytest

import corpus_pipeline
from ingot.llm.queries import mix_documents
from ingot.runtime import materialize
from tests.comparison import to_multiset
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    passthrough_columns_preserved,
    replace_random_words,
    generate_text,
    table,
    with_conflicting_columns,
)

CLEAN = range(300)
JUNK = range(300, 320)
TOXIC = range(320, 340)
COPIES = range(340, 350)
LEAKS = range(350, 355)
DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    question = generate_text("question", 20)
    documents = [
        *((doc_id, generate_text(doc_id, 100)) for doc_id in CLEAN),
        *((doc_id, generate_text(doc_id, 100).replace(" ", "$$$ ")) for doc_id in JUNK),
        *((doc_id, f"{generate_text(doc_id, 99)} Nincompoop!") for doc_id in TOXIC),
        *(
            (doc_id, replace_random_words(generate_text(0, 100), doc_id, doc_id % 2))
            for doc_id in COPIES
        ),
        *((doc_id, f"{generate_text(doc_id, 80)} {question}") for doc_id in LEAKS),
        *EDGE_CASE_DOCUMENTS,
    ]
    rows = [
        (*row, [None, "en"][index % 2], [None, "web", "web"][index % 3])
        for index, row in enumerate(documents)
    ]
    labels = [
        (doc_id, int(doc_id not in JUNK), int(doc_id in TOXIC))
        for doc_id in range(0, 340, 2)
    ]
    path = tmp_path_factory.mktemp("corpus")
    docs_df = with_conflicting_columns(
        table(spark, rows, DOCUMENT_SCHEMA),
        "kept",
        "n_words",
        "contaminated",
        "topic",
        "copies",
        "shard",
    )
    docs_df.write.parquet(str(path / "documents.parquet"))
    table(spark, labels, "doc_id long, quality int, toxic int").write.parquet(
        str(path / "labels.parquet")
    )
    table(spark, [(1, question)], "item_id long, text string").write.parquet(
        str(path / "benchmark.parquet")
    )
    return str(path)


def test_each_stage_drops_expected_documents_and_preserves_the_rest(
    spark, folder, monkeypatch
):
    input_df = spark.read.parquet(f"{folder}/documents.parquet")
    stage_outputs = []

    def materialize_and_capture(df):
        stage_outputs.append(materialize(df))
        return stage_outputs[-1]

    monkeypatch.setattr(corpus_pipeline, "materialize", materialize_and_capture)
    sharded_rows = corpus_pipeline.run(spark, folder).collect()
    filtered, deduplicated, decontaminated, mixed, _ = (
        to_multiset(df.select("doc_id")) for df in stage_outputs
    )

    def to_id_multiset(*groups) -> dict:
        return to_multiset((doc_id,) for group in groups for doc_id in group)

    assert filtered == to_id_multiset(CLEAN, COPIES, LEAKS, [9004, 9006, 9006, None])
    assert deduplicated == to_id_multiset(CLEAN, LEAKS, [9004, 9006, None])
    assert decontaminated == to_id_multiset(CLEAN, [9004, 9006, None])
    assert (
        mixed
        == to_multiset(
            mix_documents(stage_outputs[2]).filter("copies > 0").select("doc_id")
        )
        < decontaminated
    )
    assert to_multiset(
        (row.doc_id,) for row in sharded_rows
    ) == mixed and passthrough_columns_preserved(sharded_rows)
    assert {row.shard for row in sharded_rows} <= set(range(16))
    assert all(
        df.dtypes == input_df.dtypes and to_multiset(df) <= to_multiset(input_df)
        for df in stage_outputs[:-1]
    )


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_returns_no_rows_for_empty_input(spark, folder, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](
            spark, table(spark, [], DOCUMENT_SCHEMA), folder
        ).collect()
        == []
    )
