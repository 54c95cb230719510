"""Tests for table storage and merge operations."""

from __future__ import annotations

import re
import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import expr, lit

from ingot.operators.merge import (
    DuplicateKeyError,
    merge_deltas,
    insert_missing,
    upsert_greatest,
    upsert,
)
from ingot.runtime import (
    run_in_parallel,
    materialize,
    scratch_path,
    scratch_scope,
    staged,
)
from ingot.schemas import TableSpec
from ingot.sources.storage import Storage
from ingot.sources.tables import Cursor, SchemaMismatchError, Table
from tests.comparison import to_multiset, get_input_files, get_query_plan

SCHEMA = "day date, key string, amount bigint"
MARCH, APRIL = date(2024, 3, 1), date(2024, 4, 1)
STORED_ROWS = [
    (MARCH, "a", 1),
    (MARCH, "a", 1),
    (MARCH, "b", 2),
    (APRIL, "a", 3),
    (None, None, 4),
]


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA)


@pytest.fixture
def table(spark, tmp_path, rows) -> Table:
    sales_table = Table(
        spark, "sales", str(tmp_path / "sales"), TableSpec(SCHEMA, "day")
    )
    sales_table.append(rows(*STORED_ROWS))
    return sales_table


def test_unwritten_table_reads_as_empty_with_declared_schema(warehouse):
    fact_table = warehouse.table("gold.fact_orders")
    warehouse.publish([fact_table.name])
    for df in (fact_table.read(), warehouse.spark.table(fact_table.name)):
        assert (df.schema, df.count()) == (fact_table.schema, 0)


def test_append_rejects_schema_mismatch(table):
    df = table.read()
    for mismatched_df in (
        df.drop("key"),
        df.withColumn("note", lit("")),
        df.withColumn("amount", lit("1")),
    ):
        with pytest.raises(SchemaMismatchError):
            table.append(mismatched_df)
    assert table.version == 1


def test_failed_write_leaves_table_unchanged(table):
    with pytest.raises(PySparkException, match="DIVIDE_BY_ZERO"):
        table.overwrite(
            table.read().withColumn("amount", expr("amount div (amount - 3)"))
        )
    assert to_multiset(table.read()) == to_multiset(STORED_ROWS)


def test_overwriting_table_from_itself_preserves_earlier_snapshot(table):
    snapshot_df = table.read()
    table.overwrite(snapshot_df.filter("amount > 2"))
    assert to_multiset(table.read()) == to_multiset(STORED_ROWS[3:])
    assert to_multiset(snapshot_df) == to_multiset(STORED_ROWS)


def test_published_table_reflects_only_its_own_committed_writes(
    spark, tmp_path, table, rows, run_with_stops
):
    table.publish()
    assert run_with_stops(lambda: table.append(rows((APRIL, "c", 5))))
    upsert(table, rows((MARCH, "a", 7)), ["day", "key"])
    Table(spark, table.name, str(tmp_path / "namesake"), TableSpec(SCHEMA)).append(
        rows((APRIL, "other", 0))
    )
    assert to_multiset(spark.newSession().sql("SELECT * FROM sales")) == to_multiset(
        [(MARCH, "a", 7), *STORED_ROWS[2:], (APRIL, "c", 5)]
    )


def test_month_filter_prunes_partitions(spark, table):
    table.publish()
    for df in (table.read(), spark.table(table.name)):
        april_df = df.filter("day = DATE '2024-04-01'")
        assert re.search(
            r"PartitionFilters: \[.*day#\d+ = 2024-04-01", get_query_plan(april_df)
        )
        assert to_multiset(april_df) == to_multiset([(APRIL, "a", 3)])


def test_write_is_skipped_when_cursor_is_already_committed(table, rows):
    for position in (1, 1, 2, 1):
        table.append(rows((MARCH, "c", position)), Cursor("feed", position))
    assert to_multiset(table.read()) == to_multiset(
        [*STORED_ROWS, (MARCH, "c", 1), (MARCH, "c", 2)]
    )


def test_pending_for_returns_only_unconsumed_rows(spark, tmp_path, table, rows):
    consumer = Table(spark, "copy", str(tmp_path / "copy"), TableSpec(SCHEMA))
    consumer.append(*table.pending_for(consumer))
    table.append(rows((APRIL, "c", 9)))
    assert to_multiset(table.pending_for(consumer)[0]) == to_multiset([(APRIL, "c", 9)])


def test_version_increments_on_each_write(warehouse):
    date_table = warehouse.table("gold.dim_date")
    for write_count in range(20):
        assert date_table.version == write_count
        date_table.clear()


def test_second_commit_of_same_version_fails(spark, tmp_path):
    storage = Storage(spark, str(tmp_path))
    storage.create_text("commits/1.json", "first")
    with pytest.raises(FileExistsError):
        storage.create_text("commits/1.json", "second")
    assert storage.read_text("commits/1.json") == "first"


def test_copied_table_reads_its_own_files(spark, tmp_path, table):
    copied_table = Table(
        spark,
        "sales",
        str(shutil.copytree(tmp_path / "sales", tmp_path / "copy")),
        TableSpec(SCHEMA, "day"),
    )
    assert all("/copy/" in uri for uri in copied_table.read().inputFiles())
    assert to_multiset(copied_table.read()) == to_multiset(STORED_ROWS)


def test_adopted_files_are_read_in_place_and_never_modified(spark, tmp_path, rows):
    external_path = str(tmp_path / "given")
    rows(*STORED_ROWS).write.parquet(external_path)
    table = Table(spark, "sales", str(tmp_path / "sales"), TableSpec(SCHEMA, "day"))
    table.adopt(external_path)
    table.append(rows((APRIL, "c", 5)))
    table.publish()
    assert to_multiset(spark.table(table.name)) == to_multiset(
        [*STORED_ROWS, (APRIL, "c", 5)]
    )
    upsert(table, rows((MARCH, "a", 7)), ["day", "key"])
    table.adopt(external_path)
    assert to_multiset(table.read()) == to_multiset(
        [(MARCH, "a", 7), *STORED_ROWS[2:], (APRIL, "c", 5)]
    )
    assert to_multiset(table.read(["2024-04-01"])) == to_multiset(
        [(APRIL, "a", 3), (APRIL, "c", 5)]
    )
    assert to_multiset(spark.read.parquet(external_path)) == to_multiset(STORED_ROWS)


def test_upsert_updates_and_inserts_without_rewriting_other_partitions(table, rows):
    april_files = get_input_files(table.read(["2024-04-01"]))
    source_rows = [(MARCH, "a", None), (MARCH, "c", 5), (None, None, 6)]
    for _ in range(2):
        upsert(table, rows(*source_rows), ["day", "key"])
        assert to_multiset(table.read()) == to_multiset(
            [*source_rows, (MARCH, "b", 2), (APRIL, "a", 3)]
        )
    assert get_input_files(table.read(["2024-04-01"])) == april_files


def test_upsert_rejects_duplicate_source_keys(table, rows):
    with pytest.raises(DuplicateKeyError, match="'key': None"):
        upsert(table, rows((MARCH, None, 1), (MARCH, None, 2)), ["day", "key"])
    assert table.version == 1


def test_insert_missing_adds_only_distinct_new_rows(table, rows):
    insert_missing(
        table, rows((MARCH, "a", 1), (MARCH, "a", 8), (MARCH, "a", 8), (None, None, 4))
    )
    assert to_multiset(table.read()) == to_multiset([*STORED_ROWS, (MARCH, "a", 8)])


def test_upsert_greatest_keeps_max_row_across_source_and_target(table, rows):
    source_df = rows((APRIL, "a", 9), (APRIL, "a", 8), (None, None, 0), (APRIL, "c", 1))
    upsert_greatest(table, source_df, ["day", "key"], by=["amount"])
    assert to_multiset(table.read()) == to_multiset(
        [*STORED_ROWS[:3], (None, None, 4), (APRIL, "a", 9), (APRIL, "c", 1)]
    )


def test_merge_keys_must_include_partition_column(table, rows):
    with pytest.raises(ValueError, match="needs day among its keys"):
        upsert(table, rows((APRIL, "b", 9)), ["key"])


def test_merge_deltas_is_idempotent_and_deletes_zero_totals(table, rows):
    deltas_df = rows((APRIL, "a", -3), (None, None, 1), (None, "new", 2))
    for _ in range(2):
        merge_deltas(
            table, deltas_df, ["day", "key"], Cursor("feed", 1), keep="amount > 0"
        )
    assert to_multiset(table.read()) == to_multiset(
        [*STORED_ROWS[:3], (None, None, 5), (None, "new", 2)]
    )


def test_intermediate_results_use_checkpoint_dir_and_staged_files_are_cleaned_up(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert all(
        str(checkpoint_dir) in uri for uri in materialize(spark.range(3)).inputFiles()
    )
    with staged(spark, spark.range(3)) as staged_df:
        assert staged_df.count() == 3 and any(checkpoint_dir.glob("staged-*"))
    assert not any(checkpoint_dir.glob("staged-*"))


def test_scratch_scope_cleans_up_only_its_own_intermediate_results(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope(spark):
        (scoped_df,) = run_in_parallel(spark, lambda: materialize(spark.range(3)))
        files = [Path(urlparse(uri).path) for uri in scoped_df.inputFiles()]
        assert files and all(path.exists() for path in files)
    assert not any(path.exists() for path in files) and unscoped_df.count() == 3


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, getLocalProperty=lambda name: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "rows")


def test_run_in_parallel_waits_for_all_steps_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_in_parallel(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
