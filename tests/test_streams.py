"""Tests that streaming results match batch results regardless of input batching, ordering and interruptions."""

from __future__ import annotations

import os
import random
import shutil
from datetime import datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest

from ingot.definitions import load_sql_definition
from ingot.plans import increments
from ingot.plans.increments import load_landed_orders
from ingot.plans.layers import Layers
from ingot.plans.products import load_products
from ingot.plans.refresh import Sources
from ingot.streaming import queries
from ingot.streaming.landing import watch_landing
from ingot.streaming.runner import LostCheckpointError
from tests.comparison import assert_matches_sql, to_multiset, get_input_files
from tests.exports import (
    BAR,
    DECEMBER,
    LANDED_TOTALS,
    PARENT_DATASETS,
    write_landing_file,
    seed_from_parent,
    write_exports,
)
from tests.samples import ORDER_HEADER, generate_edge_case_datasets, write_parquet

STREAMED_DATASET = {
    "stream_resent_line_filter": "raw_orders",
    "stream_silver_upsert": "raw_orders",
    "stream_monthly_fact": "raw_orders",
    "stream_quality_monitor": "raw_orders",
    "stream_division_revenue": "fact_orders",
}


def delete_last_checkpoint_commit(location: str) -> None:
    """Simulate a crash after a micro-batch is written to the tables but before Spark commits it to the checkpoint."""
    for commits_dir in Path(location).glob("checkpoints/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda path: int(path.name))
        for path in (last_commit, commits_dir / f".{last_commit.name}.crc"):
            path.unlink(missing_ok=True)


@pytest.mark.parametrize("name", STREAMED_DATASET)
def test_interrupted_stream_over_three_files_matches_batch_result(
    spark, tmp_path, warehouse, run_with_stops, name
):
    datasets = generate_edge_case_datasets(seed=2)
    streamed_name = STREAMED_DATASET[name]
    data_dir = tmp_path / "data"
    rows = datasets.pop(streamed_name)
    random.Random(5).shuffle(rows)
    for static_name, static_rows in datasets.items():
        write_parquet(data_dir / f"{static_name}.parquet", static_name, static_rows)

    def write_part_file(part: int) -> None:
        path = data_dir / f"{streamed_name}.parquet/part-{part}.parquet"
        write_parquet(path, streamed_name, rows[part::3])
        # Backdate each file's modification time to years before that of the previous file.
        os.utime(path, (0, (10 - part) * 10**8))

    def run_stream():
        return getattr(queries, name)(spark, str(data_dir), warehouse.location)

    write_part_file(0)
    run_stream()
    write_part_file(1)
    assert run_with_stops(run_stream)
    delete_last_checkpoint_commit(warehouse.location)
    write_part_file(2)
    assert_matches_sql(run_stream(), load_sql_definition(name), str(data_dir))

    if name == "stream_silver_upsert":
        rejected_df = Layers(spark, str(data_dir)).rejected_orders()
        assert to_multiset(
            warehouse.read("review.latest_orders").drop("bucket")
        ) == to_multiset(rejected_df)


def test_streaming_upsert_reads_only_affected_buckets(spark, tmp_path, warehouse):
    def ingest_batch(part: int, order_numbers: range) -> None:
        values = (
            None,
            "71",
            "10000001",
            str(part),
            "depot.csv",
            1,
            datetime(2024, 3, part),
        )
        rows = [(f"A{order_number:011d}", *values) for order_number in order_numbers]
        write_parquet(
            tmp_path / f"raw_orders.parquet/part-{part}.parquet", "raw_orders", rows
        )
        queries.stream_silver_upsert(spark, str(tmp_path), warehouse.location)

    write_parquet(
        tmp_path / "raw_products.parquet", "raw_products", [("Bar", "10000001", None)]
    )
    ingest_batch(1, range(50))
    silver_df = warehouse.read("silver.latest_orders")
    bucket = silver_df.filter("order_id = 'A00000000000'").first().bucket
    paths = [
        Path(urlparse(uri).path)
        for uri in get_input_files(silver_df.filter(f"bucket != {bucket}"))
    ]
    other_bucket_files = {path: path.read_bytes() for path in paths}
    # Temporarily corrupt the files in all other buckets so that the second batch fails if it reads them.
    for path in other_bucket_files:
        path.write_bytes(b"not Parquet")
    ingest_batch(2, range(1))
    for path, content in other_bucket_files.items():
        path.write_bytes(content)
    assert other_bucket_files and to_multiset(
        warehouse.read("silver.latest_orders").select("order_qty")
    ) == to_multiset([(2,), *[(1,)] * 49])


def test_landing_stream_followed_by_batch_load_processes_each_line_exactly_once(
    spark, tmp_path, warehouse, run_with_stops
):
    sources = write_exports(tmp_path)
    load_products(
        spark,
        sources.products,
        seed_from_parent(warehouse, tmp_path / "parent").location,
    )

    def run_stream():
        watch_landing(
            warehouse, sources.landing, warehouse.read("silver.products")
        ).awaitTermination()

    assert len(run_with_stops(run_stream)) == 5
    delete_last_checkpoint_commit(warehouse.location)
    write_landing_file(
        sources,
        "next.csv",
        3,
        ORDER_HEADER,
        *["A00000000011,2025-12-03,71,10000001,9"] * 2,
    )
    run_stream()

    def get_row_counts() -> list[int]:
        tables = (
            "bronze.orders",
            "silver.orders",
            "review.orders",
            "bad_records.landed_orders",
        )
        return [warehouse.read(table).count() for table in tables]

    assert get_row_counts() == [7, 5, 1, 1]
    load_landed_orders(spark, sources.landing, sources.processed, warehouse.location)
    assert get_row_counts() == [7, 5, 1, 1]
    expected = [*PARENT_DATASETS["fact_orders"], *LANDED_TOTALS, (DECEMBER, BAR, 71, 9)]
    assert to_multiset(warehouse.read("gold.fact_orders")) == to_multiset(expected)


def test_landing_stream_completes_batch_load_interrupted_after_ledger_write(
    spark, tmp_path, warehouse, monkeypatch
):
    landing_dir = write_exports(tmp_path).landing
    with monkeypatch.context() as patch:
        patch.setattr(increments, "fan_out", lambda *args: None)
        increments.ingest_landing(spark, landing_dir, warehouse.location)
    watch_landing(
        warehouse, landing_dir, warehouse.read("silver.products")
    ).awaitTermination()
    row_counts = dict(
        warehouse.read("bronze.orders").groupBy("file_name").count().collect()
    )
    assert row_counts == {"north.csv": 1, "south.csv": 2, "late.csv": 2}


def test_stream_with_trigger_interval_keeps_ingesting_new_files(tmp_path, warehouse):
    sources = write_exports(tmp_path)
    query = watch_landing(
        warehouse,
        sources.landing,
        warehouse.read("silver.products"),
        interval="200 milliseconds",
    )

    def wait_and_count_rows() -> int:
        """Count bronze rows after two more micro-batches, as the first may have listed the directory before this call."""
        completed_batches = len(query.recentProgress)
        while len(query.recentProgress) < completed_batches + 2:
            assert not query.awaitTermination(0.1)
        return warehouse.read("bronze.orders").count()

    try:
        write_landing_file(
            sources,
            "uploading/next.csv",
            3,
            ORDER_HEADER,
            "A00000000011,2025-12-03,71,10000001,9",
        )
        assert wait_and_count_rows() == 5
        Path(sources.landing, "uploading/next.csv").rename(
            Path(sources.landing, "next.csv")
        )
        assert wait_and_count_rows() == 6
    finally:
        query.stop()


def test_stream_ingests_file_weeks_older_than_processed_files(tmp_path, warehouse):
    sources = Sources.under(str(tmp_path))
    for day in (30, 1):
        write_landing_file(sources, f"{day}.csv", day, ORDER_HEADER, "a,b,c,d,e")
        watch_landing(
            warehouse, sources.landing, warehouse.read("silver.products")
        ).awaitTermination()
    assert to_multiset(
        warehouse.read("bronze.orders").select("file_name")
    ) == to_multiset([("30.csv",), ("1.csv",)])


def test_resuming_stream_without_checkpoint_raises(spark, folders, tmp_path, warehouse):
    queries.stream_division_revenue(spark, folders["awkward"], warehouse.location)
    copy_dir = shutil.copytree(
        warehouse.location,
        tmp_path / "copy",
        ignore=shutil.ignore_patterns("checkpoints"),
    )
    with pytest.raises(LostCheckpointError):
        queries.stream_division_revenue(spark, folders["awkward"], str(copy_dir))
