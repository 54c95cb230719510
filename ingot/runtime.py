"""Helpers for multi-step jobs: durable intermediate results, repartitioning and concurrent Spark actions."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from urllib.parse import unquote
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from ingot.sources.storage import Storage

# Spark local property holding the path of the innermost `scratch_scope`. Inherited by `run_in_parallel` threads.
_SCOPE = "ingot.scratch"
# Session config for the input file bytes per range partition. Rows take about 25 times as much space in memory.
_RANGE_BYTES = "spark.ingot.rangeBytes"
_DEFAULT_RANGE_BYTES = 2 << 20
# Spark writes shuffles with up to this many partitions directly to disk. Above that, it buffers and sorts rows first.
_UNBUFFERED_RANGES = 200


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def _shared_folder(spark: SparkSession) -> str:
    """The folder that `spark.checkpoint.dir` names. Only a local session may fall back to a temporary one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if shared_dir := context.getLocalProperty(_SCOPE) or checkpoint_dir:
        return shared_dir.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="ingot-"))
    return context.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{_shared_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Create a scratch directory for the jobs in the block and delete it, with all intermediate data, on exit.

    Job results may depend on that data, so write or collect them before the block exits.
    """
    context = spark.sparkContext
    outer_scope = context.getLocalProperty(_SCOPE)
    with Storage(spark, _shared_folder(spark)).temporary_folder("job") as path:
        context.setLocalProperty(_SCOPE, path)
        try:
            yield
        finally:
            context.setLocalProperty(_SCOPE, outer_scope)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared directory and read them back, so they are computed once and survive executor loss.

    Unlike `checkpoint()`, Parquet preserves column pruning and gives downstream joins accurate size statistics.
    """
    path = scratch_path(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def staged(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize `rows` in a temporary staging directory that is deleted when the block exits.

    The rows are read back through `spark`, so a micro-batch can use adaptive query execution, which is
    disabled in the session of a stateful stream.
    """
    with Storage(spark, _shared_folder(spark)).temporary_folder("staged") as path:
        rows.write.parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)


def task_count(spark: SparkSession) -> int:
    """Return a task count high enough to use every core, even on a cluster that is still scaling up."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if _is_local(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def repartition_for_parallelism(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy rows across all cores. Based on size alone, Spark would use too few tasks."""
    return rows.repartition(task_count(rows.sparkSession), *keys)


def estimate_partition_count(rows: DataFrame) -> int:
    """Estimate how many partitions `rows` needs for each to fit in memory, based on a sample of input file sizes."""
    spark = rows.sparkSession
    files = rows.inputFiles()
    sampled_sizes = [
        Storage(spark, unquote(uri)).size() for uri in files[:: len(files) // 64 + 1]
    ]
    range_bytes = int(spark.conf.get(_RANGE_BYTES, str(_DEFAULT_RANGE_BYTES)))
    target_partitions = (
        sum(sampled_sizes) * len(files) // max(len(sampled_sizes), 1) // range_bytes
    )
    return max(min(target_partitions, _UNBUFFERED_RANGES), target_partitions // 8)


def is_large(rows: DataFrame) -> bool:
    """Return whether the estimated partition count exceeds the number of cores."""
    return (
        estimate_partition_count(rows)
        > rows.sparkSession.sparkContext.defaultParallelism
    )


def repartition_by_range(rows: DataFrame, *keys: str) -> DataFrame:
    """Range-partition `rows` evenly by `keys`, scaling the partition count with the input size.

    A later aggregation or window on these keys, or a superset of them, needs no additional shuffle. This helps when
    it barely reduces the row count, where map-side partial aggregation would only fill memory and spill. Similar
    rows also stay together, so they compress far better than with hash partitioning. Computing the range
    boundaries costs an extra pass over the keys.
    """
    num_partitions = estimate_partition_count(rows)
    if num_partitions > rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartitionByRange(num_partitions, *keys)
    return rows.repartitionByRange(*keys)


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results. All steps finish before any exception is raised."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
