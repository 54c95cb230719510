"""Readers for Parquet extracts named `<dataset>.parquet`, each a single file or a folder of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ingot.schemas import DATASETS

BATCH_BYTES = 64 << 30


def dataset_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema, which also avoids a schema inference job."""
    return spark.read.schema(DATASETS[name]).parquet(dataset_path(data_dir, name))


def stream_dataset(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream files as they are added to the dataset, reading about `batch_bytes` per micro-batch."""
    # By default Spark ignores a file that was modified over a week before the newest one it has seen.
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="36500d"
    )
    # The file stream source rejects a single-file path, but accepts a glob that matches a file or a folder.
    glob_pattern = dataset_path(data_dir, f"{{{name}}}")
    return reader.schema(DATASETS[name]).parquet(glob_pattern)
