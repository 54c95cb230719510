"""List, read, checksum and move arbitrarily named input files in Spark tasks, representing files as rows.

Spark's built-in file sources cannot handle arbitrary file names. They skip names that start with `_`
or `.`, fail on colons and infer compression from the extension. They also cannot exclude files that a table
records as already loaded without collecting all the names to the driver.
"""

from __future__ import annotations

import hashlib
import io
import itertools
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, greatest, lit, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ingot.operators.joins import lookup
from ingot.runtime import repartition_for_parallelism
from ingot.sources.storage import Storage

LISTING_SCHEMA = "file_name string, file_size bigint, modified_at timestamp_ntz"
LISTING_COLUMNS = ("file_name", "file_size", "modified_at")
CHUNK_BYTES = 1 << 20


class Folder:
    """A folder accessible from executors. A single-file path is treated as a folder containing only that file."""

    def __init__(self, spark: SparkSession, path: str, create: bool = False):
        storage = Storage(spark, str(path))
        if create:
            storage.create_folder()
        self.filesystem, root = arrow_fs.FileSystem.from_uri(
            re.sub(r"^s3[an]:", "s3:", storage.uri())
        )
        root_info = self.filesystem.get_file_info(root)
        if root_info.type == arrow_fs.FileType.NotFound:
            raise FileNotFoundError(f"{path} does not exist")
        self.root, _, self._only = (
            root.rpartition("/") if root_info.is_file else (root.rstrip("/"), "", "")
        )

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        return (
            self.filesystem.get_file_info(self.path(name)).type
            != arrow_fs.FileType.NotFound
        )

    def open(self, name: str) -> io.BufferedReader:
        return io.BufferedReader(self.filesystem.open_input_file(self.path(name)))

    def listing(self) -> pa.Table:
        """List files sorted by name. Not recursive, so in-progress uploads can be staged in a subfolder."""
        selector = (
            [self.path(self._only)] if self._only else arrow_fs.FileSelector(self.root)
        )
        entries = self.filesystem.get_file_info(selector)
        rows = sorted(
            (entry.base_name, entry.size, entry.mtime_ns // 1000)
            for entry in entries
            if entry.is_file
        )
        schema = pa.schema(
            zip(LISTING_COLUMNS, [pa.string(), pa.int64(), pa.timestamp("us")])
        )
        return pa.Table.from_pylist(
            [dict(zip(LISTING_COLUMNS, row)) for row in rows], schema
        )

    def checksum(self, name: str, start: int, size: int) -> str:
        """Compute the SHA-256 of up to `size` bytes from offset `start`, reading in chunks."""
        digest = hashlib.sha256()
        with self.open(name) as stream:
            stream.seek(start)
            while chunk := stream.read(min(CHUNK_BYTES, start + size - stream.tell())):
                digest.update(chunk)
        return digest.hexdigest()


def _list_files_per_row(trigger_df: DataFrame, folder: Folder) -> DataFrame:
    def list_folder(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _ in batches:
            yield from folder.listing().to_batches(100_000)

    return trigger_df.mapInArrow(list_folder, LISTING_SCHEMA)


def list_files(spark: SparkSession, folder: Folder) -> DataFrame:
    """List the folder's files when the DataFrame is evaluated. Materialize the result before reusing it."""
    return _list_files_per_row(spark.range(1, numPartitions=1), folder)


def stream_files(spark: SparkSession, folder: Folder) -> DataFrame:
    """Stream a full folder listing in every micro-batch. The consumer must track which files it has processed."""
    return _list_files_per_row(
        spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        ),
        folder,
    )


def flat_map_files(
    files_df: DataFrame, func: Callable[[dict], Iterable[dict]], result_ddl: str
) -> DataFrame:
    """Apply `func` to each row in parallel, emitting one row per result with the `result_ddl` columns appended."""
    schema = StructType(
        [*files_df.schema.toNullable(), *StructType.fromDDL(result_ddl)]
    )
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (
            row | result
            for batch in batches
            for row in batch.to_pylist()
            for result in func(row)
        )
        while rows := list(itertools.islice(results, 16)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return repartition_for_parallelism(files_df).mapInArrow(process_partition, schema)


def split_into_byte_ranges(files_df: DataFrame, size: int) -> DataFrame:
    """Return one row per range of `size` bytes, with its `start` offset. Empty files also get one range."""
    max_offset = greatest(col("file_size") - 1, lit(0))
    return files_df.withColumn(
        "start",
        explode(sequence(lit(0).cast("long"), max_offset, lit(size).cast("long"))),
    )


def with_arrival_times(files_df: DataFrame, arrivals_df: DataFrame | None) -> DataFrame:
    """Add landed_at from a delivery log (file_name, landed_at), falling back to the mtime, which copying resets."""
    if arrivals_df is None:
        return files_df.withColumn("landed_at", col("modified_at"))
    joined_df = lookup(
        files_df,
        arrivals_df.groupBy("file_name").agg(F.max("landed_at").alias("landed_at")),
        ["file_name"],
    )
    return joined_df.withColumn("landed_at", coalesce("landed_at", "modified_at"))


def find_available_name(name: str, source: Folder, target: Folder) -> str:
    """Return `name` if unused in `target`; otherwise add the first suffix ('~1', '~2', ...) unused in both folders."""
    candidates = (f"{name}~{suffix}" for suffix in itertools.count(1))
    return (
        next(
            candidate
            for candidate in candidates
            if not (target.has(candidate) or source.has(candidate))
        )
        if target.has(name)
        else name
    )


def move_files(files_df: DataFrame, source: Folder, target: Folder) -> None:
    """Move each file_name to its target_name, or to an available name if that column is absent. Never overwrites.

    Files that were already moved, or whose target_name already exists, are skipped, so reruns are idempotent.
    """
    if not source.filesystem.equals(target.filesystem) or source.root == target.root:
        raise ValueError(
            f"{source.root} and {target.root} must be two folders of one file system"
        )

    def move_file(file: dict) -> Iterator[dict]:
        target_name = file.get("target_name") or find_available_name(
            file["file_name"], source, target
        )
        if source.has(file["file_name"]) and not target.has(target_name):
            source.filesystem.move(
                source.path(file["file_name"]), target.path(target_name)
            )
            yield {"moved_to": target_name}

    flat_map_files(files_df, move_file, "moved_to string").write.format("noop").mode(
        "append"
    ).save()
