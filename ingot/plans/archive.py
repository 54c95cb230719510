"""Move raw files from landing through processed to the archive without modifying their contents."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, nullif

from ingot.operators.dedup import min_row_per_key
from ingot.operators.joins import lookup
from ingot.runtime import staged
from ingot.sources.files import (
    Folder,
    flat_map_files,
    find_available_name,
    list_files,
    move_files,
    with_arrival_times,
)
from ingot.sources.tables import Cursor
from ingot.sources.warehouse import Warehouse

# Name of the cursor that tracks the manifest's run number.
_RUNS = "archive run"


def mark_duplicate_files(files: DataFrame, archived: DataFrame) -> DataFrame:
    """Set duplicate_of to the original with the same checksum: an `archived` file, or else the first to land."""
    archived_originals = archived.filter(isnull("duplicate_of"))
    archived_matches = lookup(
        archived_originals, files.select("checksum").distinct(), ["checksum"], "semi"
    )
    ranking_columns = [
        "checksum",
        "run",
        "landed_at",
        col("file_name").alias("original"),
    ]
    candidates = files.select(ranking_columns).union(
        archived_matches.select(ranking_columns)
    )
    originals = min_row_per_key(
        candidates, ["checksum"], by=["run", "landed_at", "original"]
    )
    with_original = lookup(
        files, originals.select("checksum", "original"), ["checksum"]
    )
    return with_original.withColumn(
        "duplicate_of", nullif("original", "file_name")
    ).drop("original")


def archive_processed(
    spark: SparkSession,
    processed_path: str,
    archive_path: str,
    warehouse_path: str,
    arrivals: DataFrame | None = None,
) -> None:
    """Record the files in `processed_path` in the warehouse's manifest, then move them to the archive.

    The manifest has one row per file, keyed by its archived name: delivered_as, plus a suffix if that name is
    already in use. Manifest rows are written before any file is moved, and each run first completes the previous
    run's pending moves, so every file is recorded exactly once.
    """
    manifest = Warehouse(spark, warehouse_path).table("control.archive_manifest")
    source = Folder(spark, processed_path)
    target = Folder(spark, archive_path, create=True)

    def move_pending_files() -> None:
        if last_run := manifest.position(_RUNS):
            entries = (
                manifest.read()
                .filter(col("run") == last_run)
                .select("delivered_as", "file_name")
            )
            move_files(entries.toDF("file_name", "target_name"), source, target)

    def get_archive_metadata(file: dict) -> Iterator[dict]:
        name = file["delivered_as"]
        yield {
            "file_name": find_available_name(name, source, target),
            "checksum": source.checksum(name, 0, file["file_size"]),
        }

    move_pending_files()
    run_cursor = Cursor(_RUNS, manifest.position(_RUNS) + 1)
    files = with_arrival_times(list_files(spark, source), arrivals).withColumnRenamed(
        "file_name", "delivered_as"
    )
    files = files.drop("modified_at").withColumn("run", lit(run_cursor.position))
    with staged(
        spark,
        flat_map_files(
            files, get_archive_metadata, "file_name string, checksum string"
        ),
    ) as new_files:
        manifest.append(mark_duplicate_files(new_files, manifest.read()), run_cursor)
    move_pending_files()


def archive_landing(
    spark: SparkSession,
    landing_path: str,
    processed_path: str,
    archive_path: str,
    warehouse_path: str,
    arrivals: DataFrame | None = None,
) -> None:
    """Archive every file in a landing folder. All files must already have been processed, e.g. by a stream."""
    source = Folder(spark, landing_path)
    with staged(spark, list_files(spark, source)) as files:
        move_files(files, source, Folder(spark, processed_path, create=True))
    archive_processed(spark, processed_path, archive_path, warehouse_path, arrivals)
