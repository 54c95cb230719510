"""Incrementally load order files from the landing folder into the fact table.

Each file is first registered in a ledger. Each downstream table then processes the rows added upstream since
its cursor, and commits the new cursor together with the data. The next run therefore resumes an interrupted
one from any point, whether or not more files have landed in between.

Files may have any name, and must appear in the landing folder atomically. A file name is loaded only once;
different content under an already loaded name is recorded as rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from ingot.operators.joins import lookup
from ingot.operators.profile import infer_types
from ingot.plans.common import fan_out, read_required
from ingot.plans.history import refresh_gold_from_silver
from ingot.plans.orders import get_accepted_lines, validate_orders, refused_lines
from ingot.runtime import run_in_parallel, materialize
from ingot.schemas import LANDING, ORDER_FIELDS
from ingot.settings import DEFAULTS, Settings
from ingot.sources.csv_files import (
    describe_files,
    get_malformed_records,
    read_records,
    parse_well_formed_records,
    with_header_drift,
)
from ingot.sources.files import (
    LISTING_COLUMNS,
    Folder,
    list_files,
    move_files,
    with_arrival_times,
)
from ingot.sources.warehouse import Warehouse


def _validate_file_headers(files: DataFrame, landing: Folder) -> DataFrame:
    return describe_files(files, landing).withColumn(
        "accepted", col("header").eqNullSafe(",".join(ORDER_FIELDS))
    )


def _find_new_ledger_entries(
    files: DataFrame, landing: Folder, ledger: DataFrame
) -> DataFrame:
    """Return entries for files not yet in the ledger. A rejected file's name may be reused, but not a loaded file's."""
    join_keys = ["file_name", "content_hash"]
    new_files = lookup(
        _validate_file_headers(files, landing),
        ledger.select(*join_keys),
        join_keys,
        "anti",
    )
    loaded_names = ledger.filter("accepted").select(
        "file_name", lit(True).alias("name_taken")
    )
    entries = lookup(new_files, loaded_names, ["file_name"])
    return entries.withColumn("accepted", col("accepted") & isnull("name_taken")).drop(
        "name_taken"
    )


def _normalise_landed_rows(records: DataFrame) -> DataFrame:
    """Parse well-formed records, treating quoted and unquoted empty fields alike, as the source depots do."""
    return parse_well_formed_records(records, ORDER_FIELDS, keep_empty=False)


def ingest_files(
    warehouse: Warehouse,
    landing: Folder,
    files: DataFrame,
    arrivals: DataFrame | None = None,
) -> None:
    """Register any new `files` in the ledger, and append their records to bronze or the bad records table."""
    ledger = warehouse.table("control.landed_files")
    registered_files = ledger.read()
    changed_files = lookup(
        files, registered_files.select(*LISTING_COLUMNS), LISTING_COLUMNS, "anti"
    )
    if ledger.is_empty() or not changed_files.isEmpty():
        ledger.append(
            with_arrival_times(
                _find_new_ledger_entries(changed_files, landing, registered_files),
                arrivals,
            )
        )
    outputs = {
        "bronze.orders": lambda records: _normalise_landed_rows(records).withColumn(
            "origin", lit(LANDING)
        ),
        "bad_records.landed_orders": lambda records: get_malformed_records(
            records, ORDER_FIELDS
        ),
    }
    fan_out(
        warehouse,
        ledger.name,
        lambda df: read_records(df.filter("accepted"), landing, ORDER_FIELDS),
        outputs,
    )


def ingest_landing(
    spark: SparkSession, landing: str, location: str, arrivals: DataFrame | None = None
) -> DataFrame:
    """Append the files currently in `landing` to bronze without cleaning, rejecting those with unexpected headers.

    A file's arrival time is its modification time, unless the delivery log `arrivals` overrides it. Returns the
    listing of processed files, which excludes any that landed during the run.
    """
    folder = Folder(spark, landing)
    files = materialize(list_files(spark, folder))
    ingest_files(Warehouse(spark, location), folder, files, arrivals)
    return files


def report_schema_drift(warehouse: Warehouse) -> DataFrame:
    """Report each landed file's header check result, missing and extra columns, and bronze row count."""
    files = with_header_drift(warehouse.read("control.landed_files"), ORDER_FIELDS)
    row_counts = (
        warehouse.table("bronze.orders").read([LANDING]).groupBy("file_name").count()
    )
    rows_appended = coalesce(when(col("accepted"), col("count")), lit(0))
    return lookup(files, row_counts, ["file_name"]).select(
        "file_name",
        "verdict",
        "missing_columns",
        "extra_columns",
        rows_appended.alias("rows_appended"),
    )


def infer_landing_types(spark: SparkSession, landing: str) -> DataFrame:
    """Infer each field's type per file in `landing` and across the whole folder.

    A mismatch means that a load using schema inference would get a different schema from day to day.
    """
    folder = Folder(spark, landing)
    files = materialize(
        _validate_file_headers(list_files(spark, folder), folder).filter("accepted")
    )
    df = _normalise_landed_rows(
        read_records(with_arrival_times(files, None), folder, ORDER_FIELDS)
    )
    return infer_types(df, ORDER_FIELDS, by="file_name").withColumnRenamed(
        "overall_type", "folder_type"
    )


def clean_landed(
    warehouse: Warehouse, products: DataFrame, settings: Settings = DEFAULTS
) -> None:
    """Validate unprocessed lines in the bronze landing partition, and append them to silver or the review table."""

    def validate_batch(raw: DataFrame) -> DataFrame:
        active_lines = lookup(
            raw, warehouse.read("control.withdrawn_files"), ["file_name"], "anti"
        )
        return validate_orders(active_lines, products, settings)

    outputs = {
        "silver.orders": lambda df: get_accepted_lines(df, settings),
        "review.orders": refused_lines,
    }
    fan_out(warehouse, "bronze.orders", validate_batch, outputs)


def load_landed_orders(
    spark: SparkSession,
    landing: str,
    processed: str,
    location: str,
    settings: Settings = DEFAULTS,
    arrivals: DataFrame | None = None,
) -> None:
    """Load the files in `landing` into the warehouse at `location`, and move them to `processed`.

    Rejected files are also moved; `report_schema_drift` lists them. Each day's files form one batch in the fact
    table, even if they are loaded across several runs.
    """
    warehouse = Warehouse(spark, location)
    products = read_required(warehouse, "silver.products")
    files = ingest_landing(spark, landing, location, arrivals)

    def load_tables() -> None:
        clean_landed(warehouse, products, settings)
        refresh_gold_from_silver(warehouse)

    run_in_parallel(
        spark,
        load_tables,
        lambda: move_files(
            files, Folder(spark, landing), Folder(spark, processed, True)
        ),
    )
