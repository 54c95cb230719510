"""Shared steps for the load pipelines."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if

from ingot.runtime import run_in_parallel, staged
from ingot.schemas import LANDING
from ingot.settings import Settings
from ingot.sources.csv_files import (
    is_well_formed,
    get_malformed_records,
    read_records,
    parse_well_formed_records,
)
from ingot.sources.files import Folder, list_files, with_arrival_times
from ingot.sources.tables import Cursor, Table
from ingot.sources.warehouse import Warehouse

Step = Callable[[DataFrame], DataFrame]


class MissingTableError(RuntimeError):
    """Raised when a required upstream table has not been loaded."""


def read_required(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Read a table, raising if it has never been loaded so that lookups do not silently miss."""
    table = warehouse.table(table_name)
    if table.version == 0:
        raise MissingTableError(
            f"{table_name} has not been loaded into {warehouse.location}"
        )
    return table.read()


def dictionary(value_maps: DataFrame, map_name: str) -> DataFrame:
    """Return the entries of one business value map, 'city' or 'division'."""
    return value_maps.filter(col("map_name") == map_name)


def split_export(
    records: DataFrame,
    fields: Sequence[str],
    write_rows: Callable[[DataFrame], object],
    bad_records: Table,
    settings: Settings,
    cursor: Cursor | None = None,
) -> None:
    """Pass a full export's well-formed rows to `write_rows`, then overwrite `bad_records` with the malformed ones.

    The cursor is committed with `bad_records`. The files are re-read only if the first pass found malformed records.
    """
    observation = Observation()
    observed = records.observe(
        observation, count_if(~is_well_formed(fields)).alias("malformed")
    )
    write_rows(parse_well_formed_records(observed, fields, settings.export_line_break))
    if observation.get["malformed"]:
        bad_records.overwrite(get_malformed_records(records, fields), cursor)
    else:
        bad_records.clear(cursor)


def ingest_export(
    warehouse: Warehouse, entity: str, source: str, settings: Settings
) -> DataFrame:
    """Overwrite an entity's bronze and bad records tables from a full export, and return the bronze rows."""
    bronze = warehouse.table(f"bronze.{entity}")
    bad_records = warehouse.table(f"bad_records.{entity}")
    folder = Folder(warehouse.spark, source)
    fields = bronze.schema.names
    records = read_records(
        with_arrival_times(list_files(warehouse.spark, folder), None), folder, fields
    )
    split_export(
        records,
        fields,
        lambda df: bronze.overwrite(df.select(*fields)),
        bad_records,
        settings,
    )
    return bronze.read()


def fan_out(
    warehouse: Warehouse, upstream: str, transform: Step, outputs: Mapping[str, Step]
) -> None:
    """Incrementally load each output table from the `upstream` rows added since its cursor.

    The expensive `transform` runs once per distinct cursor position. Positions differ only if a run was interrupted
    between writes. For tables partitioned by origin, only the landing partition is read or written.
    """

    def get_partition(table: Table) -> str | None:
        return LANDING if table.partition_by == "origin" else None

    source = warehouse.table(upstream)
    tables_by_position = defaultdict(list)
    for table in map(warehouse.table, outputs):
        tables_by_position[table.position(upstream)].append(table)
    tables_by_position.pop(source.version, None)
    for tables in tables_by_position.values():
        pending, cursor = source.pending_for(tables[0], get_partition(source))
        with staged(warehouse.spark, transform(pending)) as df:
            writes = (
                partial(
                    table.append, outputs[table.name](df), cursor, get_partition(table)
                )
                for table in tables
            )
            run_in_parallel(warehouse.spark, *writes)
