"""Streaming file ingestion from the landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ingot.plans.increments import clean_landed, ingest_files
from ingot.runtime import staged
from ingot.settings import DEFAULTS, Settings
from ingot.sources.files import Folder, stream_files
from ingot.sources.tables import Cursor
from ingot.sources.warehouse import Warehouse
from ingot.streaming.runner import start_stream


def watch_landing(
    warehouse: Warehouse,
    landing_dir: str,
    products_df: DataFrame,
    settings: Settings = DEFAULTS,
    interval: str | None = None,
    arrivals: DataFrame | None = None,
) -> StreamingQuery:
    """Ingest new files from `landing_dir`, routing each line to bronze and silver, to review or to bad records.

    The stream shares its file ledger with the batch load, so a warehouse can switch between the two. The ledger
    also identifies new files and makes batch replays idempotent. A file's arrival time is
    its modification time, unless the `arrivals` delivery log overrides it.
    """
    folder = Folder(warehouse.spark, landing_dir)

    def write_batch(listing_df: DataFrame, _cursor: Cursor) -> None:
        with staged(warehouse.spark, listing_df) as files_df:
            ingest_files(warehouse, folder, files_df, arrivals)
        clean_landed(warehouse, products_df, settings)

    listing_stream_df = stream_files(warehouse.spark, folder)
    return start_stream(
        warehouse,
        listing_stream_df,
        warehouse.table("silver.orders"),
        write_batch,
        interval,
    )
