"""Start Structured Streaming queries with exactly-once writes to warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ingot.runtime import task_count
from ingot.sources.storage import Storage
from ingot.sources.tables import Cursor, Table
from ingot.sources.warehouse import Warehouse

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_START_LOCK = Lock()
# Name of the cursor that tracks the micro-batches committed to a table.
_BATCH_CURSOR_NAME = "stream"


class LostCheckpointError(RuntimeError):
    """A table has committed batches but no stream checkpoint, so new batches would be mistaken for replays."""


@contextmanager
def _stream_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A streaming query copies them at startup."""
    defaults = {
        # State that is never evicted must be stored on disk rather than on the executor heap.
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
        # Tracking the row count would add an extra lookup for every key written.
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        # Each shuffle partition has its own state store, and AQE cannot coalesce them.
        "spark.sql.shuffle.partitions": str(task_count(spark)),
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start_stream(
    warehouse: Warehouse,
    stream_df: DataFrame,
    target: Table,
    write_batch: Callable[[DataFrame, Cursor], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call `write_batch` on each micro-batch of `stream_df`, resuming from the checkpoint for `target`.

    Spark replays the unfinished batch after a restart. `write_batch` must pass the cursor to each table it
    writes, `target` last, so tables that already committed the batch skip it. With a trigger `interval` such
    as '5 minutes' the query keeps running; without one it processes the available input and stops.
    """
    checkpoint = warehouse.checkpoint_of(target.name)
    if target.position(_BATCH_CURSOR_NAME) and not Storage(
        warehouse.spark, checkpoint
    ).exists("offsets"):
        raise LostCheckpointError(
            f"restore {checkpoint}, or rebuild {target.name} in a new warehouse"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        cursor = Cursor(_BATCH_CURSOR_NAME, batch_id + 1)
        if not target.includes(cursor):
            write_batch(batch_df, cursor)
        else:
            # Spark commits a batch's state only if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()

    writer = (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
    )
    triggered_writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with _START_LOCK, _stream_defaults(warehouse.spark):
        return triggered_writer.start()
