"""Ingest incoming files into the warehouse with exactly-once semantics.

Each micro-batch runs as one warehouse batch. State lives in warehouse tables rather than a state
store, so there is no watermark and late data is never dropped.
"""

import threading
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from salesmart.session import run_concurrently, small_sorts
from salesmart.sources.tables import Table
from salesmart.sources.warehouse import Batch, Warehouse

# A warehouse supports a single writer, so streams in one application share a lock per warehouse.
_warehouse_locks: dict[str, threading.Lock] = {}


@dataclass(frozen=True)
class Inbox:
    """A landing folder for Parquet files, and the trigger settings for reading it.

    Without an ``interval`` such as "5 minutes", the stream processes the available files and stops.
    """

    folder: str
    files_per_piece: int | None = None
    interval: str | None = None


def follow(
    warehouse: Warehouse,
    inbox: Inbox,
    source: Table,
    name: str,
    apply_piece: Callable[[Batch, DataFrame], None],
) -> StreamingQuery:
    """Start the stream called ``name``, or resume it from its checkpoint in the warehouse.

    After a crash Spark may replay the last micro-batch. Its id is committed atomically with its
    rows, so the replay is detected and skipped.
    """
    progress_key = f"streams.{name}.last_piece"
    write_lock = _warehouse_locks.setdefault(warehouse.root.uri, threading.Lock())

    def process_micro_batch(df: DataFrame, micro_batch_id: int) -> None:
        if micro_batch_id <= warehouse.snapshot().marks.get(progress_key, -1):
            return
        with write_lock, warehouse.batch(name) as batch:
            _, row_count = run_concurrently(
                batch.spark, [partial(apply_piece, batch, df), df.count]
            )
            batch.count(rows_read=row_count)
            batch.marks[progress_key] = micro_batch_id

    reader = warehouse.spark.readStream.schema(source.schema).option(
        "recursiveFileLookup", True
    )
    if inbox.files_per_piece:
        reader = reader.option("maxFilesPerTrigger", inbox.files_per_piece)
    trigger_options = (
        {"processingTime": inbox.interval} if inbox.interval else {"availableNow": True}
    )
    writer = (
        reader.parquet(inbox.folder)
        .writeStream.foreachBatch(process_micro_batch)
        .option("checkpointLocation", f"{warehouse.root.path}/meta/streams/{name}")
        .trigger(**trigger_options)
    )
    # A stream plans its micro-batches with the session config captured when it starts.
    with small_sorts(warehouse.spark):
        return writer.start()
