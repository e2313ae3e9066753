"""Write a stream to a warehouse with exactly-once semantics.

Each micro-batch's writes are committed atomically with its batch id. On restart, Spark replays the
in-flight batch, and the id shows whether it was already committed. The committed tables are the
only state, and there is no watermark, so late data is never dropped.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame

from stallbook.sources.schema import Table
from stallbook.sources.scratch import scratch_scope
from stallbook.sources.warehouse import WarehouseTransaction, Warehouse

FILES_PER_BATCH = 1000

BatchStep = Callable[[WarehouseTransaction, DataFrame], object]


def run_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    step: BatchStep,
    every: str | None = None,
) -> None:
    """Apply ``step`` to all new data since the last checkpoint of stream ``name``, then return.

    If ``every`` is a trigger interval such as ``"1 minute"``, keep running until stopped.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    (
        stream.writeStream.foreachBatch(exactly_once(warehouse, name, step))
        .option("checkpointLocation", f"{warehouse.folder}/streams/{name}")
        .trigger(**trigger)
        .start()
        .awaitTermination()
    )
    if name not in warehouse.snapshot().batches:
        # No data has arrived yet. Process an empty batch so the output tables exist for readers.
        with warehouse.change() as txn:
            step(txn, Table.like(name, stream).empty(warehouse.spark))


def exactly_once(
    warehouse: Warehouse, name: str, step: BatchStep
) -> Callable[[DataFrame, int], None]:
    """Wrap ``step`` in an idempotent ``foreachBatch`` function that skips committed batches."""

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= warehouse.snapshot().batches.get(name, -1):
            return
        with scratch_scope(warehouse.spark), warehouse.change() as txn:
            step(txn, batch)
            txn.batches[name] = batch_id

    return process_batch
