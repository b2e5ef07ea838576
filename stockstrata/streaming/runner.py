"""Run streaming queries over the input received since their last run."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame

from stockstrata.lake import Lake
from stockstrata.operators.combine import literal_rows
from stockstrata.session import default_settings
from stockstrata.storage.batches import FoldedTable

# Maximum input size per micro-batch; a larger backlog is split across several batches.
MAX_BATCH_BYTES = 64 * 1024**3

# These jobs have no watermark, so any state is unbounded and would outgrow the heap.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def run_available_now(
    lake: Lake,
    name: str,
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
) -> None:
    """Process all new stream input with ``apply_batch``, then stop.

    Offsets and state are checkpointed in the warehouse, alongside the output tables.
    After an interruption, Spark replays the last micro-batch with the same ID, so ``apply_batch``
    must be idempotent. If the stream has never had input, ``apply_batch`` is called with one empty
    batch to create its tables.
    """
    checkpoint = lake.warehouse.path / "_streams" / name
    writer = (
        stream.writeStream.foreachBatch(apply_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", str(checkpoint))
        .trigger(availableNow=True)
    )
    with default_settings(lake.spark, _ROCKSDB_STATE_CONFIG):
        query = writer.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
    if not (checkpoint / "commits").names():
        apply_batch(literal_rows(lake.spark, [], stream.schema), -1)


def run_with_staging(
    lake: Lake,
    stream: DataFrame,
    pending: FoldedTable,
    target: FoldedTable,
    transform: Callable[[DataFrame], DataFrame],
    output_mode: str = "append",
) -> DataFrame:
    """Stage new stream input in ``pending``, then transform it and merge it into ``target``.

    ``transform`` may read a large table, since it runs once per run rather than once per
    micro-batch. Returns the contents of ``target``.
    """
    pending.hand_over(target, transform)
    run_available_now(
        lake,
        target.name,
        stream,
        partial(_stage_batch, pending, output_mode),
        output_mode,
    )
    pending.hand_over(target, transform)
    return target.read()


def _stage_batch(
    pending: FoldedTable, output_mode: str, batch: DataFrame, batch_id: int
) -> None:
    if output_mode == "update" and pending.last_batch() == batch_id:
        # The replayed batch is already stored, but must be evaluated to update the state store.
        batch.write.format("noop").mode("overwrite").save()
    pending.add(batch, batch_id)
