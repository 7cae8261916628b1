"""Helpers for starting streaming jobs and persisting state between micro-batches."""

import time
from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from candlewick.sources import files
from candlewick.sources.schemas import Schema
from candlewick.sources.table import Table
from candlewick.sources.warehouse import Warehouse

BATCH_BYTES_PER_CORE = 64 << 20


def read_bounded_stream(table: Table) -> DataFrame:
    """Stream a landing table with batch size capped to fit cluster memory. A backlog spans several batches."""
    return table.read_stream(
        BATCH_BYTES_PER_CORE * table.spark.sparkContext.defaultParallelism
    )


def start(
    writer: DataStreamWriter, checkpoint: str, every: timedelta | None
) -> StreamingQuery:
    """Start a query with trigger interval `every`. If it is None, process all available data and stop."""
    trigger = (
        {"availableNow": True}
        if every is None
        else {"processingTime": f"{every.total_seconds()} seconds"}
    )
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def start_foreach_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: timedelta | None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` on each micro-batch. The last batch is retried after a crash."""
    return start(stream.writeStream.foreachBatch(process_batch), checkpoint, every)


def with_periodic_task(
    process_batch: Callable[[DataFrame, int], None],
    task: Callable[[], object],
    interval: timedelta | None,
) -> Callable[[DataFrame, int], None]:
    """Wrap `process_batch` to run `task` after it whenever `interval` has elapsed, avoiding concurrent writes."""
    last_run_at = time.monotonic()

    def process_batch_with_task(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal last_run_at
        process_batch(batch_df, batch_id)
        if time.monotonic() - last_run_at >= interval.total_seconds():
            task()
            last_run_at = time.monotonic()

    return process_batch if interval is None else process_batch_with_task


def get_checkpoint_path(warehouse: Warehouse, job: str, output: Table) -> str:
    """Return the checkpoint path for a job that writes `output` by batch ID.

    Raise if `output` exists without its checkpoint, since batch IDs would restart at zero and overwrite old batches.
    """
    checkpoint = warehouse.checkpoint(job)
    if output.exists() and not files.exists(warehouse.spark, checkpoint):
        raise RuntimeError(
            f"{output.path} holds batches, but their checkpoint {checkpoint} is gone"
        )
    return checkpoint


def get_uncommitted_batch_id(warehouse: Warehouse, job: str) -> int | None:
    """Return the ID of the started but uncommitted batch that the job will retry, if any."""

    def get_latest_batch_id(log_name: str) -> int:
        entries = files.glob_paths(
            warehouse.spark, f"{warehouse.checkpoint(job)}/{log_name}/[0-9]*"
        )
        return max((int(path.rpartition("/")[2]) for path in entries), default=-1)

    return (
        started_id
        if (started_id := get_latest_batch_id("offsets"))
        > get_latest_batch_id("commits")
        else None
    )


class BatchStateStore:
    """State passed between micro-batches, stored as a table in the job's checkpoint directory.

    Batches alternate between two directories. Spark commits a batch before it starts the next, so a
    retried batch always finds the previous batch's state intact.
    """

    def __init__(self, warehouse: Warehouse, job: str, schema: Schema):
        checkpoint = warehouse.checkpoint(job)
        paths = [f"{checkpoint}/carry/{name}" for name in ("even", "odd")]
        self._slots = [
            Table(warehouse.spark, path, schema, required=True) for path in paths
        ]

    def read(self, batch_id: int) -> DataFrame:
        """Return the state written by the batch before `batch_id`."""
        slot = self._slots[(batch_id - 1) % 2]
        return slot.read() if batch_id else slot.empty()

    def write(self, state: DataFrame, batch_id: int) -> None:
        """Save `state` for the batch after `batch_id`."""
        self._slots[batch_id % 2].overwrite(state)
