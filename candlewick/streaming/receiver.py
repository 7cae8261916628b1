"""The receiver forwards live frames unchanged, keyed by symbol.

The live feed cannot be replayed, so the receiver avoids any processing that could fail on a malformed frame.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from candlewick.operators.trades import route_frames
from candlewick.sources import files
from candlewick.sources.broker import KafkaTopic
from candlewick.sources.partitioning import repartition_feed
from candlewick.sources.schemas import TRADE_FEED
from candlewick.sources.warehouse import Warehouse
from candlewick.streaming.counters import (
    get_counter_after_batch,
    record_receiver_counters,
)
from candlewick.streaming.heartbeat import beat
from candlewick.streaming.runner import (
    get_checkpoint_path,
    read_bounded_stream,
    start_foreach_batch,
)

JOB = "receiver"


def start_receiver_stream(
    warehouse: Warehouse,
    feed: DataFrame | None = None,
    *,
    topic: KafkaTopic | None = None,
    every: timedelta | None = None
) -> StreamingQuery:
    """Forward frames from `feed` (default: the landing table) to `topic` or the warehouse, and count them.

    Each frame keeps its partition and offset, so per-symbol ordering can be recovered.
    """
    sink = topic or warehouse.forwarded_frames
    counters = warehouse.receiver_counters

    def forward_batch(records: DataFrame, batch_id: int) -> None:
        frames = route_frames(repartition_feed(records))
        sink.publish_batch(frames, batch_id)
        # Payloads are too large to cache. Count frames from the written files, or recompute them for a Kafka sink.
        record_receiver_counters(
            counters, records, frames if topic else sink.read_batch(batch_id), batch_id
        )
        beat(warehouse, JOB, get_counter_after_batch(counters, "published", batch_id))

    stream = read_bounded_stream(warehouse.trade_feed) if feed is None else feed
    return start_foreach_batch(
        stream, forward_batch, get_checkpoint_path(warehouse, JOB, counters), every
    )


def forwarded_feed(
    warehouse: Warehouse, max_bytes_per_batch: int | None = None
) -> DataFrame:
    """Read the receiver's stored frames as a stream for the aggregator. Either job can stop independently."""
    if not warehouse.forwarded_frames.exists():
        files.make_folder(warehouse.spark, warehouse.forwarded_frames.path)
    frames = warehouse.forwarded_frames.read_stream(max_bytes_per_batch)
    return frames.withColumnRenamed("route_key", "msg_key").select(*TRADE_FEED)
