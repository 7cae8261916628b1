"""Maintain corrected bars by deduplicating resent trades and accepting arbitrarily late ones.

This requires the full trade history. It is stored in a ledger table partitioned by event hour rather than in
streaming state, which would grow without bound. Each batch reads only the affected minutes, and rewrites only
the shards in which an existing bar changes.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.functions.times import since_epoch
from candlewick.operators.bars import BAR_KEY, corrected_bars
from candlewick.operators.trades import decode_trades
from candlewick.session import run_in_parallel
from candlewick.sources.partitioning import repartition_feed
from candlewick.sources.scratch import cached
from candlewick.sources.table import Table
from candlewick.sources.warehouse import Warehouse
from candlewick.streaming.runner import (
    get_checkpoint_path,
    read_bounded_stream,
    start_foreach_batch,
)


def _with_epoch_hour(df: DataFrame) -> DataFrame:
    return df.withColumn("epoch_hour", since_epoch("HOUR", "minute"))


def _read_overlapping_ledger(ledger: Table, trades_df: DataFrame) -> DataFrame:
    """Read ledger rows in the minute range that `trades_df` spans in each hour. Predicate pushdown skips the rest."""
    minute_start_ms = F.expr("event_time_ms - event_time_ms % 60000")
    time_ranges = (
        trades_df.groupBy("epoch_hour")
        .agg(F.min(minute_start_ms), F.max(minute_start_ms) + 59_999)
        .collect()
    )
    predicate = " OR ".join(
        f"event_time_ms >= {start_ms} AND event_time_ms <= {end_ms}"
        for _, start_ms, end_ms in time_ranges
    )
    return ledger.read_partitions(hour for hour, _, _ in time_ranges).filter(
        predicate or "false"
    )


def revise_bars(warehouse: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
    """Append a batch's trades to the ledger, and upsert the affected bars, recomputed from new and existing trades."""
    ledger = warehouse.trade_ledger
    ledger.recover()
    with cached(
        _with_epoch_hour(decode_trades(repartition_feed(batch_df))).drop("event_time")
    ) as trades_df:
        existing_df = _read_overlapping_ledger(ledger, trades_df).filter(
            f"batch_id != {batch_id}"
        )
        existing_df = existing_df.join(
            trades_df.select(*BAR_KEY).distinct(), BAR_KEY, "left_semi"
        ).drop("batch_id")
        revised_bars_df = _with_epoch_hour(
            corrected_bars(trades_df.unionByName(existing_df))
        )
        run_in_parallel(
            warehouse.spark,
            lambda: ledger.append_batch(trades_df, batch_id),
            lambda: warehouse.corrected_bars.upsert(revised_bars_df, BAR_KEY),
        )


def start_corrections(
    warehouse: Warehouse,
    feed_df: DataFrame | None = None,
    *,
    every: timedelta | None = None,
) -> StreamingQuery:
    """Start updating corrected bars from `feed_df`, the landing feed by default. Batches may arrive in any order."""
    stream_df = (
        read_bounded_stream(warehouse.trade_feed) if feed_df is None else feed_df
    )
    checkpoint_path = get_checkpoint_path(
        warehouse, "corrections", warehouse.trade_ledger
    )
    return start_foreach_batch(
        stream_df, partial(revise_bars, warehouse), checkpoint_path, every
    )
