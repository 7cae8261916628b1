"""Aggregate the live trade feed into one-minute bars and route late trades to a separate table.

Spark's built-in watermark is unsuitable here. It only advances between micro-batches, so the bars would
depend on batch boundaries, and it silently drops late rows. Instead, each batch determines which arrival
closed each minute, and open minutes are kept in state as partial bars. The trade with the latest event
time is always in an open minute, so the state also preserves the watermark.

Every record goes to exactly one of: a written bar, an open bar, the late trades table or the quarantine table.
"""

from contextlib import ExitStack
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.functions.numbers import PRICE_TYPE
from candlewick.operators.bars import (
    finalize_bars,
    merge_partial_bars,
    build_partial_bars,
)
from candlewick.operators.lateness import (
    GRACE_S,
    arrival,
    is_late,
    with_late_trade_metadata,
    compute_minute_closings,
)
from candlewick.operators.lookup import Lookup
from candlewick.operators.trades import (
    parse_feed,
    reject_future_trades,
    get_rejected_records,
    get_valid_trades,
)
from candlewick.session import run_in_parallel
from candlewick.sources.partitioning import repartition_feed
from candlewick.sources.scratch import cached
from candlewick.sources.warehouse import Warehouse
from candlewick.streaming.compaction import compact_stores
from candlewick.streaming.counters import get_counter_after_batch, record_counters
from candlewick.streaming.heartbeat import beat
from candlewick.streaming.runner import (
    BatchStateStore,
    get_checkpoint_path,
    with_periodic_task,
    start_foreach_batch,
)

JOB = "aggregator"

_ARRIVAL_FIELDS_DDL = "received_at:timestamp_ntz,msg_partition:bigint,msg_offset:bigint"
_BOUNDARY_TRADE_TYPE = (
    f"struct<{_ARRIVAL_FIELDS_DDL},trade_id:bigint,price:{PRICE_TYPE}>"
)
OPEN_BARS = {
    "symbol": "string",
    "minute": "timestamp_ntz",
    "opening": _BOUNDARY_TRADE_TYPE,
    "closing": _BOUNDARY_TRADE_TYPE,
    "high": PRICE_TYPE,
    "low": PRICE_TYPE,
    "volume": "decimal(38,8)",
    "quote_volume": "decimal(38,16)",
    "trades": "bigint",
    "taker_base": "decimal(38,8)",
    "taker_quote": "decimal(38,16)",
    "newest_event_ms": "bigint",
}

# Nulls sort first, so this sentinel precedes every arrival in the current batch.
_EARLIER_BATCH_ARRIVAL = (
    f"CAST(struct(NULL, NULL, NULL) AS struct<{_ARRIVAL_FIELDS_DDL}>)"
)


class Aggregator:
    """An idempotent micro-batch handler. A retried batch overwrites only its own output."""

    def __init__(
        self,
        warehouse: Warehouse,
        grace_s: int = GRACE_S,
        max_lead_s: int | None = None,
    ):
        if grace_s < 0:
            raise ValueError("the grace period cannot be negative")
        self._warehouse = warehouse
        self._grace_s = grace_s
        self._max_lead_s = max_lead_s
        self._open_bars = BatchStateStore(warehouse, JOB, OPEN_BARS)

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        warehouse = self._warehouse
        state_df = self._open_bars.read(batch_id)
        with ExitStack() as stack:
            parsed_df = stack.enter_context(cached(self._parse(batch_df)))
            trades_df = get_valid_trades(parsed_df)
            rejected_df = get_rejected_records(parsed_df)

            prior_event_times_df = state_df.selectExpr(
                "newest_event_ms", _EARLIER_BATCH_ARRIVAL
            )
            event_times_df = trades_df.select("event_time_ms", arrival()).union(
                prior_event_times_df
            )
            closings = Lookup(
                stack.enter_context(
                    cached(compute_minute_closings(event_times_df, [self._grace_s]))
                ),
                ["minute"],
            )
            flagged_df = closings.join(trades_df, salt_by="msg_offset").withColumn(
                "is_late", is_late()
            )

            partial_bars_df = merge_partial_bars(
                build_partial_bars(flagged_df.filter("NOT is_late")).unionByName(
                    state_df
                )
            )
            bars_df = stack.enter_context(
                cached(closings.join(partial_bars_df, salt_by="symbol"))
            )
            closed_bars_df = bars_df.filter("closed_by IS NOT NULL")
            run_in_parallel(
                warehouse.spark,
                lambda: warehouse.bronze_bars.append_batch(
                    finalize_bars(closed_bars_df), batch_id
                ),
                lambda: warehouse.late_trades.append_batch(
                    with_late_trade_metadata(flagged_df.filter("is_late")), batch_id
                ),
                lambda: warehouse.stream_quarantine.append_batch(rejected_df, batch_id),
                lambda: record_counters(
                    warehouse.stream_counters,
                    flagged_df,
                    rejected_df,
                    closed_bars_df,
                    batch_id,
                ),
                lambda: self._open_bars.write(
                    bars_df.filter("closed_by IS NULL"), batch_id
                ),
            )
        beat(
            warehouse,
            JOB,
            get_counter_after_batch(
                warehouse.stream_counters, "windows_written", batch_id
            ),
        )

    def _parse(self, batch_df: DataFrame) -> DataFrame:
        parsed_df = parse_feed(repartition_feed(batch_df).drop("msg_key"))
        if self._max_lead_s is not None:
            parsed_df = reject_future_trades(parsed_df, self._max_lead_s)
        # Only quarantined records need the raw payload.
        return parsed_df.withColumn(
            "msg_value", F.expr("IF(reason IS NULL, NULL, msg_value)")
        )


def start_aggregator(
    warehouse: Warehouse,
    feed_df: DataFrame | None = None,
    *,
    every: timedelta | None = None,
    grace_s: int = GRACE_S,
    max_lead_s: int | None = None,
    compact_every: timedelta | None = None,
) -> StreamingQuery:
    """Start aggregating `feed_df`: a stream from a broker topic or, by default, the warehouse's landing files.

    Records may be in any order within a batch, but batches must follow arrival order. Minutes that are
    still open when the job stops are not emitted until it resumes. With `max_lead_s`, trades whose event time
    exceeds their arrival time by more than that many seconds are quarantined instead of advancing the watermark.
    With `compact_every`, completed date partitions are compacted at that interval, after a batch.
    """
    stream_df = warehouse.trade_feed.read_stream() if feed_df is None else feed_df
    checkpoint_path = get_checkpoint_path(warehouse, JOB, warehouse.stream_counters)
    process_batch = with_periodic_task(
        Aggregator(warehouse, grace_s, max_lead_s),
        lambda: compact_stores(warehouse),
        compact_every,
    )
    return start_foreach_batch(stream_df, process_batch, checkpoint_path, every)
