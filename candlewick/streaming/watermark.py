"""One-minute bars using Spark's built-in watermark and state store: one shuffle and one write per batch.

Windows close at the same lateness threshold as in the aggregator, but only between batches. Until then a
late trade is still included in its bar, and afterwards it is silently dropped. Use this job when low
latency matters and no audit trail of dropped trades is needed.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.operators.bars import finalize_bars, build_partial_bars
from candlewick.operators.lateness import GRACE_S
from candlewick.operators.trades import decode_trades
from candlewick.sources.warehouse import Warehouse
from candlewick.streaming.runner import start


def start_watermark_bars(
    warehouse: Warehouse,
    feed: DataFrame | None = None,
    *,
    every: timedelta | None = None,
    grace_s: int = GRACE_S,
) -> StreamingQuery:
    """Build bars from `feed` (default: the landing table) and append each once the watermark passes its window end."""
    trades = decode_trades(warehouse.trade_feed.read_stream() if feed is None else feed)
    timestamped = trades.withColumn("event_time", F.timestamp_millis("event_time_ms"))
    watermarked = timestamped.withWatermark("event_time", f"{grace_s} seconds")
    bars = finalize_bars(
        build_partial_bars(watermarked, F.window("event_time", "1 minute"))
    )
    return start(
        warehouse.watermark_bars.append_stream(bars),
        warehouse.checkpoint("watermark_bars"),
        every,
    )
