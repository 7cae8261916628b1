"""Event-time watermarking and late trade detection.

The watermark (the `horizon` column) is the maximum event time seen so far across all symbols, minus a
grace period. A minute closes once the watermark reaches its end, and a trade that arrives after that is
late. Processing time is not used, so an in-order backlog produces normal bars.

Only `replay_lateness` needs the watermark at every trade. Everything else only needs the arrival that
closed each minute, which takes one aggregation instead of a sort of the whole feed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import with_pushdown_barrier
from candlewick.functions.numbers import safe_divide
from candlewick.functions.times import from_epoch_ms, seconds_between, utc_date
from candlewick.operators.lookup import Lookup
from candlewick.operators.sequences import range_bucket_id
from candlewick.operators.trades import ARRIVAL_ORDER
from candlewick.sources.scratch import materialize

GRACE_S = 5
CANDIDATE_GRACES_S = (0, 1, 5, 15, 60, 300)


def arrival() -> Column:
    """Return a record's position in arrival order as a sortable struct."""
    return F.struct(*ARRIVAL_ORDER).alias("arrival")


def compute_minute_closings(
    events: DataFrame, grace_periods_s: Sequence[int]
) -> DataFrame:
    """Compute `closed_by` per grace period and minute: the arrival that closed it, or null while it is open.

    `events` has the `event_time_ms` and `arrival` of each trade. The result size depends on the time range
    covered, not on the number of trades.
    """
    # Round event times down to a minute start or grace period end, since only those boundaries matter.
    boundaries = [
        f"event_time_ms - pmod(event_time_ms - {grace_s * 1000}, 60000)"
        for grace_s in (0, *grace_periods_s)
    ]
    first_arrivals = events.groupBy(
        F.expr(f"greatest({', '.join(boundaries)}) AS mark")
    ).agg(F.min("arrival").alias("arrival"))
    # Each boundary emits its own minute, and closes the latest minute that ended at least a grace period earlier.
    candidates = first_arrivals.withColumn(
        "grace_s", F.explode(F.lit(list(grace_periods_s)))
    ).selectExpr(
        "grace_s",
        """stack(2, mark div 60000, NULL, floor((mark - grace_s * 1000L) / 60000) - 1, arrival)
           AS (epoch_minute, arrival)""",
    )
    latest_first_window = Window.partitionBy("grace_s").orderBy(F.desc("epoch_minute"))
    return candidates.select(
        "grace_s",
        from_epoch_ms(F.col("epoch_minute") * 60_000).alias("minute"),
        F.min("arrival").over(latest_first_window).alias("closed_by"),
    ).distinct()


def is_late() -> Column:
    """Return whether a trade arrived after its minute closed. Requires a join to the minute closings."""
    return F.coalesce(arrival() > F.col("closed_by"), F.lit(False))


def with_late_trade_metadata(late_trades: DataFrame) -> DataFrame:
    """Add the event date (`dt`) and arrival delay (`lateness_s`) stored with each late trade."""
    lateness = seconds_between("event_time", "received_at").cast("double")
    return late_trades.withColumns({"dt": utc_date("minute"), "lateness_s": lateness})


def replay_lateness(
    trades: DataFrame, grace_s: int = GRACE_S, arrivals: DataFrame | None = None
) -> DataFrame:
    """Compute each trade's watermark at arrival (`horizon`) and its `status`: 'late', 'closed' or 'open'.

    The trades are shuffled once, into range buckets by arrival order. Pass `arrivals` to sample the bucket bounds
    from a source that is cheaper to read, such as the undecoded feed.
    """
    bucket_id = range_bucket_id(trades if arrivals is None else arrivals, ARRIVAL_ORDER)
    bucketed = trades.select(
        *ARRIVAL_ORDER,
        "symbol",
        "trade_id",
        "event_time_ms",
        with_pushdown_barrier(block=bucket_id),
    )
    # The unpartitioned windows are safe: there is one row per bucket, and the bucket count is bounded.
    preceding_window = Window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    max_event_times = (
        bucketed.groupBy("block")
        .agg(F.max("event_time_ms").alias("newest"))
        .select(
            "block",
            F.max("newest").over(preceding_window).alias("newest_before"),
            F.max("newest").over(Window.partitionBy()).alias("newest_of_all"),
        )
    )
    running_window = (
        Window.partitionBy("block")
        .orderBy(*ARRIVAL_ORDER)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    watermark = (
        F.greatest(F.max("event_time_ms").over(running_window), "newest_before")
        - grace_s * 1000
    )
    replayed = bucketed.join(F.broadcast(max_event_times), "block").withColumn(
        "horizon_ms", watermark
    )

    minute_start = F.expr("event_time_ms - event_time_ms % 60000")
    minute_end = minute_start + 60_000
    final_watermark = F.col("newest_of_all") - grace_s * 1000
    return replayed.select(
        "msg_partition",
        "msg_offset",
        "symbol",
        "trade_id",
        from_epoch_ms(minute_start).alias("minute"),
        from_epoch_ms("horizon_ms").alias("horizon"),
        F.when(minute_end <= F.col("horizon_ms"), "late")
        .when(minute_end <= final_watermark, "closed")
        .otherwise("open")
        .alias("status"),
    )


def grace_period_sweep(
    trades: DataFrame, grace_periods_s: Sequence[int] = CANDIDATE_GRACES_S
) -> DataFrame:
    """Count the late trades and affected bars for each candidate grace period."""
    all_trades = materialize(
        trades.select(
            *ARRIVAL_ORDER, "symbol", "minute", "event_time_ms", "price", "qty"
        )
    )
    closings = materialize(
        compute_minute_closings(
            all_trades.select("event_time_ms", arrival()), grace_periods_s
        )
    )
    late_trades = Lookup(closings, ["minute"]).join(
        all_trades, salt_by="msg_offset", where=is_late()
    )
    late_per_bar = late_trades.groupBy("grace_s", "symbol", "minute").agg(
        F.count("*").alias("trades"), F.expr("sum(price * qty) AS quote_volume")
    )
    late_totals = late_per_bar.groupBy("grace_s").agg(
        F.sum("trades").alias("trades"),
        F.count("*").alias("bars"),
        F.sum("quote_volume").alias("quote_volume"),
    )
    # Both sides have at most one row per grace period.
    candidates = all_trades.agg(F.count("*").alias("all_trades")).withColumn(
        "grace_s", F.explode(F.lit(list(grace_periods_s)))
    )
    return candidates.join(F.broadcast(late_totals), "grace_s", "left").select(
        "grace_s",
        F.zeroifnull("trades").alias("late_count"),
        safe_divide(F.zeroifnull("trades"), "all_trades").alias("late_share"),
        F.zeroifnull("bars").alias("bars_affected"),
        F.zeroifnull("quote_volume").alias("late_quote_volume"),
    )
