"""Build one-minute OHLCV bars from trades, fill gaps between bars and repair bars with late trades.

A *partial bar* aggregates any subset of a minute's trades, and partial bars can be merged in any order.
This allows map-side aggregation before the shuffle, even for heavily skewed symbols, and lets a streaming
job carry an open minute's state across micro-batches.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.numbers import (
    AMOUNT_TYPE,
    PRICE_TYPE,
    QUANTITY_TYPE,
    TRADE_SCALE,
    add_amounts,
    from_unscaled,
    to_unscaled,
    is_finite,
)
from candlewick.functions.times import add_minutes, since_epoch, utc_date
from candlewick.operators.trades import ARRIVAL_ORDER
from candlewick.sources.schemas import MEASURES, PRICES

BAR_KEY = ["symbol", "minute"]

# Aggregate function used to merge each partial bar column.
_MERGE_AGGREGATIONS = {
    "opening": "min",
    "closing": "max",
    "high": "max",
    "low": "min",
    "volume": "sum",
    "quote_volume": "sum",
    "trades": "sum",
    "taker_base": "sum",
    "taker_quote": "sum",
    "newest_event_ms": "max",
}


def build_partial_bars(
    trades: DataFrame, *extra_keys: Column, order: Sequence[str] = ARRIVAL_ORDER
) -> DataFrame:
    """Aggregate `trades` into partial bars by symbol and minute. `order` determines the opening and closing trades.

    Spark uses sort-based aggregation to compare structs. To keep the sorted rows narrow, each value is included
    only once and everything else is derived after the sort.
    """
    sort_key = F.struct(*dict.fromkeys([*order, "trade_id", "price"]))
    # Group by minute first, since the feed is already nearly sorted by it.
    return (
        trades.withColumn("opening", sort_key)
        .groupBy("minute", "symbol", *extra_keys)
        .agg(
            F.expr("min(opening) AS opening"),
            F.expr("max(opening) AS closing"),
            F.expr("max(opening.price) AS high"),
            F.expr("min(opening.price) AS low"),
            F.expr("sum(qty) AS volume"),
            F.expr("sum(opening.price * qty) AS quote_volume"),
            F.expr("sum(1L) AS trades"),
            F.expr("sum(IF(is_buyer_maker, 0, qty)) AS taker_base"),
            F.expr("sum(IF(is_buyer_maker, 0, opening.price * qty)) AS taker_quote"),
            F.expr("max(event_time_ms) AS newest_event_ms"),
        )
    )


def merge_partial_bars(partial_bars: DataFrame) -> DataFrame:
    """Merge partial bars into one per symbol and minute."""
    agg_exprs = [
        F.expr(f"{agg_func}({name}) AS {name}")
        for name, agg_func in _MERGE_AGGREGATIONS.items()
    ]
    return partial_bars.groupBy("minute", "symbol").agg(*agg_exprs)


def finalize_bars(partial_bars: DataFrame) -> DataFrame:
    """Convert merged partial bars to final bars. Sums keep full precision until they are rounded here."""
    return partial_bars.selectExpr(
        *BAR_KEY,
        "CAST(minute AS date) AS dt",
        "opening.price AS open",
        "high",
        "low",
        "closing.price AS close",
        "volume",
        f"CAST(quote_volume AS {AMOUNT_TYPE}) AS quote_volume",
        "trades",
        "taker_base",
        f"CAST(taker_quote AS {AMOUNT_TYPE}) AS taker_quote",
        "opening.trade_id AS first_trade_id",
        "closing.trade_id AS last_trade_id",
    )


def ohlcv_bars(trades: DataFrame, order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Build one bar per symbol and minute with trades. Late and duplicate trades are included."""
    return finalize_bars(build_partial_bars(trades, order=order))


def corrected_bars(trades: DataFrame) -> DataFrame:
    """Build bars as the exchange does, with trades deduplicated and ordered by trade ID."""
    dedup_keys = ["event_time_ms", "trade_id", *BAR_KEY]
    first_arrival = F.min(
        F.struct(*ARRIVAL_ORDER, "price", "qty", "is_buyer_maker")
    ).alias("first_arrival")
    deduplicated = (
        trades.groupBy(*dedup_keys)
        .agg(first_arrival)
        .select(*dedup_keys, "first_arrival.*")
    )
    return ohlcv_bars(deduplicated, order=("trade_id", "event_time_ms"))


def densify_bars(bars: DataFrame) -> DataFrame:
    """Forward-fill gaps between bars within each symbol-day, using flat candles at the previous close."""
    day_window = Window.partitionBy("symbol", utc_date("minute")).orderBy("minute")
    epoch_minute = since_epoch("MINUTE", "minute")
    minutes_to_next = F.coalesce(
        F.lead(epoch_minute).over(day_window) - epoch_minute, F.lit(1)
    )
    exploded = bars.withColumn("span", minutes_to_next).withColumn(
        "step", F.expr("explode(sequence(0, span - 1))")
    )
    measure_exprs = [
        f"IF(step = 0, {name}, {'close' if name in PRICES else 0}) AS {name}"
        for name in MEASURES
    ]
    dense_bars = exploded.withColumn("minute", add_minutes("minute", F.col("step")))
    return dense_bars.selectExpr(*BAR_KEY, *measure_exprs, "step > 0 AS is_filled")


def aggregate_late_trades(late_trades: DataFrame) -> DataFrame:
    """Aggregate recorded late trades by symbol and minute.

    Trades are deduplicated by ID, and those with a non-finite price or quantity are dropped.
    """
    decimal_type = f"decimal(34,{TRADE_SCALE})"
    deduplicated = (
        late_trades.filter(is_finite("price") & is_finite("qty"))
        .groupBy(*BAR_KEY, "trade_id")
        .agg(
            F.max("price").try_cast(decimal_type).alias("price"),
            F.max("qty").try_cast(decimal_type).alias("qty"),
        )
    )
    price, qty = F.col("price"), F.col("qty")
    exact_notional = price.try_cast(PRICE_TYPE) * qty.try_cast(QUANTITY_TYPE)
    # Split larger operands into integer and fractional parts so the partial products do not overflow.
    price_fraction = F.pmod(price, 1)
    qty_fraction = F.pmod(qty, 1)
    high_order_terms = F.try_add(
        F.try_multiply(F.floor(price), to_unscaled(qty, TRADE_SCALE)),
        F.floor(qty) * to_unscaled(price_fraction, TRADE_SCALE),
    )
    low_order_sum = to_unscaled(
        F.sum(price_fraction * qty_fraction).cast(AMOUNT_TYPE), 12
    )
    fallback_sum = from_unscaled(
        F.try_add(
            F.try_multiply(
                F.try_sum(high_order_terms), F.lit(10 ** (12 - TRADE_SCALE))
            ),
            low_order_sum,
        )
    )
    return deduplicated.groupBy(*BAR_KEY).agg(
        F.count("*").alias("late_count"),
        F.sum(qty).cast(AMOUNT_TYPE).alias("late_volume"),
        F.when(
            F.every(exact_notional.isNotNull()), F.sum(exact_notional).cast(AMOUNT_TYPE)
        )
        .when(F.every(high_order_terms.isNotNull()), fallback_sum)
        .alias("late_quote_volume"),
        F.max(price).alias("late_high"),
        F.min(price).alias("late_low"),
        F.min("trade_id").alias("lowest_id"),
        F.min_by(price, "trade_id").alias("lowest_id_price"),
        F.max("trade_id").alias("highest_id"),
        F.max_by(price, "trade_id").alias("highest_id_price"),
    )


def repair_bars(bars: DataFrame, late_trades: DataFrame) -> DataFrame:
    """Merge late trades into existing bars, creating a new bar for any minute that has only late trades."""

    def add_late_amount(col_name: str) -> Column:
        return add_amounts(
            F.zeroifnull(col_name), F.zeroifnull(f"late_{col_name}")
        ).alias(col_name)

    return bars.join(aggregate_late_trades(late_trades), BAR_KEY, "full").select(
        *BAR_KEY,
        F.expr(
            "IF(open IS NULL OR lowest_id < first_trade_id, lowest_id_price, open) AS open"
        ),
        F.greatest("high", "late_high").alias("high"),
        F.least("low", "late_low").alias("low"),
        F.expr(
            "IF(close IS NULL OR highest_id > last_trade_id, highest_id_price, close) AS close"
        ),
        add_late_amount("volume"),
        add_late_amount("quote_volume"),
        (F.zeroifnull("trades") + F.zeroifnull("late_count")).alias("trades"),
        F.zeroifnull("late_count").alias("late_count"),
        utc_date("minute").alias("dt"),
    )
