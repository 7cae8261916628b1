"""Rolling metrics for every candle. Window partitions cover a symbol-day rather than a symbol's full history."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.numbers import subtract_amounts, safe_divide
from candlewick.functions.times import MINUTES_PER_DAY, since_epoch

EMA_SPANS = (12, 26)

# Upper bound on the natural log of any weight within a block, well below double overflow.
_MAX_LOG_WEIGHT = 500


def rolling_measures(candles: DataFrame, window_minutes: int = 60) -> DataFrame:
    """Compute VWAP, taker buy ratio, high, low and volatility over the `window_minutes` ending with each candle.

    Candles at the end of a day are replicated into the next day's partition, only as lookback for its first windows.
    """
    projected = candles.select(
        "symbol",
        "minute",
        since_epoch("MINUTE", "minute").alias("clock"),
        "volume",
        *[
            F.col(name).cast("double")
            for name in ("quote_volume", "taker_base", "high", "low")
        ],
        F.pow(safe_divide(subtract_amounts("close", "open"), "open"), 2).alias(
            "squared_return"
        ),
    )
    candle_day = F.floor(F.col("clock") / MINUTES_PER_DAY)
    last_affected_day = F.floor((F.col("clock") + window_minutes - 1) / MINUTES_PER_DAY)
    replicated = projected.withColumn(
        "day", F.explode(F.sequence(candle_day, last_affected_day))
    )

    day_window = Window.partitionBy("symbol", "day").orderBy("clock")
    trailing_window = day_window.rangeBetween(1 - window_minutes, 0)
    # Volume determines whether the ratios are defined, so compute it exactly as the difference of two running sums.
    expired_volume = F.sum("volume").over(
        day_window.rangeBetween(Window.unboundedPreceding, -window_minutes)
    )
    window_volume = subtract_amounts(
        F.sum("volume").over(day_window), F.zeroifnull(expired_volume)
    )
    measures = {
        "window_candles": F.count("*").over(trailing_window),
        f"vwap_{window_minutes}": safe_divide(
            F.sum("quote_volume").over(trailing_window), window_volume
        ),
        f"taker_buy_ratio_{window_minutes}": safe_divide(
            F.sum("taker_base").over(trailing_window), window_volume
        ),
        f"high_{window_minutes}": F.max("high").over(trailing_window),
        f"low_{window_minutes}": F.min("low").over(trailing_window),
        f"volatility_{window_minutes}": F.sqrt(
            F.zeroifnull(F.sum("squared_return").over(trailing_window))
        ),
    }
    return (
        replicated.withColumns(measures)
        .filter(F.col("day") == candle_day)
        .select("symbol", "minute", *measures)
    )


def close_moving_averages(
    candles: DataFrame, spans: Sequence[int] = EMA_SPANS
) -> DataFrame:
    """Compute exponential moving averages (EMAs) of the close over each symbol's full history.

    The recurrence is linear, so it can be solved in blocks. Each block first computes a local EMA seeded
    with its first close. After `step` candles the true EMA differs from that by `decay ** step` times the
    difference between the EMA before the block and its first close. Only that initial EMA depends on
    earlier blocks, and it is derived from their one-row summaries.
    """
    if min(spans) < 2:
        raise ValueError("a moving average must span at least two candles")
    decays = {f"ema_{span}": (span - 1) / (span + 1) for span in spans}
    block_minutes = min(
        MINUTES_PER_DAY, int(_MAX_LOG_WEIGHT / -math.log(min(decays.values())))
    )

    local_emas = _compute_block_emas(candles, decays, block_minutes)
    block_summaries = local_emas.groupBy("symbol", "block").agg(
        F.max(F.struct("step", "first_close", *decays)).alias("last")
    )
    sorted_blocks = F.sort_array(F.collect_list(F.struct("block", "last.*")))
    histories = block_summaries.groupBy("symbol").agg(sorted_blocks.alias("blocks"))
    initial_emas = histories.select(
        "symbol",
        "blocks",
        *[
            _block_initial_emas(name, decay).alias(f"{name}_start")
            for name, decay in decays.items()
        ],
    ).select(
        "symbol",
        F.inline(
            F.arrays_zip(F.col("blocks.block"), *[f"{name}_start" for name in decays])
        ),
    )

    ema_cols = [
        _adjust_block_ema(
            F.col(name),
            F.col(f"{name}_start"),
            F.col("first_close"),
            F.col("step"),
            decay,
        ).alias(name)
        for name, decay in decays.items()
    ]
    return local_emas.join(initial_emas, ["symbol", "block"]).select(
        "symbol", "minute", "close", *ema_cols
    )


def _compute_block_emas(
    candles: DataFrame, decays: dict[str, float], block_minutes: int
) -> DataFrame:
    """Compute block-local EMAs as the close minus the decayed sum of price changes, which is exact for a flat price."""
    block_window = Window.partitionBy("symbol", "block").orderBy("minute")
    cumulative_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    close, step = F.col("close"), F.col("step")
    closes = candles.select(
        "symbol",
        "minute",
        close.cast("double"),
        F.floor(since_epoch("MINUTE", "minute") / block_minutes).alias("block"),
    ).withColumns(
        {
            "step": F.row_number().over(block_window),
            "first_close": F.first(close).over(cumulative_window),
            "move": F.zeroifnull(close - F.lag(close).over(block_window)),
        }
    )
    return closes.withColumns(
        {
            name: close
            - F.pow(decay, step)
            * F.sum(F.col("move") * F.pow(decay, 1 - step)).over(cumulative_window)
            for name, decay in decays.items()
        }
    )


def _adjust_block_ema(
    local_ema: Column,
    initial_ema: Column,
    first_close: Column,
    step: Column,
    decay: float,
) -> Column:
    return local_ema + F.pow(decay, step) * (initial_ema - first_close)


def _block_initial_emas(name: str, decay: float) -> Column:
    """Return an array of the EMA before each of a symbol's `blocks`, followed by the final EMA."""

    def append_final_ema(acc: Column, block: Column) -> Column:
        final_ema = _adjust_block_ema(
            block[name],
            F.element_at(acc, -1),
            block["first_close"],
            block["step"],
            decay,
        )
        return F.array_append(acc, final_ema)

    return F.aggregate(
        "blocks", F.expr("array(blocks[0].first_close)"), append_final_ema
    )
