"""Candle rollups to coarser intervals, and the rankings built on them."""

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.numbers import compare_to_share, subtract_amounts, safe_divide
from candlewick.functions.times import MINUTES_PER_DAY, floor_minutes, add_minutes
from candlewick.sources.schemas import MEASURES, VOLUMES

WIDTHS_MINUTES = (5, 60, MINUTES_PER_DAY)

# Round to this many decimals before ranking, so that floating-point noise cannot break ties.
RANKING_DECIMALS = 9

# A pair is considered pegged if its price range is below this fraction of its high.
MIN_PRICE_RANGE = Fraction(1, 200)


def roll_up(candles: DataFrame, width: int) -> DataFrame:
    """Aggregate candles into `width`-minute buckets starting at `minute`. The result can be rolled up again."""
    candle_count = F.sum("candles") if "candles" in candles.columns else F.count("*")
    buckets = candles.groupBy(
        "symbol", floor_minutes("minute", width).alias("bucket_start")
    ).agg(
        F.expr("min_by(open, minute) AS open"),
        F.expr("max(high) AS high"),
        F.expr("min(low) AS low"),
        F.expr("max_by(close, minute) AS close"),
        *[F.expr(f"sum({name}) AS {name}") for name in (*VOLUMES, "trades")],
        candle_count.alias("candles"),
    )
    return buckets.withColumnRenamed("bucket_start", "minute")


def candle_rollups(
    candles: DataFrame, widths: Sequence[int] = WIDTHS_MINUTES
) -> DataFrame:
    """Roll up candles to several widths, building each from the largest smaller width that divides it evenly."""
    rollups = {1: candles}
    for width in sorted(widths):
        rollups[width] = roll_up(
            rollups[
                max(
                    source_width
                    for source_width in rollups
                    if width % source_width == 0
                )
            ],
            width,
        )
    combined = reduce(
        DataFrame.union,
        [rollups[width].withColumn("width_minutes", F.lit(width)) for width in widths],
    )
    return combined.select(
        "width_minutes",
        "symbol",
        F.col("minute").alias("bucket_start"),
        *MEASURES,
        safe_divide("quote_volume", "volume").alias("vwap"),
        "candles",
    )


def hourly_returns(candles: DataFrame) -> DataFrame:
    """Compute each symbol's open-to-close return for every hour in which it traded."""
    return (
        roll_up(candles, 60)
        .filter("trades > 0 AND open > 0")
        .select(
            "symbol",
            F.col("minute").alias("hour_start"),
            safe_divide(subtract_amounts("close", "open"), "open").alias("change_pct"),
            "quote_volume",
        )
    )


def top_movers(candles: DataFrame, count: int = 10) -> DataFrame:
    """Return each hour's top `count` symbols by absolute return. Spark applies the limit per task before shuffling."""
    abs_return = F.round(F.abs("change_pct"), RANKING_DECIMALS)
    rank = F.row_number().over(
        Window.partitionBy("hour_start").orderBy(abs_return.desc(), "symbol")
    )
    ranked = (
        hourly_returns(candles)
        .withColumn("mover_rank", rank)
        .filter(F.col("mover_rank") <= count)
    )
    return ranked.select(
        "hour_start", "mover_rank", "symbol", "change_pct", "quote_volume"
    )


def select_universe(
    candles: DataFrame, count: int = 20, min_range: Fraction = MIN_PRICE_RANGE
) -> DataFrame:
    """Select the top `count` unpegged pairs with full history, ranked by quote volume over the last 24 hours of data."""
    cutoff = candles.agg(add_minutes(F.max("minute"), -MINUTES_PER_DAY)).scalar()
    symbol_stats = (
        candles.withColumn("is_recent", F.col("minute") > cutoff)
        .groupBy("symbol")
        .agg(
            F.expr("sum(quote_volume) FILTER (WHERE is_recent) AS quote_volume_24h"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.min("dt").alias("first_date"),
        )
    )
    high_low_range = subtract_amounts("high", "low")
    eligible_symbols = symbol_stats.filter("high > 0 AND quote_volume_24h > 0").filter(
        (F.col("first_date") == candles.agg(F.min("dt")).scalar())
        & (compare_to_share(high_low_range, F.col("high"), min_range) >= 0)
    )
    sort_cols = [F.desc("quote_volume_24h"), F.asc("symbol")]
    return (
        eligible_symbols.orderBy(*sort_cols)
        .limit(count)
        .select(
            F.row_number().over(Window.orderBy(*sort_cols)).alias("volume_rank"),
            "symbol",
            "quote_volume_24h",
            safe_divide(high_low_range, "high").alias("price_range"),
        )
    )
