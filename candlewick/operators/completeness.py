"""Candle completeness checks: row counts per date, missing data and load readiness.

The exchange publishes a candle for every minute, even without trades, so a missing candle always means data loss.
"""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.times import (
    MINUTES_PER_DAY,
    as_utc,
    start_of_day,
    minute_of_day,
    add_minutes,
    utc_date,
)
from candlewick.operators.calendar import cross_join_dates

SYMBOL_DAY_KEY = ["dt", "symbol"]
MIN_COMPLETE_PERCENT = 99
RECENT_DATES = 3


def _count_and_range_aggs(count_alias: str) -> list[Column]:
    return [
        F.count("*").alias(count_alias),
        F.min("minute").alias("first_minute"),
        F.max("minute").alias("last_minute"),
    ]


def expected_minutes(day: Column, now: datetime) -> Column:
    """Return the number of minutes of `day` that have fully elapsed as of `now`."""
    now = as_utc(now)
    today = F.lit(now.date())
    return (
        F.when(day < today, MINUTES_PER_DAY)
        .when(day == today, now.hour * 60 + now.minute)
        .otherwise(0)
    )


def summarise_by_symbol(candles: DataFrame) -> DataFrame:
    """Return the row count and the first and last minute for each symbol."""
    return candles.groupBy("symbol").agg(*_count_and_range_aggs("minutes"))


def summarise_by_symbol_day(candles: DataFrame) -> DataFrame:
    """Return the row count, first and last minute, and trade count for each symbol-day."""
    return candles.groupBy("symbol", "dt").agg(
        *_count_and_range_aggs("row_count"),
        F.zeroifnull(F.sum("trades")).alias("trades"),
    )


def summarise_completeness(
    candles: DataFrame, expected_symbol_days: DataFrame, now: datetime
) -> DataFrame:
    """Report the completeness of each expected symbol-day as of `now`, including those with no candles."""
    counts = expected_symbol_days.join(
        summarise_by_symbol_day(candles), SYMBOL_DAY_KEY, "left"
    ).select(
        *SYMBOL_DAY_KEY,
        F.zeroifnull("row_count").alias("row_count"),
        expected_minutes(F.col("dt"), now).alias("expected"),
        "first_minute",
        "last_minute",
    )
    return counts.selectExpr(
        "*", "row_count = expected AS is_complete", "expected - row_count AS missing"
    )


def check_date_completeness(
    summary: DataFrame, min_percent: float = MIN_COMPLETE_PERCENT
) -> DataFrame:
    """Mark each date as failed if any symbol is below `min_percent`, otherwise passed. Future dates are skipped."""
    failed_symbol_count = F.expr(
        f"count_if(100 * row_count < {min_percent} * expected)"
    )
    return summary.groupBy("dt").agg(
        F.count("*").alias("symbols"),
        F.sum("row_count").alias("total_rows"),
        failed_symbol_count.alias("damaged_symbols"),
        F.when(F.max("expected") == 0, "skipped")
        .when(failed_symbol_count > 0, "failed")
        .otherwise("passed")
        .alias("status"),
    )


def find_missing_symbol_days(
    candles: DataFrame, universe: DataFrame, dates: Iterable[date]
) -> DataFrame:
    """Return the tracked symbol-days in `dates` that have no rows in `candles`."""
    dates = list(dates)
    existing = (
        candles.filter(F.col("dt").between(min(dates), max(dates)))
        .select(*SYMBOL_DAY_KEY)
        .distinct()
    )
    return cross_join_dates(universe, dates).join(existing, SYMBOL_DAY_KEY, "left_anti")


def count_symbols_per_date(candles: DataFrame) -> DataFrame:
    """Count distinct symbols per date, including those with only partial data."""
    return candles.groupBy("dt").agg(F.count_distinct("symbol").alias("symbols"))


def classify_bronze_dates(
    bronze: DataFrame, loaded: DataFrame, universe: DataFrame
) -> DataFrame:
    """Classify each Bronze date as 'loaded', 'pending' (its symbol count matches `universe`) or 'incomplete'."""
    symbol_counts = count_symbols_per_date(bronze)
    loaded_dates = loaded.select("dt").distinct().withColumn("is_loaded", F.lit(True))
    joined = symbol_counts.join(loaded_dates, "dt", "left").withColumn(
        "expected_symbols", universe.agg(F.count("*")).scalar()
    )
    return joined.selectExpr(
        "dt",
        "symbols",
        "expected_symbols",
        """CASE WHEN is_loaded THEN 'loaded'
                WHEN symbols = expected_symbols THEN 'pending'
                ELSE 'incomplete' END AS status""",
    )


def summarise_loaded_dates(
    loaded: DataFrame, num_recent: int = RECENT_DATES
) -> DataFrame:
    """Summarise a raw table's counts and last load time per date, flagging the latest `num_recent` dates."""
    symbol_days = loaded.groupBy(*SYMBOL_DAY_KEY).agg(
        F.count("*").alias("rows"), F.max("loaded_at").alias("loaded_at")
    )
    daily_stats = symbol_days.groupBy("dt").agg(
        F.count("*").alias("symbols"),
        F.sum("rows").alias("row_count"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    recent_cutoff = (
        daily_stats.orderBy(F.desc("dt")).limit(num_recent).agg(F.min("dt")).scalar()
    )
    return daily_stats.withColumn("is_recent", F.col("dt") >= recent_cutoff)


def missing_candle_runs(candles: DataFrame) -> DataFrame:
    """Find the ranges of missing minutes in each symbol-day, and count how many are missing for all symbols."""
    slots = candles.select(
        "symbol", utc_date("minute").alias("day"), minute_of_day("minute").alias("slot")
    )

    # Each candle bounds the preceding gap; the last candle of a day also bounds the trailing gap up to midnight.
    day_window = Window.partitionBy("symbol", "day").orderBy("slot")
    neighbours = slots.withColumns(
        {
            "before": F.lag("slot", 1, -1).over(day_window),
            "after": F.lead("slot").over(day_window),
        }
    )
    gaps = neighbours.selectExpr(
        "symbol",
        "day",
        f"""stack(2, before + 1, slot - 1, slot + 1, IF(after IS NULL, {MINUTES_PER_DAY - 1}, slot))
            AS (first_slot, last_slot)""",
    ).filter("first_slot <= last_slot")

    # Build one mask per day with a character per minute, where 'x' means no symbol has a candle.
    mask_sql = "transform(seen, (slot, place) -> repeat('x', slot - coalesce(get(seen, place - 1), -1) - 1) || '.')"
    daily_slots = slots.groupBy("day").agg(
        F.sort_array(F.collect_set("slot")).alias("seen")
    )
    outage_masks = daily_slots.selectExpr(
        "day", f"rpad(array_join({mask_sql}, ''), {MINUTES_PER_DAY}, 'x') AS blackout"
    )
    gap_length = F.expr("last_slot - first_slot + 1")
    gap_mask = F.substring("blackout", F.col("first_slot") + 1, gap_length)
    return gaps.join(F.broadcast(outage_masks), "day").select(
        "symbol",
        add_minutes(start_of_day("day"), F.col("first_slot")).alias("first_minute"),
        add_minutes(start_of_day("day"), F.col("last_slot")).alias("last_minute"),
        gap_length.alias("minutes_missing"),
        F.length(F.replace(gap_mask, F.lit("."))).alias("minutes_missing_everywhere"),
    )
