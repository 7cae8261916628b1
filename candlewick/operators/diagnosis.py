"""Diagnose mismatches between stream bars and exchange candles: late trades, boundary shifts, load and outages."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.numbers import safe_divide
from candlewick.functions.times import add_minutes, utc_date
from candlewick.operators.bars import BAR_KEY, aggregate_late_trades
from candlewick.operators.completeness import SYMBOL_DAY_KEY
from candlewick.operators.reconciliation import (
    compare_layers,
    exceeds_tolerance,
    is_settled,
    join_candles_and_bars,
    stream_coverage,
    with_verdict,
)
from candlewick.operators.sequences import find_consecutive_runs
from candlewick.sources.scratch import materialize

VOLUME_TOLERANCE = Fraction(1, 1_000_000)


def reconcile_late_trades(
    reconciliation: DataFrame, late_trades: DataFrame
) -> DataFrame:
    """Check whether late trades explain the count and volume differences in minutes with missing or late trades."""
    joined = reconciliation.join(aggregate_late_trades(late_trades), BAR_KEY, "left")
    candidates = joined.filter("trade_count_diff < 0 OR late_count IS NOT NULL").select(
        *BAR_KEY,
        "verdict",
        "trade_count_diff",
        "volume_diff",
        F.zeroifnull("late_count").alias("late_count"),
        F.zeroifnull("late_volume").alias("late_volume"),
    )
    return candidates.selectExpr(
        "*",
        "trade_count_diff = -late_count AS count_explained",
        "volume_diff = -late_volume AS volume_explained",
    )


def find_volume_mismatches(
    candles: DataFrame, bars: DataFrame, tolerance: Fraction = VOLUME_TOLERANCE
) -> DataFrame:
    """Find minutes with an 'exact' verdict where a volume differs beyond `tolerance` or the high or low differs."""
    flags = {
        f"{name}_differs": exceeds_tolerance(name, tolerance)
        for name in ("volume", "quote_volume", "taker_base")
    }
    flags["range_differs"] = F.expr(
        "stream_high != batch_high OR stream_low != batch_low"
    )
    flagged = (
        compare_layers(candles, bars).filter("verdict = 'exact'").withColumns(flags)
    )
    return flagged.filter(" OR ".join(flags)).selectExpr(
        *BAR_KEY,
        "IF(range_differs, 'range_mismatch', 'volume_only') AS strict_verdict",
        "volume_diff",
        *flags,
    )


def find_boundary_shifts(reconciliation: DataFrame) -> DataFrame:
    """Find adjacent minutes with offsetting errors, where the stream put trades on the wrong side of the boundary."""
    # A minute with a count mismatch can pair with either the next minute or the previous one.
    pair_starts = F.explode(F.array("minute", add_minutes("minute", -1)))
    candidates = reconciliation.filter("trade_count_diff != 0").withColumn(
        "pair_start", pair_starts
    )
    pairs = candidates.groupBy("symbol", "pair_start").agg(
        F.expr("sum(trade_count_diff) = 0 AND sum(volume_diff) = 0 AS cancels"),
        F.min_by("trade_count_diff", "minute").alias("trade_count_diff"),
        F.min_by("volume_diff", "minute").alias("volume_diff"),
    )
    return pairs.filter("cancels").selectExpr(
        "symbol",
        "pair_start AS minute",
        "IF(trade_count_diff < 0, 'forward', 'backward') AS direction",
        "abs(trade_count_diff) AS moved_trades",
        "abs(volume_diff) AS moved_volume",
    )


def summarise_loss_by_trade_rate(reconciliation: DataFrame) -> DataFrame:
    """Aggregate missed and surplus trades by date and trades per minute, bucketed in powers of two."""
    load_bucket = F.expr("shiftleft(1L, length(bin(batch_trades)) - 1) AS load_bucket")
    bucket_stats = (
        reconciliation.filter("batch_trades > 0")
        .groupBy("dt", load_bucket)
        .agg(
            F.count("*").alias("minutes"),
            F.expr("count_if(trade_count_diff < 0) AS short_minutes"),
            F.sum("batch_trades").alias("batch_trades"),
            F.expr("sum(greatest(-trade_count_diff, 0)) AS missed_trades"),
            F.expr("sum(greatest(trade_count_diff, 0)) AS surplus_trades"),
        )
    )
    return bucket_stats.withColumn(
        "loss_rate", safe_divide("missed_trades", "batch_trades")
    )


def find_stream_outages(candles: DataFrame, bars: DataFrame) -> DataFrame:
    """Find runs of minutes with trades but no bar, between the stream's first and latest bar.

    Minutes without trades do not end an outage.
    """
    stream_start, stream_end = (
        bars.agg(agg_func("minute")).scalar() for agg_func in (F.min, F.max)
    )
    active_candles = candles.filter("trades > 0").filter(
        (F.col("minute") >= stream_start) & (F.col("minute") < stream_end)
    )
    traded_minutes = join_candles_and_bars(active_candles, bars, "left").select(
        *BAR_KEY,
        "batch_trades",
        "batch_quote_volume",
        F.isnull("stream_trades").alias("is_missed"),
    )
    window_kwargs = {"keys": ["symbol"], "order": "minute", "block": utc_date("minute")}
    missed_minutes = find_consecutive_runs(
        materialize(traded_minutes), F.col("is_missed"), **window_kwargs
    )
    outages = missed_minutes.groupBy("symbol", "ended_at").agg(
        F.min("minute").alias("first_minute"),
        F.max("minute").alias("last_minute"),
        F.count("*").alias("missed_minutes"),
        F.sum("batch_trades").alias("missed_trades"),
        F.sum("batch_quote_volume").alias("missed_quote_volume"),
    )
    return outages.drop("ended_at")


def compute_stream_scorecard(candles: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute stream coverage and accuracy metrics for each symbol-day."""
    verdict_by_metric = {
        "exact_minutes": "exact",
        "boundary_minutes": "boundary_mismatch",
        "missed_minutes": "stream_missed_trades",
        "doubled_minutes": "stream_double_counted",
    }
    comparison = with_verdict(join_candles_and_bars(candles, bars, "left"))
    comparison = comparison.withColumn(
        "is_compared", F.isnotnull("stream_trades") & is_settled(bars)
    )
    accuracy = comparison.groupBy(*SYMBOL_DAY_KEY).agg(
        F.expr(
            "avg(CAST(stream_trades IS NOT NULL AS int)) FILTER (WHERE batch_trades > 0) AS traded_coverage"
        ),
        F.count_if("is_compared").alias("minutes_compared"),
        *[
            F.expr(f"count_if(is_compared AND verdict = '{verdict}') AS {metric}")
            for metric, verdict in verdict_by_metric.items()
        ],
        F.expr(
            "max(volume_diff_pct) FILTER (WHERE is_compared) AS worst_volume_diff_pct"
        ),
    )
    return accuracy.join(stream_coverage(candles, bars), SYMBOL_DAY_KEY).select(
        *SYMBOL_DAY_KEY,
        "coverage_pct",
        "traded_coverage",
        "minutes_compared",
        *verdict_by_metric,
        safe_divide("exact_minutes", "minutes_compared").alias("exact_share"),
        "worst_volume_diff_pct",
    )
