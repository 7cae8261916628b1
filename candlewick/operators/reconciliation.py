"""Reconcile streaming bars against the exchange's candles for the same minutes.

Missing or duplicate trades still produce plausible bars, so the exchange's candle is the only source of truth.
Only minutes present on both sides are compared. The others count towards coverage instead.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.numbers import (
    TRADE_SCALE,
    compare_to_share,
    subtract_amounts,
    percentage,
    safe_divide,
)
from candlewick.functions.times import utc_date
from candlewick.operators.bars import BAR_KEY
from candlewick.operators.completeness import SYMBOL_DAY_KEY
from candlewick.sources.schemas import LAYER_RECONCILIATION, MEASURES

# All possible values of the `verdict` column.
VERDICTS = (
    "exact",
    "boundary_mismatch",
    "stream_missed_trades",
    "stream_double_counted",
    "volume_only",
)


def join_candles_and_bars(
    candles: DataFrame, bars: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join on symbol and minute, prefixing candle measures with `batch_` and bar measures with `stream_`."""
    batch = candles.selectExpr(
        *BAR_KEY, "dt", *[f"{name} AS batch_{name}" for name in MEASURES]
    )
    stream = bars.selectExpr(
        *BAR_KEY, *[f"{name} AS stream_{name}" for name in MEASURES]
    )
    return batch.join(stream, BAR_KEY, how)


def _classify_mismatch() -> Column:
    """Return the mismatch type, or null. An open or close mismatch takes precedence over a trade count mismatch."""
    return F.expr(
        """CASE WHEN NOT (open_matches AND close_matches) THEN 'boundary_mismatch'
                WHEN stream_trades < batch_trades THEN 'stream_missed_trades'
                WHEN stream_trades > batch_trades THEN 'stream_double_counted' END"""
    )


def exceeds_tolerance(measure: str, tolerance: Fraction) -> Column:
    """Return whether the stream's `measure` differs from the candle's by more than the relative `tolerance`."""
    abs_diff = F.abs(subtract_amounts(f"stream_{measure}", f"batch_{measure}"))
    return compare_to_share(abs_diff, F.abs(f"batch_{measure}"), tolerance) > 0


def is_settled(bars: DataFrame) -> Column:
    """Return whether a row precedes the latest minute in `bars`, which may still be incomplete."""
    return F.col("minute") < bars.agg(F.max("minute")).scalar()


def with_verdict(
    joined: DataFrame, volume_tolerance: Fraction | None = None
) -> DataFrame:
    """Add the differences between stream and batch measures and a `verdict` for each minute.

    Volume affects the verdict only if a tolerance is given. An otherwise matching minute that exceeds it
    is classified as 'volume_only'.
    """
    trade_count_diff = F.expr("CAST(stream_trades AS bigint) - batch_trades")
    volume_diff = subtract_amounts("stream_volume", "batch_volume")
    compared = joined.withColumns(
        {
            "trade_count_diff": trade_count_diff,
            "volume_diff": volume_diff,
            "volume_diff_pct": safe_divide(F.abs(volume_diff), "batch_volume"),
            "trade_diff_pct": safe_divide(F.abs(trade_count_diff), "batch_trades"),
            "open_matches": F.expr("stream_open = batch_open"),
            "close_matches": F.expr("stream_close = batch_close"),
        }
    )
    mismatches = [_classify_mismatch()]
    if volume_tolerance is not None:
        mismatches.append(
            F.when(exceeds_tolerance("volume", volume_tolerance), "volume_only")
        )
    return compared.withColumn("verdict", F.coalesce(*mismatches, F.lit("exact")))


def compare_layers(
    candles: DataFrame, bars: DataFrame, volume_tolerance: Fraction | None = None
) -> DataFrame:
    """Return all batch and stream measures for each settled minute, with their differences and a verdict."""
    return with_verdict(
        join_candles_and_bars(candles, bars.filter(is_settled(bars))), volume_tolerance
    )


def reconcile_layers(
    candles: DataFrame, bars: DataFrame, volume_tolerance: Fraction | None = None
) -> DataFrame:
    """Return the `compare_layers` columns that are stored in the warehouse."""
    return compare_layers(candles, bars, volume_tolerance).select(*LAYER_RECONCILIATION)


def merge_batch_and_stream(candles: DataFrame, settled_bars: DataFrame) -> DataFrame:
    """Return one row per symbol and minute with its `source`, preferring the 'batch' candle to the 'stream' bar.

    If a layer has duplicates for a minute, the row whose `dt` matches the minute's date takes precedence.
    """
    layers = [
        df.selectExpr(*BAR_KEY, "dt", *MEASURES, f"'{source}' AS source")
        for source, df in (("batch", candles), ("stream", settled_bars))
    ]
    priority_window = Window.partitionBy(*BAR_KEY).orderBy(
        "source", F.col("dt") != utc_date("minute"), "dt"
    )
    ranked = (
        layers[0]
        .union(layers[1])
        .withColumn("rank", F.row_number().over(priority_window))
    )
    return ranked.filter("rank = 1").drop("rank").withColumn("dt", utc_date("minute"))


def bar_alerts(candles: DataFrame, bars: DataFrame) -> DataFrame:
    """Return the newly landed bars that do not match their candle.

    These bars may contain floats, so prices are compared at trade precision. NaN never matches a price.
    """

    def price_matches(column: str) -> Column:
        decimal_type = f"decimal(38,{TRADE_SCALE})"
        return F.expr(
            f"try_cast(stream_{column} AS {decimal_type}) <=> CAST(batch_{column} AS {decimal_type})"
        )

    compared = join_candles_and_bars(candles, bars).withColumns(
        {"open_matches": price_matches("open"), "close_matches": price_matches("close")}
    )
    classified = compared.select(
        *BAR_KEY, _classify_mismatch().alias("verdict"), "batch_trades", "stream_trades"
    )
    return classified.filter("verdict IS NOT NULL")


def stream_coverage(candles: DataFrame, bars: DataFrame) -> DataFrame:
    """Compute the number and percentage of minutes that have a bar, per symbol and day.

    A minute without trades has a candle but no bar, so an illiquid pair stays below 100% even with no data loss.
    """
    available = candles.groupBy(*SYMBOL_DAY_KEY).agg(
        F.count("*").alias("minutes_available")
    )
    captured = bars.groupBy(*SYMBOL_DAY_KEY).agg(F.count("*").alias("minutes_captured"))
    counts = available.join(captured, SYMBOL_DAY_KEY, "left").fillna(
        {"minutes_captured": 0}
    )
    return counts.withColumns(
        {
            "minutes_missing": F.expr("minutes_available - minutes_captured"),
            "coverage_pct": percentage("minutes_captured", "minutes_available"),
        }
    )
