from fractions import Fraction

from candlewick.operators import diagnosis
from candlewick.operators.reconciliation import (
    bar_alerts,
    reconcile_layers,
    stream_coverage,
)
from candlewick.sources.schemas import FLOAT_BARS, FLOAT_LATE_TRADES
from tests.rows import at, bars, candle, candles, frame, values

LATEST_CANDLE = candle(9999, "OTHER")


def run_reconciliation(spark, *stream_bars, **options):
    return reconcile_layers(
        candles(spark, *map(candle, range(9)), LATEST_CANDLE),
        bars(spark, *stream_bars, LATEST_CANDLE),
        **options
    )


def test_price_mismatch_takes_precedence_over_count_and_volume_check_requires_tolerance(
    spark,
):
    stream_bars = [
        candle(0),
        candle(1, open=9, trades=2),
        candle(2, trades=2),
        candle(3, trades=4),
        candle(4, volume=5),
    ]
    expected_verdicts = [
        "exact",
        "boundary_mismatch",
        "stream_missed_trades",
        "stream_double_counted",
    ]
    for options, volume_verdict in (
        ({}, "exact"),
        ({"volume_tolerance": Fraction(1, 10)}, "volume_only"),
    ):
        actual = values(
            run_reconciliation(spark, *stream_bars, **options), "minute", "verdict"
        )
        assert [verdict for _, verdict in actual] == [
            *expected_verdicts,
            volume_verdict,
        ]


def test_volume_tolerance_boundary_is_exact(spark):
    bars_df = bars(
        spark,
        candle(0, volume="4.000004"),
        candle(1, volume="4.000004000001"),
        candle(2, low=8),
        LATEST_CANDLE,
    )
    mismatches_df = diagnosis.find_volume_mismatches(
        candles(spark, *map(candle, range(3))), bars_df
    )
    assert values(mismatches_df, "minute", "strict_verdict") == [
        (at(60), "volume_only"),
        (at(120), "range_mismatch"),
    ]


def test_coverage_rounds_half_up_exactly(spark):
    full_day_candles = [candle(minutes) for minutes in range(-125, 1315)]
    coverage_df = stream_coverage(
        candles(spark, *full_day_candles, candle(0, "BBB")),
        bars(spark, *full_day_candles[:207], LATEST_CANDLE),
    )
    assert values(coverage_df, "symbol", "minutes_missing", "coverage_pct") == [
        ("AAA", 1233, 14.38),
        ("BBB", 1, 0),
    ]


def test_boundary_shifts_require_offsetting_differences_in_adjacent_minutes(spark):
    undercount = {"trades": 2, "volume": 3}
    overcount = {"trades": 4, "volume": 5}
    stream_bars = [
        candle(0, **undercount),
        candle(1, **overcount),
        candle(2, **undercount),
        candle(4, **overcount),
        candle(5, trades=2),
    ]
    shifts_df = diagnosis.find_boundary_shifts(run_reconciliation(spark, *stream_bars))
    assert values(shifts_df, "minute", "direction", "moved_volume") == [
        (at(), "forward", 1),
        (at(60), "backward", 1),
    ]


def test_late_trades_are_deduplicated_when_reconciling_shortfalls(spark):
    late_trades = [
        {"symbol": "AAA", "minute": at(), "trade_id": 7, "price": 10, "qty": 0.1 + 0.2}
    ] * 2
    reconciliation_df = run_reconciliation(
        spark,
        candle(0, trades=2, volume="3.7"),
        candle(1, trades=2, volume=3),
        candle(2),
    )
    result_df = diagnosis.reconcile_late_trades(
        reconciliation_df, frame(spark, FLOAT_LATE_TRADES, late_trades)
    )
    assert values(result_df, "late_count", "count_explained", "volume_explained") == [
        (0, False, False),
        (1, True, True),
    ]


def test_outage_spans_zero_trade_minutes_and_midnight(spark):
    traded_candles = [candle(minutes) for minutes in (-1, 0, 1, 3, 3000, 3001, 3002)]
    outages_df = diagnosis.find_stream_outages(
        candles(spark, *traded_candles, candle(2, trades=0)),
        bars(spark, candle(0), candle(3001), LATEST_CANDLE),
    )
    assert values(outages_df, "first_minute", "last_minute", "missed_minutes") == [
        (at(minutes=1), at(minutes=3000), 3),
        (at(minutes=3002), at(minutes=3002), 1),
    ]


def test_alerts_ignore_float_noise_but_not_nan(spark):
    float_bars = [
        candle(0, open=10.000000001),
        candle(1, close="NaN"),
        candle(2, "BBB", trades=1),
    ]
    bars_df = frame(spark, FLOAT_BARS, float_bars)
    alerts_df = bar_alerts(candles(spark, *map(candle, range(3))), bars_df)
    assert values(alerts_df, "minute", "verdict") == [(at(60), "boundary_mismatch")]
