import re
from decimal import Decimal

from candlewick.operators.bars import (
    corrected_bars,
    densify_bars,
    ohlcv_bars,
    repair_bars,
)
from candlewick.operators.lateness import grace_period_sweep, replay_lateness
from candlewick.operators.trades import decode_trades
from candlewick.plans.audit import build_repaired_bars
from candlewick.sources.schemas import FLOAT_LATE_TRADES, PRICES
from tests.rows import (
    DAY,
    at,
    bars,
    candle,
    feed,
    frame,
    make_trade_message,
    overwrite_table,
    values,
)


def trades(spark, *messages):
    return decode_trades(feed(spark, *messages))


def late(trade_id, price, qty=1, minutes=0):
    return {
        "symbol": "AAA",
        "minute": at(minutes=minutes),
        "trade_id": trade_id,
        "price": price,
        "qty": qty,
    }


def test_open_and_close_follow_arrival_order(spark):
    messages = (
        make_trade_message(50, t=900, p="100"),
        make_trade_message(5, t=700, p="110", q="2", m=True),
        make_trade_message(9, t=500, p="90", q="3"),
    )
    bars_df = ohlcv_bars(trades(spark, *messages).repartition(3))
    assert values(bars_df, "minute", *PRICES, "first_trade_id", "last_trade_id") == [
        (at(), 100, 110, 90, 90, 900, 500)
    ]
    assert values(
        bars_df, "volume", "quote_volume", "trades", "taker_base", "taker_quote"
    ) == [(6, 590, 3, 4, 370)]


def test_trade_sort_input_has_no_redundant_columns(spark, capsys):
    ohlcv_bars(
        trades(spark, make_trade_message(), make_trade_message(1)).repartition(2)
    ).explain("formatted")
    first_sort = re.search(r"\) Sort\nInput \[\d+\]: (.*)", capsys.readouterr().out)[1]
    assert sorted(re.findall(r"(\w+)#", first_sort)) == [
        "is_buyer_maker",
        "minute",
        "opening",
        "qty",
        "symbol",
    ]


def test_sums_are_rounded_only_after_aggregation(spark):
    tiny_trades = [make_trade_message(p="0.00000001", q="0.00002", m=True)] * 3
    assert values(
        ohlcv_bars(trades(spark, *tiny_trades)), "quote_volume", "taker_quote"
    ) == [(Decimal("1e-12"), 0)]


def test_corrected_bars_keep_first_duplicate_and_order_by_trade_id(spark):
    messages = (
        make_trade_message(9, t=2, p="20"),
        make_trade_message(1, t=1, p="10"),
        make_trade_message(9, t=2, p="99"),
        make_trade_message(8, t=2, p="15"),
    )
    assert values(corrected_bars(trades(spark, *messages)), *PRICES, "trades") == [
        (10, 20, 10, 20, 3)
    ]


def test_minute_window_closes_exactly_when_grace_period_ends(spark):
    replayed_df = replay_lateness(
        trades(
            spark,
            make_trade_message(64.999, s="BBB"),
            make_trade_message(1),
            make_trade_message(65, s="BBB"),
            make_trade_message(2),
        )
    )
    assert values(replayed_df, "msg_offset", "status", "horizon") == [
        (0, "open", at(59.999)),
        (1, "closed", at(59.999)),
        (2, "open", at(60)),
        (3, "late", at(60)),
    ]


def test_longer_grace_period_yields_fewer_late_trades(spark):
    sweep_df = grace_period_sweep(
        trades(
            spark,
            make_trade_message(61),
            make_trade_message(1),
            make_trade_message(75),
            make_trade_message(2),
            make_trade_message(3, s="BBB"),
        )
    )
    assert values(sweep_df, "grace_s", "late_count", "bars_affected") == [
        *((0, 3, 2), (1, 3, 2), (5, 2, 2), (15, 2, 2)),
        *((60, 0, 0), (300, 0, 0)),
    ]


def test_sweep_returns_every_grace_period_even_without_trades(spark):
    assert (
        values(grace_period_sweep(trades(spark, None)), "late_count", "late_share")
        == [(0, None)] * 6
    )


def test_gaps_are_filled_within_a_day_only(spark):
    dense_df = densify_bars(bars(spark, candle(0), candle(2, close=12), candle(1440)))
    assert values(dense_df, "minute", *PRICES, "trades", "is_filled") == [
        (at(), 10, 12, 9, 11, 3, False),
        (at(minutes=1), 11, 11, 11, 11, 0, True),
        (at(minutes=2), 10, 12, 9, 12, 3, False),
        (at(minutes=1440), 10, 12, 9, 11, 3, False),
    ]


def test_repair_merges_late_trades_by_trade_id(spark):
    stored_df = bars(spark, candle(0, first_trade_id=5, last_trade_id=8), candle(1))
    late_trades = [
        late(4, 7),
        late(4, 7),
        late(6, 20),
        late(9, "NaN"),
        late(1, 30, minutes=1),
        late(3, 5, 1e12, 2),
    ]
    repaired_df = repair_bars(stored_df, frame(spark, FLOAT_LATE_TRADES, late_trades))
    assert values(
        repaired_df, "minute", *PRICES, "volume", "quote_volume", "trades", "late_count"
    ) == [
        (at(), 7, 20, 7, 11, 6, 69, 5, 2),
        (at(minutes=1), 10, 30, 9, 11, 5, 72, 4, 1),
        (at(minutes=2), 5, 5, 5, 5, 10**12, 5 * 10**12, 1, 1),
    ]


def test_repair_is_idempotent(warehouse):
    overwrite_table(warehouse.raw_bars, [candle()])
    overwrite_table(warehouse.late_trades, [late(4, 7) | {"dt": DAY, "batch_id": 0}])
    build_repaired_bars(warehouse)
    build_repaired_bars(warehouse)
    assert values(warehouse.repaired_bars.read(), "trades") == [4]
