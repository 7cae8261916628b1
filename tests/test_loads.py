from decimal import Decimal

from candlewick.plans.loads import load_bars, load_candles, load_snapshots
from candlewick.quality.gates import candle_gate
from candlewick.sources.schemas import FLOAT_BARS, TEXT_CANDLES
from tests.rows import (
    NOW,
    candle,
    day,
    entry,
    frame,
    make_symbol_response,
    make_snapshot,
    overwrite_table,
    make_symbol_universe,
    values,
)


def make_candle_on_day(offset, symbol="AAA", **overrides):
    return candle(1440 * offset, symbol, **overrides)


def get_status_by_day(outcomes):
    return {outcome.day: outcome.status for outcome in outcomes}


def test_gate_rejects_dates_with_any_invalid_row(spark):
    # Synthetic numeric strings, deliberately malformed.
    invalid_numbers = ["", "NaN", "1,5", "1e3", "+1", "1.", ".5", "1\n", "9" * 27]
    invalid_overrides = [{"open": text} for text in invalid_numbers] + [
        {"taker_quote": None},
        {"trades": 2**31},
        {"minute": NOW},
    ]
    invalid_rows = [
        make_candle_on_day(-n, **overrides)
        for n, overrides in enumerate(invalid_overrides, 1)
    ] + [make_candle_on_day(1)] * 2
    implausible_row = make_candle_on_day(0, high="-1", volume="9" * 26, trades=-(2**31))
    validation_df = candle_gate(
        frame(spark, TEXT_CANDLES, [*invalid_rows, implausible_row])
    )
    assert values(validation_df.filter("is_accepted"), "dt") == [day(0)]
    assert validation_df.count() == len(invalid_overrides) + 2


def test_loads_only_new_complete_and_valid_dates(warehouse):
    overwrite_table(warehouse.symbol_universe, make_symbol_universe("AAA", "BBB"))
    overwrite_table(warehouse.raw_candles, [make_candle_on_day(3, close=12)])
    complete_day_rows = [
        make_candle_on_day(0, close="10.0000000000005"),
        make_candle_on_day(0, "BBB"),
    ]
    overwrite_table(
        warehouse.bronze_candles,
        [
            *complete_day_rows,
            make_candle_on_day(1),
            make_candle_on_day(2),
            make_candle_on_day(2, "BBB", low="x"),
            make_candle_on_day(3),
        ],
    )

    outcomes = load_candles(warehouse, NOW)
    assert get_status_by_day(outcomes) == {
        day(0): "loaded",
        day(1): "incomplete",
        day(2): "rejected",
    }
    assert str(outcomes[0]) == f"{day(0)} loaded, 2 symbols, 2 rows"
    assert values(warehouse.raw_candles.read(), "close") == [
        Decimal("10.000000000001"),
        11,
        12,
    ]
    assert "loaded" not in get_status_by_day(load_candles(warehouse, NOW)).values()


def test_forced_reload_drops_stale_rows_but_leaves_rejected_dates_unchanged(warehouse):
    overwrite_table(
        warehouse.raw_candles,
        [
            make_candle_on_day(0),
            make_candle_on_day(0, "BBB"),
            make_candle_on_day(1),
            make_candle_on_day(2),
        ],
    )
    overwrite_table(
        warehouse.bronze_candles,
        [make_candle_on_day(0, close=10), make_candle_on_day(1, close=None)],
    )
    load_candles(warehouse, NOW, force=True, allow_partial=True)
    assert values(warehouse.raw_candles.read(), "dt", "close") == [
        (day(0), 10),
        (day(1), 11),
        (day(2), 11),
    ]


def test_load_succeeds_on_empty_source(warehouse):
    overwrite_table(warehouse.symbol_universe, make_symbol_universe("AAA"))
    assert load_candles(warehouse, NOW) == load_bars(warehouse, NOW) == []


def test_load_bars_casts_floats_and_rejects_nan_overflow_and_date_mismatch(
    spark, warehouse, tmp_path
):
    float_bars = [
        make_candle_on_day(0, volume=0.1 + 0.2),
        make_candle_on_day(1, high="NaN"),
        make_candle_on_day(2, volume=1e26),
        make_candle_on_day(3, dt=day(4)),
    ]
    frame(spark, FLOAT_BARS, float_bars).write.parquet(
        str(tmp_path / "bronze_bars.parquet")
    )
    outcomes = load_bars(warehouse.attach(str(tmp_path), "bronze_bars"), NOW)
    assert [outcome.status for outcome in outcomes] == [
        "loaded",
        "rejected",
        "rejected",
        "rejected",
    ]
    assert values(
        warehouse.raw_bars.read(), "volume", "first_trade_id", "loaded_at"
    ) == [(Decimal("0.3"), None, NOW)]


def test_snapshots_mark_missing_symbols_delisted_but_fail_on_missing_listing(warehouse):
    def make_listing_response(offset, tick_size):
        listing_entry = entry(
            "AAA", filters=[{"filterType": "PRICE_FILTER", "tickSize": tick_size}]
        )
        return make_symbol_response(
            listing_entry, entry("UNTRACKED"), response_id=offset, offset=offset
        )

    overwrite_table(warehouse.symbol_universe, make_symbol_universe("AAA", "BBB"))
    overwrite_table(
        warehouse.symbol_snapshots,
        [make_snapshot(0, "OLD"), make_snapshot(1, "OLD", tick_size=1)],
    )
    overwrite_table(
        warehouse.symbol_responses,
        [
            make_listing_response(0, "2.00"),
            make_listing_response(1, "1e-2"),
            make_listing_response(2, "1") | {"body": None},
        ],
    )

    assert get_status_by_day(load_snapshots(warehouse, NOW)) == {
        day(0): "loaded",
        day(1): "rejected",
        day(2): "failed",
    }
    assert values(
        warehouse.symbol_snapshots.read(),
        "snapshot_date",
        "symbol",
        "status",
        "tick_size",
    ) == [
        (day(0), "AAA", "TRADING", 2),
        (day(0), "BBB", "DELISTED", None),
        (day(1), "OLD", "TRADING", 1),
    ]
    assert values(
        warehouse.bronze_listings.read().filter("symbol = 'AAA'"), "tick_size"
    ) == ["1e-2", "2.00"]
