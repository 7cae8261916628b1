"""Tests that loads and fact builds keep per-row cost low and that their optimizations preserve results."""

import re
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq

from candlewick.operators.star import staging_candles
from candlewick.quality.gates import candle_gate
from candlewick.sources.schemas import AMOUNTS, TEXT_CANDLES
from tests.rows import DAY, at, candle, day, frame, overwrite_table, values


def test_gate_aggregates_by_hour_before_shuffle(spark, capsys):
    candle_gate(frame(spark, TEXT_CANDLES, map(candle, range(8)))).explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert exchange_inputs and not any(
        "minute#" in columns for columns in exchange_inputs
    )


def test_duplicates_require_same_symbol_and_timestamp(spark):
    unaligned_rows = [candle(minute=at(seconds)) for seconds in (0.000001, 30)]
    distinct_rows = [
        *map(candle, range(-70, 70)),
        candle(0, "BBB"),
        *unaligned_rows,
        candle(minute=datetime(1969, 12, 31, 23, 59)),
    ]
    duplicate_rows = [
        candle(-5),
        candle(54),
        candle(54),
        candle(0, close=12),
        unaligned_rows[1],
    ]
    null_key_rows = [candle(0, None), candle(minute=None)]
    candles_df = frame(
        spark,
        TEXT_CANDLES,
        [*distinct_rows, *duplicate_rows, *null_key_rows, candle(dt=day(1))],
    )
    assert values(
        candle_gate(candles_df), "dt", "row_count", "surplus_rows", "misdated_rows"
    ) == [
        (DAY, 151, 7, 1),
        (day(1), 1, 0, 1),
    ]
    by_symbol_df = candle_gate(candles_df, ["dt", "symbol"]).filter(f"dt = '{DAY}'")
    assert values(by_symbol_df, "symbol", "surplus_rows") == [
        ("AAA", 6),
        ("BBB", 0),
        (None, 1),
    ]


def test_gate_detects_single_invalid_number_in_any_amount_column(spark):
    # Synthetic numeric strings, deliberately malformed.
    invalid_numbers = [
        "",
        "1.",
        ".5",
        "1.0 2.0",
        " 1.0",
        "1.0\n",
        "1.0.0",
        "1.0e3",
        "١.0",
        "9" * 27 + ".0",
    ]
    allowed_values = ["1.50", "-1.50", "7", "9" * 26 + ".0", "0." + "1" * 40, None]
    default_amounts = dict.fromkeys(AMOUNTS, "1.50")
    rows = [
        candle(0, repr(text), **default_amounts | {name: text})
        for text in invalid_numbers + allowed_values
        for name in AMOUNTS
    ]
    validation_df = candle_gate(frame(spark, TEXT_CANDLES, rows), ["dt", "symbol"])
    expected = {repr(text): len(AMOUNTS) for text in invalid_numbers} | {
        repr(text): 0 for text in allowed_values
    }
    assert dict(values(validation_df, "symbol", "bad_number_rows")) == expected


def test_candle_price_change_is_computed_once(warehouse, capsys):
    overwrite_table(warehouse.raw_candles, [candle()])
    staging_candles(warehouse.raw_candles.read()).explain("formatted")
    assert capsys.readouterr().out.count("try_cast(close#") == 1


def test_parquet_keeps_key_statistics_and_amount_filters_remain_correct(warehouse):
    fact_table = warehouse.fact_ohlcv_1m
    overwrite_table(
        fact_table,
        [candle(n, date_key=20240310, close=n or None, vwap=10.5) for n in range(50)],
    )
    (path,) = Path(fact_table.path).glob("*/*.parquet")
    column_metadata = {
        column["path_in_schema"]: column
        for column in pq.read_metadata(path).row_group(0).to_dict()["columns"]
    }
    assert all(
        column_metadata[name]["is_stats_set"]
        for name in ("symbol", "minute", "loaded_at", "trades")
    )
    assert not any(column_metadata[name]["is_stats_set"] for name in AMOUNTS)
    assert (
        column_metadata["symbol"]["has_dictionary_page"]
        and not column_metadata["vwap"]["has_dictionary_page"]
    )
    filters = ("close IS NULL", "close IS NOT NULL", "close = 7", "close > 47")
    assert [fact_table.read().filter(condition).count() for condition in filters] == [
        1,
        49,
        1,
        2,
    ]
