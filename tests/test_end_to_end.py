import re

from candlewick.plans.end_to_end import reconcile_end_to_end
from candlewick.sources.table import Table
from tests.rows import (
    NOW,
    at,
    append_to_table,
    make_trade_message,
    page,
    records,
    overwrite_table,
    values,
    make_raw_kline,
)


def test_deduplicates_candles_without_shuffling_candle_rows(
    warehouse, monkeypatch, capsys
):
    def explain_then_upsert(table, df, key):
        df.explain("formatted")
        original_upsert(table, df, key)

    original_upsert = Table.upsert
    monkeypatch.setattr(Table, "upsert", explain_then_upsert)
    overwrite_table(
        warehouse.candle_pages,
        [page([make_raw_kline(at(), "2"), make_raw_kline(at(60), "2")], 1)],
    )
    append_to_table(warehouse.candle_pages, [page([make_raw_kline(at(), "1")], 0)] * 2)
    append_to_table(warehouse.trade_feed, records(make_trade_message()))
    reconcile_end_to_end(warehouse, NOW)
    assert values(warehouse.raw_candles.read(), "minute", "close") == [
        (at(), 1),
        (at(60), 2),
    ]
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    assert shuffle_inputs and not any(
        "open_time" in columns for columns in shuffle_inputs
    )
