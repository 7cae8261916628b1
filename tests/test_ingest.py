import json
from datetime import timedelta

import pytest

from candlewick.operators import completeness, listings, pages
from candlewick.plans.ingest import (
    NoTradableSymbolsError,
    backfill_candles,
    ingest_candles,
)
from candlewick.sources.schemas import CANDLE_PAGES, SYMBOL_RESPONSES, SYMBOL_UNIVERSE
from candlewick.sources.warehouse import Warehouse
from tests import rows
from tests.rows import (
    MIDNIGHT,
    NOW,
    at,
    day,
    make_day_page,
    entry,
    frame,
    page,
    make_symbol_response,
    overwrite_table,
    make_symbol_universe,
    values,
    make_raw_kline,
)


@pytest.fixture(params=[False, True], ids=["date folders", "symbol folders"])
def warehouse(spark, tmp_path, request):
    warehouse = Warehouse(spark, str(tmp_path), symbol_folders=request.param)
    overwrite_table(
        warehouse.symbol_universe, make_symbol_universe("AAA", "BBB", "HALTED")
    )
    overwrite_table(
        warehouse.symbol_responses,
        [
            make_symbol_response(
                entry("AAA"), entry("BBB"), entry("HALTED", status="BREAK")
            )
        ],
    )
    return warehouse


def get_daily_counts(warehouse):
    counts_df = warehouse.bronze_candles.read().groupBy("dt", "symbol", "close").count()
    return values(counts_df, *counts_df.columns)


def test_malformed_pages_yield_no_candles(spark):
    # Synthetic response bodies, deliberately malformed.
    valid_body = json.dumps([make_raw_kline(at()), make_raw_kline(at(60))])
    bodies = [
        None,
        "",
        "[]",
        '{"code":-1}',
        valid_body[:-1],
        valid_body[:-9],
        valid_body + "]",
        valid_body + " x",
        f'{{"data":{valid_body}}}',
    ]
    raw_pages = [
        page([], page_number) | {"body": body}
        for page_number, body in enumerate(bodies)
    ]
    assert pages.decode_pages(frame(spark, CANDLE_PAGES, raw_pages)).isEmpty()


def test_malformed_candles_are_skipped_without_shifting_page_positions(spark):
    malformed_klines = [
        make_raw_kline(at())[:11],
        [1.5, *make_raw_kline(at())[1:]],
        [None] * 12,
        make_raw_kline(at(), trades="x"),
        [10**18, *make_raw_kline(at())[1:]],
    ]
    decoded_df = pages.decode_pages(
        frame(spark, CANDLE_PAGES, [page(malformed_klines)] * 2)
    )
    assert values(decoded_df, "page_position", "minute", "close", "trades") == [
        (3, at(), "11.00", None),
        (4, None, "11.00", 3),
    ]


def test_dedup_keeps_first_fetched_candle_and_excludes_next_midnight(spark):
    raw_pages = [
        page(
            [
                make_raw_kline(MIDNIGHT, "3"),
                make_raw_kline(MIDNIGHT + timedelta(days=1)),
            ],
            number=1,
        ),
        page([make_raw_kline(MIDNIGHT, None), make_raw_kline(MIDNIGHT, "2")], number=0),
    ]
    deduped_df = pages.dedup_candles(frame(spark, CANDLE_PAGES, raw_pages * 2))
    assert values(deduped_df, "minute", "close", "copies") == [(MIDNIGHT, None, 3)]


def test_flatten_listings_keeps_last_entry_and_last_filter(spark):
    filters = [
        {"filterType": "PRICE_FILTER", "tickSize": "1", "maxPrice": "9"},
        "junk",
        {"filterType": "PRICE_FILTER", "tickSize": "0.0100"},
        {"filterType": "OTHER", "stepSize": "5"},
    ]
    response_to_truncate = make_symbol_response(entry("CCC"), response_id=3)
    responses = [
        make_symbol_response(
            entry("AAA", status="BREAK"),
            7,
            None,
            {"symbol": "X"},
            entry("AAA", filters=filters),
            response_id=2,
        ),
        make_symbol_response(
            entry("AAA", status="OLD"),
            entry("BBB", filters="none", quotePrecision="x"),
            response_id=1,
        ),
        response_to_truncate | {"body": response_to_truncate["body"][:-1]},
        response_to_truncate
        | {
            "body": response_to_truncate["body"][:-1] + ', "note": "cut',
            "response_id": 4,
        },
    ]
    listings_df = listings.flatten_listings(frame(spark, SYMBOL_RESPONSES, responses))
    assert values(
        listings_df, "symbol", "status", "tick_size", "max_price", "step_size"
    ) == [
        ("AAA", "TRADING", "0.0100", None, None),
        ("BBB", "TRADING", None, None, None),
    ]


def test_only_latest_listing_determines_tradability(spark):
    responses = [
        make_symbol_response(entry("GONE")),
        make_symbol_response(
            entry("AAA"), entry("BBB", isSpotTradingAllowed=None), offset=1
        ),
    ]
    listings_df = listings.flatten_listings(frame(spark, SYMBOL_RESPONSES, responses))
    status_df = listings.get_universe_status(
        frame(
            spark, SYMBOL_UNIVERSE, make_symbol_universe("AAA", "BBB", "GONE", "aaa")
        ),
        listings_df,
    )
    assert values(status_df.filter("is_listed"), "symbol", "is_tradable") == [
        ("AAA", True),
        ("BBB", False),
    ]


def test_gaps_end_at_midnight_and_count_minutes_missing_for_all_symbols(spark):
    gaps_df = completeness.missing_candle_runs(
        rows.candles(spark, rows.candle(0), rows.candle(3), rows.candle(1, "BBB"))
    )
    assert values(
        gaps_df.filter("symbol = 'AAA'"),
        "first_minute",
        "minutes_missing",
        "minutes_missing_everywhere",
    ) == [
        (MIDNIGHT, 125, 125),
        (at(minutes=1), 2, 1),
        (at(minutes=4), 1311, 1311),
    ]


def test_date_fails_if_any_symbol_is_incomplete_or_empty(warehouse):
    minute_counts_by_offset = {
        0: (1440, 1426),
        1: (1440, 1425),
        2: (1440, 0),
        10: (570, 565),
        11: (5, 5),
    }
    raw_pages = [
        make_day_page(symbol, offset, count)
        for offset, counts in minute_counts_by_offset.items()
        for symbol, count in zip(("AAA", "BBB"), counts, strict=True)
    ]
    overwrite_table(warehouse.candle_pages, [*raw_pages, make_day_page("HALTED")])
    statuses = ingest_candles(
        warehouse, [day(offset) for offset in minute_counts_by_offset], NOW
    )
    assert list(statuses.values()) == [
        "passed",
        "failed",
        "failed",
        "passed",
        "skipped",
    ]
    assert values(
        warehouse.ingest_register.read().filter("status = 'passed'"), "total_rows"
    ) == [1135, 2866]
    assert warehouse.bronze_candles.read().count() == 2866 + 2865 + 1440 + 1135


def test_ingest_replaces_only_fetched_symbol_days(warehouse):
    overwrite_table(
        warehouse.candle_pages,
        [
            make_day_page("AAA", 0, 5),
            make_day_page("BBB", 0, 5),
            make_day_page("AAA", 1, 5),
        ],
    )
    ingest_candles(warehouse, [day(0), day(1)], NOW)
    overwrite_table(
        warehouse.candle_pages,
        [make_day_page("AAA", 0, 3, "10.50"), make_day_page("AAA", 1, 3, "10.50")],
    )
    ingest_candles(warehouse, [day(0)], NOW)
    assert get_daily_counts(warehouse) == [
        (day(0), "AAA", "10.50", 3),
        (day(0), "BBB", "11.00", 5),
        (day(1), "AAA", "11.00", 5),
    ]


def test_ingest_raises_when_listing_has_no_tracked_symbols(warehouse):
    overwrite_table(warehouse.symbol_responses, [make_symbol_response(entry("OTHER"))])
    with pytest.raises(NoTradableSymbolsError):
        ingest_candles(warehouse, [day(0)], NOW)


def test_backfill_skips_existing_symbol_days_unless_forced(warehouse):
    def run_backfill(**options):
        return backfill_candles(
            warehouse, NOW, start=day(0), end=day(0), **options
        ).totals

    overwrite_table(
        warehouse.candle_pages, [make_day_page("AAA", 0, 5), make_day_page("AAA", 1, 5)]
    )
    assert run_backfill() == {"written": 1, "skipped": 0, "failed": 2}
    overwrite_table(
        warehouse.candle_pages,
        [make_day_page("AAA", 0, 3, "10.50"), make_day_page("HALTED", 0, 2)],
    )
    assert run_backfill() == {"written": 1, "skipped": 1, "failed": 1}
    assert get_daily_counts(warehouse) == [
        (day(0), "AAA", "11.00", 5),
        (day(0), "HALTED", "11.00", 2),
    ]
    assert run_backfill(force=True) == {"written": 2, "skipped": 0, "failed": 1}
    assert get_daily_counts(warehouse) == [
        (day(0), "AAA", "10.50", 3),
        (day(0), "HALTED", "11.00", 2),
    ]
