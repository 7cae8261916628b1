"""Test reports against hand-calculated results, covering ties, nulls, thresholds and date boundaries."""

import math
from datetime import date, datetime, timedelta

import pytest

from candlewick.queries import (
    candles,
    feed,
    market,
    marts,
    quality,
    reconciliation,
    streams,
)
from candlewick.sources.dataset import DATASET_SCHEMAS
from tests.rows import (
    MIDNIGHT,
    NOW,
    at,
    candle,
    day,
    frame,
    make_trade_message,
    page,
    records,
    make_snapshot,
    make_symbol_universe,
    values,
    make_raw_kline,
)

# The default candle has open 10, high 12, low 9, close 11, volume 4, taker buy volume 1, quote volume 42 and 3 trades.
# Minute 0 is 02:05 on a Sunday.
MINUTES_TO_MIDNIGHT = 1315
ZERO_VOLUME_FIELDS = {"trades": 0, "volume": 0, "quote_volume": 0, "taker_base": 0}


@pytest.fixture
def report(spark, tmp_path):
    def run_report(query, columns, **tables):
        for table_name, rows in tables.items():
            frame(spark, DATASET_SCHEMAS[table_name], rows).coalesce(1).write.parquet(
                f"{tmp_path}/{table_name}.parquet"
            )
        actual = values(query(spark, str(tmp_path)), *columns.split())
        return [
            tuple(
                pytest.approx(value) if isinstance(value, float) else value
                for value in row
            )
            for row in actual
        ]

    return run_report


def test_top_movers_rank_by_absolute_return_then_symbol(report):
    tied_rows = [candle(0, symbol) for symbol in "abcdefghZ"]
    rows = [
        *tied_rows,
        candle(0, "down", close=5),
        candle(0, "z", close="11.000000001"),
        candle(0, "idle", close=99, trades=0),
    ]
    actual = report(
        market.top_movers,
        "mover_rank symbol change_pct",
        raw_candles=[*rows, candle(0, "free", open=0)],
    )
    assert actual == [
        (1, "down", -0.5),
        *((rank, symbol, 0.1) for rank, symbol in enumerate("Zabcdefgh", 2)),
    ]


def test_rollup_buckets_split_at_midnight(report):
    rows = [
        candle(MINUTES_TO_MIDNIGHT - 6, open=7, low=7),
        candle(MINUTES_TO_MIDNIGHT - 1, close=20, high=20),
        candle(MINUTES_TO_MIDNIGHT, **ZERO_VOLUME_FIELDS),
    ]
    next_midnight = at(minutes=MINUTES_TO_MIDNIGHT)
    assert report(
        market.candle_rollups,
        "width_minutes bucket_start open high low close vwap candles",
        raw_candles=rows,
    ) == [
        (5, next_midnight - timedelta(minutes=10), 7, 12, 7, 11, 10.5, 1),
        (5, next_midnight - timedelta(minutes=5), 10, 20, 9, 20, 10.5, 1),
        (5, next_midnight, 10, 12, 9, 11, None, 1),
        (60, next_midnight - timedelta(hours=1), 7, 20, 7, 20, 10.5, 2),
        (60, next_midnight, 10, 12, 9, 11, None, 1),
        (1440, MIDNIGHT, 7, 20, 7, 20, 10.5, 2),
        (1440, next_midnight, 10, 12, 9, 11, None, 1),
    ]


def test_rolling_window_includes_preceding_59_minutes_across_midnight(report):
    rows = [
        candle(MINUTES_TO_MIDNIGHT - 1, high=50),
        candle(MINUTES_TO_MIDNIGHT + 58, taker_base=3),
        candle(MINUTES_TO_MIDNIGHT + 59, open=0, **ZERO_VOLUME_FIELDS),
    ]
    columns = "minute window_candles vwap_60 taker_buy_ratio_60 high_60 volatility_60"
    actual = report(
        market.rolling_measures,
        columns,
        raw_candles=[
            *rows,
            candle(MINUTES_TO_MIDNIGHT + 118, open=0, **ZERO_VOLUME_FIELDS),
        ],
    )
    assert [row[1:] for row in actual] == [
        (1, 10.5, 0.25, 50, 0.1),
        (2, 10.5, 0.5, 50, math.sqrt(0.02)),
        (2, 10.5, 0.75, 12, 0.1),
        (2, None, None, 12, 0),
    ]


def test_zero_trade_runs_end_at_trades_gaps_and_midnight(report):
    rows = [
        candle(minute, **ZERO_VOLUME_FIELDS)
        for minute in (0, 2, 3, 5, 6, MINUTES_TO_MIDNIGHT - 1, MINUTES_TO_MIDNIGHT)
    ] + [candle(1), candle(0, "B")]
    assert report(
        market.quiet_minutes,
        "symbol dt empty_share quiet_runs longest_run longest_run_start",
        raw_candles=rows,
    ) == [
        ("AAA", day(0), 6 / 7, 4, 2, at(minutes=2)),
        ("AAA", day(1), 1, 1, 1, at(minutes=MINUTES_TO_MIDNIGHT)),
        ("B", day(0), 0, 0, 0, None),
    ]


def test_sessions_change_on_the_hour(report):
    rows = [
        candle(354),
        candle(355, **ZERO_VOLUME_FIELDS),
        candle(894),
        candle(895),
        candle(MINUTES_TO_MIDNIGHT),
    ]
    columns = (
        "session is_overlap_hour is_weekend empty_share taker_buy_ratio symbol_share"
    )
    assert report(
        market.session_liquidity,
        columns,
        raw_candles=rows,
        symbol_snapshots=[make_snapshot(0)],
    ) == [
        ("americas", False, True, 0, 0.25, 0.25),
        ("americas", True, True, 0, 0.25, 0.25),
        ("asia", False, False, 0, 0.25, 0.25),
        ("asia", False, True, 0, 0.25, 0.25),
        ("europe", False, True, 1, None, 0),
    ]


def test_activity_uses_point_in_time_version_and_lifetime_totals_use_current_version(
    report,
):
    tables = {
        "raw_candles": [
            candle(-9000),
            candle(MINUTES_TO_MIDNIGHT - 1, **ZERO_VOLUME_FIELDS),
            candle(MINUTES_TO_MIDNIGHT),
            candle(0, "B"),
            candle(0, "X"),
        ],
        "symbol_snapshots": [
            make_snapshot(0),
            make_snapshot(1, tick_size=0),
            make_snapshot(1, "B"),
            make_snapshot(1, "C"),
        ],
    }
    columns = "symbol minutes empty_minutes mean_trade_size mean_range_ticks"
    assert report(market.activity_by_symbol_version, columns, **tables) == [
        ("AAA", 1, 0, 14, None),
        ("AAA", 2, 1, 14, 300),
        ("B", 1, 0, 14, 300),
    ]
    columns = "symbol days_observed lifetime_trades is_stale"
    known_symbol_rows = [("AAA", 3, 6, False), ("B", 1, 3, True)]
    assert report(marts.symbol_activity, columns) == [
        *known_symbol_rows,
        ("X", 1, 3, True),
    ]
    assert report(marts.dim_symbol, columns) == [
        known_symbol_rows[0],
        ("AAA", None, None, None),
        known_symbol_rows[1],
        ("C", None, None, None),
    ]


def test_volume_anomaly_requires_thirty_baseline_minutes_and_nonzero_spread(report):
    baseline_volumes = {
        "AAA": [1, 100] * 15,
        "few": [1, 100] * 14 + [10],
        "flat": [5] * 30,
    }
    rows = [
        candle(minute, symbol, quote_volume=volume)
        for symbol, volumes in baseline_volumes.items()
        for minute, volume in enumerate(volumes)
    ]
    rows += [
        candle(MINUTES_TO_MIDNIGHT + minute, symbol, quote_volume=volume)
        for symbol in baseline_volumes
        for minute, volume in enumerate([50_000, 10**5])
    ]
    actual = report(
        market.volume_anomalies,
        "symbol quote_volume center spread score",
        raw_candles=rows,
    )
    assert actual == [("AAA", 10**5, math.log(10), math.log(10), 4 / 1.4826)]


def test_reconciliation_counts_missed_and_surplus_trades_separately_and_excludes_latest_minute(
    report,
):
    tables = {
        "raw_candles": [
            candle(minute, trades=count)
            for minute, count in enumerate([4, 7, 8, 0, 3, 3])
        ]
        + [candle(0, "B", trades=0)],
        "raw_bars": [
            candle(0, trades=1, volume=1),
            candle(1, trades=9),
            candle(2, trades=7, open=9),
            candle(5),
        ],
    }
    columns = "load_bucket minutes short_minutes missed_trades surplus_trades loss_rate"
    assert report(reconciliation.loss_by_load, columns, **tables) == [
        (4, 2, 1, 3, 2, 3 / 11),
        (8, 1, 1, 1, 0, 1 / 8),
    ]
    columns = "symbol coverage_pct traded_coverage boundary_minutes missed_minutes doubled_minutes exact_share"
    assert report(
        reconciliation.stream_scorecard, f"{columns} worst_volume_diff_pct"
    ) == [
        ("AAA", 66.67, 0.8, 1, 1, 1, 0, 0.75),
        ("B", 0, None, 0, 0, 0, None, None),
    ]


def test_hot_key_threshold_is_five_percent_of_partition(report):
    keys = ["big"] * 92 + ["edge"] * 5 + ["Edge"] * 3 + [None] * 50
    rows = [record | {"msg_key": key} for record, key in zip(records(*keys), keys)]
    actual = report(
        feed.feed_hot_keys, "msg_key key_records partition_records", trade_feed=rows
    )
    assert actual == [("big", 92, 100), ("edge", 5, 100)]


def test_load_recency_uses_date_and_pending_status_requires_exact_symbol_count(report):
    raw_rows = [
        candle(0, loaded_at=NOW),
        candle(1),
        *[candle(1440 * offset) for offset in (1, 2, 3)],
    ]
    assert report(
        candles.load_audit,
        "dt symbols row_count last_loaded_at is_recent",
        raw_candles=raw_rows,
    ) == [
        (day(0), 1, 2, NOW, False),
        *((day(offset), 1, 1, at(minutes=1440), True) for offset in (1, 2, 3)),
    ]
    symbols_by_day = {0: "A", 4: "AAX", 5: "A", 6: "ABC"}
    bronze_rows = [
        candle(1440 * offset, symbol)
        for offset, symbols in symbols_by_day.items()
        for symbol in symbols
    ]
    actual = report(
        candles.pending_dates,
        "dt symbols status",
        bronze_candles=bronze_rows,
        symbol_universe=make_symbol_universe("A", "B"),
    )
    assert [row[1:] for row in actual] == [
        (1, "loaded"),
        (2, "pending"),
        (1, "incomplete"),
        (3, "incomplete"),
    ]


def test_duplicate_checks_distinguish_string_values_and_partition_dates(report):
    rows = [candle(0, low=None)] * 2 + [
        candle(1),
        candle(1, open="10.0"),
        candle(1, dt=day(1)),
        candle(2, dt=day(5)),
    ]
    actual = report(
        quality.check_unique_grain,
        "minute copies variants",
        bronze_candles=[*rows, candle(0, "aaa")],
    )
    assert actual == [(at(), 2, 1), (at(60), 3, 2)]
    columns = "minute dates_claiming_this_minute first_dt last_dt"
    assert report(quality.check_minute_in_one_date, columns) == [
        (at(60), 2, day(0), day(1))
    ]
    symbol_summaries = report(
        candles.symbol_extent, "symbol minutes first_minute last_minute"
    )
    assert symbol_summaries == [("AAA", 6, at(), at(120)), ("aaa", 1, at(), at())]


def test_candle_rule_comparisons_are_strict_and_ignore_nulls(report):
    flat_candle_fields = dict.fromkeys(("open", "high", "low", "close"), "5.0") | {
        "high": "5",
        "volume": "-0",
        "trades": 0,
    }
    rows = [
        candle(0, **flat_candle_fields),
        *[candle(1, high="1e1")] * 2,
        candle(2, open=0, trades=-1),
    ]
    assert report(
        quality.check_candle_rules, "rule_name violations", bronze_candles=rows
    ) == [
        ("high_null", 2),
        ("low_above_open", 1),
        ("open_not_positive", 1),
        ("trades_negative", 1),
    ]


def test_dim_date_handles_new_year_and_leap_day(report):
    rows = [candle(0, dt=date(2023, 1, 1)), candle(1, dt=date(2024, 2, 29))]
    columns = "date_key iso_week iso_day_of_week day_name month_name is_weekend is_month_start is_month_end"
    assert report(marts.dim_date, columns, raw_candles=rows) == [
        (20230101, 52, 7, "Sunday   ", "January  ", True, True, False),
        (20240229, 9, 4, "Thursday ", "February ", False, False, True),
    ]


def test_expired_symbol_is_not_orphaned_and_fails_only_on_invalid_quote_asset(report):
    delisted = make_snapshot(2, "OFF", status="DELISTED", quote_asset=None)
    tables = {
        "symbol_snapshots": [
            make_snapshot(0),
            make_snapshot(2),
            make_snapshot(1, "GONE", quote_asset="usdt"),
            delisted,
        ],
        "raw_candles": [candle(0, "GONE"), candle(0, "aaa"), candle(1, "aaa")],
        "raw_bars": [candle()],
        "trade_feed": [{"msg_key": None}, {"msg_key": "NEW"}],
    }
    orphans = report(
        quality.check_relationships, "table_name symbol orphan_rows", **tables
    )
    assert orphans == [("raw_candles", "aaa", 2), ("trade_feed", "NEW", 1)]
    assert report(
        quality.check_symbol_dimension,
        "symbol versions open_versions validity_gaps passes",
    ) == [
        ("AAA", 2, 1, 1, True),
        ("GONE", 1, 0, 0, False),
        ("OFF", 1, 1, 0, True),
    ]


def test_window_closes_exactly_five_seconds_after_its_end(report):
    def run_with_restart(spark, data_dir):
        return streams.stream_restart_recovery(spark, data_dir, stop_at=at(66))

    # Event second, arrival second and price. The trade at second 65 closes minute 0, so the one at second 3 is late.
    trades = [
        (1, 1, "10"),
        (64.999, 65, "10"),
        (2, 66, "11"),
        (65, 67, "11"),
        (3, 300, "11"),
        (125, 301, "10"),
    ]
    rows = records(
        *[make_trade_message(event_s, p=price) for event_s, _, price in trades], "junk"
    )
    rows = [
        row | {"received_at": at(arrival_s)}
        for row, arrival_s in zip(rows, [*(trade[1] for trade in trades), 302])
    ]

    assert report(
        streams.stream_late_arrivals, "msg_offset minute lateness_s", trade_feed=rows
    ) == [(4, at(), 297)]
    assert report(
        streams.stream_metrics,
        "slot_start received consumed late malformed windows_written rate_per_s",
    ) == [
        (datetime(2024, 3, 10, 2, 5), 4, 4, 0, 0, 1, 4 / 300),
        (datetime(2024, 3, 10, 2, 10), 7, 5, 1, 1, 2, 3 / 300),
    ]
    assert report(run_with_restart, "minute bar_trades late_count total_volume") == [
        (at(), 2, 1, 3),
        (at(60), 2, 0, 2),
    ]
    pages = [page([make_raw_kline(at()), make_raw_kline(at(60))])]
    actual = report(
        reconciliation.end_to_end_reconciliation,
        "minute verdict late_count",
        candle_pages=pages,
    )
    assert actual == [(at(), "stream_missed_trades", 1)]
