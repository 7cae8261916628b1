from datetime import timedelta
from decimal import Decimal
from hashlib import md5

import pytest

from candlewick.operators import star
from candlewick.operators.history import symbol_history
from candlewick.plans.history import rebuild_history
from candlewick.plans.star import RefreshMode, build_star, refresh_fact
from candlewick.quality.audits import (
    find_candles_without_version,
    find_row_count_mismatch,
)
from candlewick.sources.schemas import SYMBOL_SNAPSHOTS
from candlewick.sources.table import Table
from tests.rows import (
    MIDNIGHT,
    NOW,
    at,
    candle,
    candles,
    frame,
    make_snapshot,
    overwrite_table,
    values,
)

MINUTES_TO_MIDNIGHT = 1315


@pytest.fixture
def built(warehouse):
    """Build a star schema over three dates, then reload the first two raw partitions with one candle each."""
    overwrite_table(warehouse.symbol_snapshots, [make_snapshot(5)])
    overwrite_table(
        warehouse.raw_candles,
        [candle(0), candle(1), candle(1440), candle(2880), candle(0, "UNKNOWN")],
    )
    rebuild_history(warehouse)
    assert build_star(warehouse) == 1
    reloaded = [candle(minutes, close=12, loaded_at=NOW) for minutes in (0, 1440)]
    warehouse.raw_candles.replace_partitions(candles(warehouse.spark, *reloaded))
    return warehouse


def get_close_prices(warehouse):
    return [
        close for _, close in values(warehouse.fact_ohlcv_1m.read(), "minute", "close")
    ]


def test_staging_preserves_precision_for_extreme_prices(spark):
    low_price_candle = candle(
        0,
        open="0.000000000002",
        close="0.000000000003",
        quote_volume="0.000000123456",
        volume=3,
    )
    zero_volume_candle = candle(1, open=0, close="9" * 26, volume=0, trades=0)
    assert values(
        star.staging_candles(candles(spark, low_price_candle, zero_volume_candle)),
        "change_abs",
        "change_pct",
        "vwap",
    ) == [
        (Decimal("1e-12"), 0.5, pytest.approx(4.1152e-8, rel=1e-12)),
        (Decimal("9" * 26), None, None),
    ]


def test_sessions_change_on_the_hour(spark):
    dim_time_df = star.dim_time(spark)
    assert values(
        dim_time_df.filter("minute_key IN (479, 480, 959, 960)"), "time_utc", "session"
    ) == [
        *(("07:59", "asia"), ("08:00", "europe")),
        *(("15:59", "europe"), ("16:00", "americas")),
    ]
    assert dim_time_df.filter("is_overlap_hour").count() == 240


def test_candles_join_to_symbol_version_valid_at_event_time(spark):
    snapshots = [
        make_snapshot(0),
        make_snapshot(1, tick_size=1),
        make_snapshot(2, "BBB"),
        make_snapshot(3),
        make_snapshot(4, "BBB"),
    ]
    versions_df = star.build_symbol_versions(
        symbol_history(frame(spark, SYMBOL_SNAPSHOTS, snapshots))
    )
    minute_offsets = (
        -100_000,
        MINUTES_TO_MIDNIGHT - 1,
        MINUTES_TO_MIDNIGHT,
        2 * 1440,
        4 * 1440,
    )
    raw_df = candles(spark, *map(candle, minute_offsets), candle(0, "UNKNOWN"))
    first_key, second_key = (
        md5(f"AAA-{valid_from} 00:00:00".encode()).hexdigest()
        for valid_from in ("1970-01-01", "2024-03-11")
    )

    fact_df = star.fact_rows(raw_df, versions_df)
    assert values(fact_df, "minute", "symbol_version_key") == [
        (at(minutes=-100_000), first_key),
        (at(minutes=MINUTES_TO_MIDNIGHT - 1), first_key),
        (MIDNIGHT + timedelta(days=1), second_key),
    ]
    expected_reasons = ["after_last_version", "between_versions", "unknown_symbol"]
    assert (
        values(find_candles_without_version(raw_df, versions_df), "reason")
        == expected_reasons
    )
    assert values(find_row_count_mismatch(raw_df, fact_df), "rows_lost") == [3]
    assert values(find_row_count_mismatch(raw_df, fact_df.limit(0)), "rows_lost") == [6]
    assert find_row_count_mismatch(fact_df, fact_df).isEmpty()


@pytest.mark.parametrize(
    ("refresh", "expected"),
    [(RefreshMode.KEYS, [12, 11, 12, 11]), (RefreshMode.DATES, [12, 12, 11])],
)
def test_refresh_rewrites_only_reloaded_partitions(built, refresh, expected):
    unchanged_files = set(built.fact_ohlcv_1m.partition(20240312).read().inputFiles())
    refresh_fact(built, refresh)
    assert get_close_prices(built) == expected
    files_after_refresh = set(built.fact_ohlcv_1m.read().inputFiles())
    assert unchanged_files < files_after_refresh
    refresh_fact(built, refresh)
    assert set(built.fact_ohlcv_1m.read().inputFiles()) == files_after_refresh


def test_refresh_clears_partition_with_no_remaining_rows(built):
    built.raw_candles.replace_partitions(
        candles(built.spark, candle(0, "UNKNOWN", loaded_at=NOW))
    )
    refresh_fact(built)
    assert values(built.fact_ohlcv_1m.read(), "date_key") == [20240311, 20240312]


def test_symbol_history_change_rewrites_only_affected_partitions(built):
    refresh_fact(built)
    unchanged_files = set(built.fact_ohlcv_1m.partition(20240311).read().inputFiles())
    overwrite_table(
        built.symbol_snapshots,
        [make_snapshot(0), make_snapshot(2, tick_size=1), make_snapshot(2, "UNKNOWN")],
    )
    rebuild_history(built)
    assert build_star(built) == 0
    fact_df = built.fact_ohlcv_1m.read()
    expected_df = star.fact_rows(built.raw_candles.read(), built.dim_symbol.read())
    assert values(fact_df, *fact_df.columns) == values(expected_df, *fact_df.columns)
    assert unchanged_files < set(fact_df.inputFiles())


def test_refresh_recovers_from_partial_write(built, monkeypatch):
    original_replace_partitions = Table.replace_partitions

    def fail_after_first_partition(table, df, rebalance=True):
        original_replace_partitions(table, df.filter("date_key = 20240310"), rebalance)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace_partitions", fail_after_first_partition)
        refresh_fact(built)
    assert get_close_prices(built) == [12, 11, 11]
    refresh_fact(built)
    assert get_close_prices(built) == [12, 12, 11]
