"""Tests for physical plan properties that matter at scale but are not visible in results on small data."""

import re

import pytest

from candlewick.queries import candles, feed, health, market, reconciliation
from tests.rows import DAY, candle, overwrite_table


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def get_physical_plan(report) -> str:
        report(spark, str(data_root / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


def test_each_message_is_matched_and_parsed_once(plan_of):
    plan = plan_of(feed.ohlcv_bars)
    assert plan.count("regexp_replace(msg_value") == 2 and plan.count("concat([, ") == 1
    assert "partial_min(opening" in plan
    assert "Python" not in plan


@pytest.mark.parametrize(
    "report",
    [
        feed.trade_id_gaps,
        health.health_incidents,
        market.rolling_measures,
        market.close_moving_averages,
        reconciliation.stream_outages,
    ],
)
def test_windows_are_partitioned_by_block_or_day(plan_of, report):
    plan = plan_of(report)
    window_specs = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan)
    assert window_specs
    assert all(re.search("block#|day#", spec) for spec in window_specs)
    assert not re.search("CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize(
    "report, payload",
    [(feed.replay_lateness, "trade_id"), (candles.dedup_candles, "open_time")],
)
def test_decoded_rows_are_shuffled_once(plan_of, report, payload):
    exchange_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan_of(report))
    assert sum(payload in columns for columns in exchange_inputs) == 1


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert re.search(r"row_number\(\), 10, Partial", plan_of(market.top_movers))


def test_scans_prune_columns_and_push_down_filters(plan_of):
    assert "msg_value" not in plan_of(feed.feed_hot_keys)
    plan = plan_of(market.minute_volume_quantiles)
    assert "GreaterThan(trades,0)" in plan
    assert "taker_base" not in plan


def test_read_partitions_scans_only_requested_date(warehouse):
    overwrite_table(warehouse.raw_candles, [candle(0), candle(1440)])
    assert [
        f"dt={DAY}" in path
        for path in warehouse.raw_candles.read_partitions([DAY]).inputFiles()
    ] == [True]
