from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest

from candlewick.cli import main
from candlewick.plans.daily import run_daily
from candlewick.plans.marts import build_marts
from candlewick.quality import checks
from candlewick.quality.suite import CHECKS
from candlewick.queries import quality
from tests import rows
from tests.rows import (
    NOW,
    candle,
    day,
    entry,
    make_trade_message,
    make_symbol_response,
    make_snapshot,
    overwrite_table,
    make_symbol_universe,
    values,
)


@pytest.fixture
def warehouse(warehouse):
    overwrite_table(warehouse.symbol_universe, make_symbol_universe("AAA"))
    overwrite_table(warehouse.symbol_responses, [make_symbol_response(entry("AAA"))])
    return warehouse


def get_build_blockers(outcomes):
    return {
        name: outcome.blocked_by
        for name, outcome in outcomes.items()
        if not outcome.is_built
    }


def test_sixty_checks_and_four_assertions_are_declared():
    kind_counts = Counter(
        check.kind for table_checks in CHECKS.values() for check in table_checks
    )
    assert (
        kind_counts.pop("assertion"),
        kind_counts["not_null"],
        kind_counts.total(),
    ) == (4, 31, 60)


def test_each_check_kind_counts_violations(spark):
    tables = {
        "child": rows.frame(
            spark, {"x": "int"}, [{"x": x} for x in (1, 1, 1, 2, 9, None, None)]
        ),
        "parent": rows.frame(spark, {"x": "int"}, [{"x": 2}]),
    }
    expected = {
        checks.not_null("x"): 2,
        checks.unique("x"): 1,
        checks.in_range("x", 1, 2): 1,
        checks.one_of("x", "1"): 2,
        checks.never("x_small", "x < 5").only_where("x != 2"): 3,
        checks.foreign_key("x", "parent"): 4,
    }
    assert checks.count_violations("child", list(expected), tables.get) == {
        c.name: n for c, n in expected.items()
    }


def test_invalid_candle_blocks_star_schema_but_not_audit_tables(warehouse):
    overwrite_table(warehouse.bronze_candles, [candle(high=1)])
    report = run_daily(warehouse, NOW)
    assert report.failed == ["staging_candles"]
    assert get_build_blockers(report.tables) == dict.fromkeys(
        ("dim_date", "dim_symbol", "fact_ohlcv_1m"), ("staging_candles",)
    )
    assert not warehouse.fact_ohlcv_1m.exists()
    inventory = {
        name: stats for name, *stats in warehouse.table_inventory.read().collect()
    }
    assert len(inventory) == 10
    assert inventory["dim_symbol"] == [False, None, None]
    assert inventory["dim_time"] == [True, 1440, None]
    assert inventory["stream_coverage"] == [True, 1, 1]
    assert inventory["layer_reconciliation"] == [True, 0, 0]


def test_invalid_quote_asset_blocks_only_fact_table_and_delisting_blocks_nothing(
    warehouse,
):
    overwrite_table(warehouse.raw_candles, [candle()])
    delisted = make_snapshot(0, "BBB", status="DELISTED", quote_asset=None)
    overwrite_table(
        warehouse.symbol_snapshots, [make_snapshot(0, quote_asset="EUR"), delisted]
    )
    outcomes = build_marts(warehouse)
    assert get_build_blockers(outcomes) == {"fact_ohlcv_1m": ("dim_symbol",)}
    failed_df = warehouse.check_results.read().filter("status = 'failed'")
    assert values(failed_df, "check_name") == ["quote_asset_not_accepted"]


def test_strict_mode_skips_everything_downstream_of_any_failure(warehouse):
    overwrite_table(warehouse.raw_candles, [candle()])
    overwrite_table(warehouse.symbol_snapshots, [make_snapshot(0, status=None)])
    outcomes = build_marts(warehouse, strict=True)
    assert get_build_blockers(outcomes) == dict.fromkeys(
        ("symbol_history", "dim_symbol", "fact_ohlcv_1m"), ("symbol_snapshots",)
    )
    skipped_df = warehouse.check_results.read().filter("status = 'skipped'")
    assert (
        values(skipped_df, "violations", "blocked_by")
        == [(None, "symbol_snapshots")] * 20
    )


def test_incremental_run_rebuilds_changed_partitions_and_retains_other_results(
    spark, warehouse
):
    history = [candle(1440 * offset) for offset in range(4)]
    overwrite_table(warehouse.raw_candles, history)
    overwrite_table(warehouse.raw_bars, history)
    overwrite_table(warehouse.symbol_snapshots, [make_snapshot(0)])
    assert build_marts(warehouse)["fact_ohlcv_1m"].violations["incomplete_day"] == 3
    original_files = (
        warehouse.layer_reconciliation.partition(day(0)).read().inputFiles()
    )

    warehouse.raw_candles.replace_partitions(
        rows.candles(spark, candle(1440, trades=9, loaded_at=NOW))
    )
    warehouse.raw_bars.replace_partitions(rows.bars(spark, candle(2881)))
    assert build_marts(warehouse)["fact_ohlcv_1m"].violations["incomplete_day"] == 3
    assert values(warehouse.layer_reconciliation.read(), "dt", "verdict") == [
        (day(0), "exact"),
        (day(1), "stream_missed_trades"),
    ]
    assert (
        warehouse.layer_reconciliation.partition(day(0)).read().inputFiles()
        == original_files
    )


def test_check_suite_matches_individual_audits(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    results_df = quality.warehouse_test_suite(spark, data_dir)
    assert results_df.count() == 64
    assert dict(
        values(results_df.filter("status != 'passed'"), "check_name", "violations")
    ) == {
        "incomplete_day": quality.check_complete_day(spark, data_dir).count(),
        "raw_rows_lost": quality.check_row_conservation(spark, data_dir).count(),
        "taker_buy_ratio_out_of_range": quality.check_fact_ranges(
            spark, data_dir
        ).count(),
    }


def test_cli_runs_pipeline_from_ingestion_to_reconciliation(warehouse):
    def run_cli(*args, now=NOW):
        return main(["--warehouse", warehouse.root, "--now", now.isoformat(), *args])

    overwrite_table(
        warehouse.candle_pages,
        [rows.make_day_page("AAA"), rows.make_day_page("AAA", offset=1, minutes=0)],
    )
    prices = {1: "10", 2: "12", 3: "11", 61: "10", 62: "11", 121: "10", 300: "10"}
    overwrite_table(
        warehouse.trade_feed,
        rows.records(
            *[make_trade_message(second, p=price) for second, price in prices.items()]
        ),
    )

    assert run_cli("ingest", str(day(0))) == 0
    assert run_cli("ingest", str(day(1))) == 1
    assert run_cli("receive") == 0
    assert run_cli("aggregate", "--forwarded") == 0
    assert run_cli("health", "--read-as", "1", now=datetime.now(UTC)) == 0
    assert (
        run_cli(
            "health", "--read-as", "1", now=datetime.now(UTC) + timedelta(minutes=5)
        )
        == 1
    )
    assert run_cli("daily", "--inventory") == 0
    inventory = warehouse.table_inventory.read().collect()
    assert values(warehouse.layer_reconciliation.read(), "verdict") == [
        "exact",
        "stream_missed_trades",
    ]
    assert values(warehouse.check_results.read(), "status") == ["passed"] * 64

    assert run_cli("compact") == run_cli("publish") == run_cli("repair") == 0
    assert run_cli("daily", "--merge-history", "--days", "2", "--inventory") == 0
    assert sorted(warehouse.table_inventory.read().collect()) == sorted(inventory)
