"""Tests that jobs process only new data and recover from interruptions without data loss."""

from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from candlewick.plans.audit import publish_candles
from candlewick.plans.daily import run_daily
from candlewick.plans.history import merge_history, rebuild_history
from candlewick.plans.ingest import ingest_and_load, ingest_candles, repair_bronze
from candlewick.plans.loads import load_bars, load_candles
from candlewick.plans.marts import build_marts
from candlewick.plans.star import RefreshMode
from candlewick.queries import streams
from candlewick.sources.table import Table
from candlewick.sources.warehouse import Warehouse
from candlewick.streaming import monitors, receiver
from candlewick.streaming.aggregator import start_aggregator
from candlewick.streaming.compaction import compact_stores
from candlewick.streaming.corrections import revise_bars
from candlewick.streaming.heartbeat import read_last_heartbeat
from candlewick.streaming.pages import merge_pages
from candlewick.streaming.replay import compute_slice_boundaries
from tests import rows
from tests.reports import run_sql
from tests.rows import (
    NOW,
    at,
    candle,
    day,
    entry,
    frame,
    append_to_table,
    make_trade_message,
    page,
    records,
    make_snapshot,
    overwrite_table,
    values,
    make_raw_kline,
)

DATE_PARTITIONED_TABLES = (
    "raw_candles",
    "raw_bars",
    "symbol_snapshots",
    "fact_ohlcv_1m",
    "layer_reconciliation",
    "stream_coverage",
)
SECONDS_PER_DAY = 86_400


def list_data_files(*tables):
    return {path for table in tables for path in table.read().inputFiles()}


def contents(table):
    return values(table.read(), *[name for name in table.schema if name != "batch_id"])


def interrupt(*_, **__):
    raise InterruptedError


def get_status_by_day(outcomes):
    return {outcome.day: outcome.status for outcome in outcomes}


def test_daily_run_rewrites_only_changed_dates_and_matches_full_refresh(warehouse):
    overwrite_table(warehouse.symbol_universe, rows.make_symbol_universe("AAA"))
    overwrite_table(
        warehouse.symbol_responses, [rows.make_symbol_response(entry("AAA"))]
    )
    overwrite_table(
        warehouse.bronze_candles, [candle(1440 * offset) for offset in (0, 1, 2)]
    )
    overwrite_table(
        warehouse.bronze_bars,
        [candle(1440 * offset, batch_id=offset) for offset in (0, 1, 2)],
    )
    tables = [warehouse.table(name) for name in DATE_PARTITIONED_TABLES]
    first_report = run_daily(warehouse, NOW, inventory=False)
    files_before = list_data_files(*tables)
    assert (
        run_daily(warehouse, NOW + timedelta(hours=1), inventory=False).tables
        == first_report.tables
    )
    assert list_data_files(*tables) == files_before

    append_to_table(warehouse.bronze_candles, [candle(-1440 * 90), candle(1441)])
    append_to_table(warehouse.bronze_bars, [candle(1440 * 3, batch_id=3)])
    report = run_daily(warehouse, NOW, dates=[day(10)], inventory=False)
    assert get_status_by_day(report.loads["raw_candles"]) == {
        day(-90): "loaded",
        day(1): "loaded",
    }
    assert {
        path for path in files_before if str(day(0)) in path or "20240310" in path
    } < list_data_files(*tables)
    assert values(warehouse.layer_reconciliation.read(), "dt") == [
        day(0),
        day(1),
        day(2),
    ]

    incremental_contents = list(map(contents, [*tables, warehouse.dim_symbol]))
    assert build_marts(warehouse, refresh=RefreshMode.FULL) == report.tables
    assert list(map(contents, [*tables, warehouse.dim_symbol])) == incremental_contents


def test_load_by_register_ignores_halted_symbols_and_skips_partial_days(warehouse):
    halted_symbols = [f"H{i}" for i in range(25)]
    overwrite_table(
        warehouse.symbol_universe, rows.make_symbol_universe("AAA", *halted_symbols)
    )
    overwrite_table(
        warehouse.symbol_responses,
        [rows.make_symbol_response(entry("AAA"), entry("H0", status="BREAK"))],
    )
    overwrite_table(
        warehouse.candle_pages,
        [
            rows.make_day_page("AAA"),
            rows.make_day_page("AAA", 1, 1425),
            rows.make_day_page("AAA", 10, 570),
        ],
    )
    assert ingest_and_load(warehouse, NOW) == {
        day(0): "loaded",
        day(1): "incomplete",
        day(10): "unfinished",
    }
    assert values(warehouse.untradable_symbols.read(), "symbol") == sorted(
        halted_symbols
    )
    next_day_outcomes = load_candles(
        warehouse, NOW + timedelta(days=1), by_register=True
    )
    assert get_status_by_day(next_day_outcomes) == {
        day(1): "incomplete",
        day(10): "incomplete",
    }

    files_before = list_data_files(warehouse.bronze_candles)
    ingest_candles(warehouse, [day(0)], NOW)
    assert list_data_files(warehouse.bronze_candles) == files_before


def test_repair_replaces_only_symbol_days_with_valid_refetch(warehouse):
    overwrite_table(
        warehouse.bronze_candles,
        [candle(0, "AAA", open="x"), candle(0, "BBB", high=1), candle(0, "CCC")],
    )
    overwrite_table(
        warehouse.candle_pages,
        [
            rows.make_day_page("AAA", 0, 1426),
            rows.make_day_page("BBB", 0, 1425),
            rows.make_day_page("NEW"),
        ],
    )
    repair_bronze(warehouse, NOW)
    assert values(warehouse.bronze_repairs.read(), "symbol", "fault", "outcome") == [
        ("AAA", "unloadable", "repaired"),
        ("BBB", "implausible", "still_faulty"),
        ("CCC", "short", "not_fetched"),
    ]
    assert warehouse.bronze_candles.read().count() == 1426 + 2
    assert repair_bronze(warehouse, NOW)["repaired"] == 0


def test_invalid_keys_and_overflows_do_not_block_other_dates(warehouse):
    duplicates = [candle(0, batch_id=0), candle(0, batch_id=1)]
    overwrite_table(
        warehouse.bronze_bars,
        [*duplicates, candle(1440, None), candle(2880, trades=None), candle(4320)],
    )
    assert [outcome.status for outcome in load_bars(warehouse, NOW)] == [
        "rejected"
    ] * 3 + ["loaded"]
    overwrite_table(
        warehouse.bronze_candles,
        [candle(0, volume="9" * 26 + ".9999999999995"), candle(1440)],
    )
    assert get_status_by_day(load_candles(warehouse, NOW, allow_partial=True)) == {
        day(0): "failed",
        day(1): "loaded",
    }


def test_load_time_must_be_after_fact_high_water_mark(warehouse):
    overwrite_table(warehouse.fact_basis, [{"symbol": "AAA", "loaded_up_to": NOW}])
    overwrite_table(warehouse.bronze_candles, [candle()])
    with pytest.raises(ValueError, match="already holds"):
        load_candles(warehouse, NOW, allow_partial=True)
    assert not warehouse.raw_candles.exists()


def test_rebuild_after_interrupted_merge_does_not_restore_stale_versions(
    warehouse, monkeypatch
):
    overwrite_table(
        warehouse.symbol_snapshots, [make_snapshot(0), make_snapshot(0, "BBB")]
    )
    merge_history(warehouse, at(minutes=90))
    append_to_table(
        warehouse.symbol_snapshots,
        [make_snapshot(1, tick_size=1), make_snapshot(1, "BBB")],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace_partitions", interrupt)
        merge_history(warehouse, at(minutes=1530))
    rebuild_history(warehouse)
    rebuilt_history = contents(warehouse.symbol_history)
    merge_history(warehouse, NOW)
    assert contents(warehouse.symbol_history) == rebuilt_history


def test_merge_appends_new_candles_and_rewrites_only_corrected_shard(spark, warehouse):
    def merge_and_get_rewritten_dirs(*pages):
        files_before = list_data_files(warehouse.bronze_candles)
        merge_pages(
            warehouse.bronze_candles, frame(spark, warehouse.candle_pages.schema, pages)
        )
        return {
            path.split("/")[-2]
            for path in files_before - list_data_files(warehouse.bronze_candles)
        }

    merge_and_get_rewritten_dirs(
        *[page([make_raw_kline(at())], 1, f"S{i}") for i in range(12)],
        page([make_raw_kline(at(SECONDS_PER_DAY))], dt=day(1)),
    )
    assert (
        merge_and_get_rewritten_dirs(page([make_raw_kline(at(60))], 2, "S1")) == set()
    )
    assert (
        len(
            merge_and_get_rewritten_dirs(
                page([make_raw_kline(at(), "7")], 0, "S1"),
                *[page([make_raw_kline(at(120))], 3, f"S{i}") for i in range(12)],
            )
        )
        == 1
    )
    merged_rows = contents(warehouse.bronze_candles)
    assert len(merged_rows) == 26 and compact_stores(warehouse, "page_ingest") == {
        "bronze_candles": [str(day(0))]
    }
    assert (
        contents(warehouse.bronze_candles) == merged_rows
        and not compact_stores(warehouse, "page_ingest")["bronze_candles"]
    )


def test_trade_in_new_minute_does_not_rewrite_corrected_bars(spark, warehouse):
    revise_bars(
        warehouse,
        rows.feed(spark, make_trade_message(0), make_trade_message(1, s="BBB")),
        0,
    )
    files_before = list_data_files(warehouse.corrected_bars)
    revise_bars(
        warehouse,
        rows.feed(spark, make_trade_message(0), make_trade_message(60, t=2)),
        1,
    )
    assert files_before < list_data_files(warehouse.corrected_bars)
    assert values(warehouse.corrected_bars.read(), "trades") == [1, 1, 1]


@pytest.mark.parametrize("symbol_folders", [False, True])
def test_compaction_preserves_bars_and_does_not_duplicate_alerts(
    spark, tmp_path, monkeypatch, symbol_folders
):
    def run_aggregator(*messages, **options):
        append_to_table(
            warehouse.trade_feed,
            records(
                *messages,
                first_offset=10 * len(list_data_files(warehouse.stream_counters)),
            ),
        )
        start_aggregator(warehouse, **options).awaitTermination()

    def truncate_and_fail_during_swap(table, df, rebalance=True):
        original_overwrite(table, df.limit(0) if table.is_swapping else df, rebalance)
        if table.is_swapping:
            raise InterruptedError

    warehouse = Warehouse(spark, str(tmp_path), symbol_folders)
    original_overwrite = Table.overwrite
    run_aggregator(
        make_trade_message(0), make_trade_message(1, s="BBB"), make_trade_message(70)
    )
    run_aggregator(
        make_trade_message(71, s="BBB"),
        make_trade_message(SECONDS_PER_DAY),
        make_trade_message(2),
        make_trade_message(SECONDS_PER_DAY + 70),
    )
    overwrite_table(warehouse.raw_candles, [candle()])
    monitors.start_live_reconciliation(warehouse).awaitTermination()
    bars_before = contents(warehouse.bronze_bars)
    open_partition_files = list_data_files(warehouse.bronze_bars.partition(day(1)))
    assert all(
        ("/symbol=" in path) == symbol_folders
        for path in list_data_files(warehouse.bronze_bars, warehouse.late_trades)
    )

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "overwrite", truncate_and_fail_during_swap)
        compact_stores(warehouse)
    assert get_status_by_day(load_bars(warehouse, NOW)) == {
        day(0): "unfinished",
        day(1): "loaded",
    }
    run_aggregator(make_trade_message(3), compact_every=timedelta(0))
    assert (
        contents(warehouse.bronze_bars) == bars_before
        and warehouse.late_trades.read().count() == 2
    )
    assert (
        list_data_files(warehouse.bronze_bars.partition(day(1))) == open_partition_files
    )
    assert [name for name, dates in compact_stores(warehouse).items() if dates] == [
        "late_trades"
    ]
    assert not any(compact_stores(warehouse).values())

    rows_in_file_order = (
        warehouse.bronze_bars.read_partitions([day(0)])
        .selectExpr("symbol", "minute", "input_file_name()")
        .collect()
    )
    assert len({(symbol, path) for symbol, _, path in rows_in_file_order}) == 2
    assert [minute for _, minute, _ in rows_in_file_order] == [at(), at(60)] * 2
    monitor_query = monitors.start_live_reconciliation(warehouse)
    monitor_query.awaitTermination()
    assert (
        not any(progress.numInputRows for progress in monitor_query.recentProgress)
        and warehouse.bar_alerts.read().count() == 1
    )


def test_compaction_report_counts_all_rows_and_files(spark, data_root):
    report = streams.stream_store_compaction(
        spark, str(data_root / "sf0.001")
    ).toPandas()
    expected_row_counts = run_sql(
        data_root / "sf0.001",
        "SELECT (SELECT count(*) FROM bronze_bars) AS bars, count(*) AS late FROM late_trades",
    )
    assert [
        report.groupby("store_name").row_count.sum().to_dict()
    ] == expected_row_counts.to_pylist()
    assert (
        report.files_after == report.files_before.mask(report.is_compacted, 1)
    ).all()
    assert report.groupby("is_compacted").files_before.max().min() > 1


def test_receiver_counters_survive_midnight_and_restart_without_duplicates(
    warehouse, monkeypatch
):
    append_to_table(warehouse.trade_feed, records(make_trade_message(), "junk"))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(receiver, "beat", interrupt)
        receiver.start_receiver_stream(warehouse).awaitTermination()
    published_files = list_data_files(warehouse.forwarded_frames)
    append_to_table(
        warehouse.trade_feed,
        [
            records(make_trade_message(), first_offset=2)[0]
            | {"received_at": at(3 * SECONDS_PER_DAY)}
        ],
    )
    receiver.start_receiver_stream(warehouse).awaitTermination()
    assert published_files < list_data_files(warehouse.forwarded_frames)
    assert values(warehouse.receiver_counters.read(), "received", "published")[-1] == (
        3,
        2,
    )
    assert read_last_heartbeat(warehouse, "receiver").split()[1] == "2"


def test_recheck_alerts_once_for_late_arriving_candle(warehouse):
    def run_monitor():
        monitors.start_live_reconciliation(
            warehouse, recheck_every=timedelta(0)
        ).awaitTermination()
        return values(warehouse.bar_alerts.read(), "verdict")

    append_to_table(
        warehouse.bronze_bars, [candle(0, trades=2, batch_id=0), candle(1, batch_id=0)]
    )
    assert run_monitor() == []
    overwrite_table(warehouse.raw_candles, [candle(0), candle(1)])
    assert run_monitor() == ["stream_missed_trades"]
    append_to_table(warehouse.raw_candles, [candle(2)])
    assert run_monitor() == ["stream_missed_trades"]


def test_outlier_timestamp_does_not_skew_slice_boundaries(spark, warehouse):
    feed_records = records(*["{}"] * 200) + [
        {"received_at": at(-20_000 * SECONDS_PER_DAY)}
    ]
    [boundary] = compute_slice_boundaries(
        frame(spark, warehouse.trade_feed.schema, feed_records), "received_at"
    )
    assert at(3600 + 95) <= boundary <= at(3600 + 105)


def test_republish_rewrites_only_dates_changed_upstream(spark, warehouse):
    overwrite_table(
        warehouse.raw_candles, [candle(0, trades=0), candle(0, dt=day(-1), trades=7)]
    )
    overwrite_table(warehouse.raw_bars, [candle(0), candle(1440), candle(2880)])
    publish_candles(warehouse)
    serving_table = warehouse.serving_candles
    assert values(serving_table.read(), "dt", "source", "trades") == [
        (day(0), "batch", 0),
        (day(1), "stream", 3),
    ]
    unchanged_files = list_data_files(serving_table.partition(day(0)))
    warehouse.raw_bars.rebuild_partitions(
        [day(1), day(3)], rows.bars(spark, candle(4320))
    )
    publish_candles(warehouse)
    assert values(serving_table.read(), "dt") == [
        day(0),
        day(2),
    ] and unchanged_files < list_data_files(serving_table)
