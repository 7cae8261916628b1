"""Test streaming jobs against their reference SQL across batch boundaries, restarts and crashes."""

import random
import re
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from candlewick.queries import sql
from candlewick.queries.common import format_report
from candlewick.sources.dataset import DATASET_SCHEMAS
from candlewick.streaming import monitors
from candlewick.streaming.aggregator import start_aggregator
from candlewick.streaming.corrections import revise_bars, start_corrections
from candlewick.streaming.counters import stream_metrics
from candlewick.streaming.pages import start_page_ingest
from candlewick.streaming.receiver import start_receiver_stream
from candlewick.streaming.runner import BatchStateStore
from candlewick.streaming.watermark import start_watermark_bars
from tests.reports import assert_report_matches_sql, assert_same_rows, run_sql
from tests.rows import (
    at,
    candle,
    frame,
    make_heartbeat,
    append_to_table,
    make_trade_message,
    page,
    records,
    overwrite_table,
    values,
    make_raw_kline,
)


def generate_dirty_feed(count=400):
    """Generate synthetic records in arrival order, with timestamp ties, gaps, and late, duplicate or malformed messages."""
    rng, arrival_s, feed = random.Random(7), 0.0, []
    for offset in range(count):
        arrival_s += rng.choice([0, 0, 0.5, 2, 7, 31])
        event_s = arrival_s - rng.choice([0, 0, 0, 1, 5, 6, 70, 400, -3])
        trade = make_trade_message(
            event_s,
            s=rng.choice("AAB"),
            t=offset,
            p=f"{rng.randint(1, 99)}.5",
            m=offset % 3 == 0,
        )
        payload = rng.choice(
            [trade] * 8 + [None, "{}", feed[offset // 2]["msg_value"] if feed else ""]
        )
        feed.append(
            {
                "msg_value": payload,
                "msg_partition": offset % 3,
                "msg_offset": offset,
                "received_at": at(arrival_s),
            }
        )
    return sorted(
        feed,
        key=lambda record: (
            record["received_at"],
            record["msg_partition"],
            record["msg_offset"],
        ),
    )


FEED = generate_dirty_feed()
BATCHES = [FEED[:150], FEED[150:151], [], FEED[151:]]


@pytest.fixture
def dataset(spark, tmp_path):
    frame(spark, DATASET_SCHEMAS["trade_feed"], FEED).write.parquet(
        str(tmp_path / "trade_feed.parquet")
    )
    return tmp_path


def process_batches(table, batches, start_job):
    for batch in batches:
        append_to_table(table, batch)
        start_job().awaitTermination()


def assert_matches_report(df, dataset, report):
    expected = run_sql(dataset, sql.read_statement(report))
    assert expected.num_rows > 0
    assert_same_rows(format_report(df, *expected.schema.names).toArrow(), expected)


def assert_aggregates_match(warehouse, dataset):
    assert_matches_report(
        warehouse.bronze_bars.read(), dataset, "stream_trade_aggregator"
    )
    assert_matches_report(warehouse.late_trades.read(), dataset, "stream_late_arrivals")
    assert_matches_report(
        warehouse.stream_quarantine.read(), dataset, "malformed_messages"
    )
    assert_matches_report(
        stream_metrics(warehouse.stream_counters.read()), dataset, "stream_metrics"
    )


@pytest.mark.parametrize(
    "report", ["replay_lateness", "grace_period_sweep", "ohlcv_bars", "resent_trades"]
)
def test_batch_reports_match_sql_on_dirty_feed(spark, dataset, report):
    assert_report_matches_sql(spark, dataset, report)


def test_batch_boundaries_and_restarts_do_not_change_the_bars(warehouse, dataset):
    process_batches(warehouse.trade_feed, BATCHES, lambda: start_aggregator(warehouse))
    assert_aggregates_match(warehouse, dataset)


def test_batch_replay_after_crash_is_idempotent(warehouse, dataset, monkeypatch):
    original_write = BatchStateStore.write

    def write_then_crash(state_store, df, batch_id):
        original_write(state_store, df, batch_id)
        raise InterruptedError

    process_batches(
        warehouse.trade_feed, [FEED[:100]], lambda: start_aggregator(warehouse)
    )
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(BatchStateStore, "write", write_then_crash)
        process_batches(
            warehouse.trade_feed, [FEED[100:300]], lambda: start_aggregator(warehouse)
        )
    process_batches(
        warehouse.trade_feed, [FEED[300:]], lambda: start_aggregator(warehouse)
    )
    assert_aggregates_match(warehouse, dataset)


def test_aggregator_raises_when_output_exists_without_checkpoint(warehouse):
    overwrite_table(warehouse.stream_counters, [{"slot_start": at(), "batch_id": 0}])
    append_to_table(warehouse.trade_feed, FEED)
    with pytest.raises(RuntimeError, match="checkpoint"):
        start_aggregator(warehouse)


def test_running_aggregator_closes_windows_on_event_time(warehouse):
    append_to_table(
        warehouse.trade_feed,
        records(make_trade_message(0), make_trade_message(64.999, s="BBB")),
    )
    query = start_aggregator(warehouse, every=timedelta(seconds=0.2))
    try:
        query.processAllAvailable()
        assert warehouse.bronze_bars.read().isEmpty()
        append_to_table(
            warehouse.trade_feed,
            records(
                make_trade_message(30), make_trade_message(65, s="BBB"), first_offset=2
            ),
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(warehouse.bronze_bars.read(), "symbol", "minute", "trades") == [
        ("AAA", at(), 2)
    ]


def test_watermark_bars_close_between_batches_and_then_drop_late_trades(warehouse):
    batches = [
        records(make_trade_message(0), make_trade_message(64.999, s="BBB")),
        records(make_trade_message(65, s="BBB"), make_trade_message(1), first_offset=2),
        records(
            make_trade_message(2), make_trade_message(200, s="BBB"), first_offset=4
        ),
    ]
    process_batches(
        warehouse.trade_feed, batches, lambda: start_watermark_bars(warehouse)
    )
    closed_bars_df = warehouse.watermark_bars.read()
    assert values(closed_bars_df, "symbol", "minute", "trades") == [
        ("AAA", at(), 2),
        ("BBB", at(60), 2),
    ]


def test_watermark_bars_derive_sums_only_after_sorting_trades(warehouse, capsys):
    append_to_table(
        warehouse.trade_feed,
        records(
            make_trade_message(0),
            make_trade_message(1, q="2.0"),
            make_trade_message(65),
        ),
    )
    query = start_watermark_bars(warehouse)
    query.awaitTermination()
    query.explain(extended=True)
    assert values(warehouse.watermark_bars.read(), "quote_volume") == [300]
    plan_nodes = re.findall(
        r"(\w+) \[.* AS taker_base#", capsys.readouterr().out.split("== Analyzed")[0]
    )
    assert plan_nodes[-1] == "Aggregate"


def test_receiver_forwards_each_frame_once(warehouse, dataset):
    process_batches(
        warehouse.trade_feed, BATCHES, lambda: start_receiver_stream(warehouse)
    )
    assert_matches_report(
        warehouse.forwarded_frames.read(), dataset, "stream_forward_feed"
    )


def test_corrections_handle_out_of_order_and_replayed_batches(
    spark, warehouse, dataset
):
    process_batches(
        warehouse.trade_feed, BATCHES[::-1], lambda: start_corrections(warehouse)
    )
    revise_bars(
        warehouse, frame(spark, warehouse.trade_feed.schema, BATCHES[0]), batch_id=3
    )
    assert_matches_report(
        warehouse.corrected_bars.read(), dataset, "stream_corrected_bars"
    )


def test_feed_gap_spanning_batches_is_reported_once(warehouse, dataset):
    process_batches(
        warehouse.trade_feed, BATCHES, lambda: monitors.start_silence_monitor(warehouse)
    )
    assert_matches_report(
        warehouse.feed_silences.read(), dataset, "stream_feed_silences"
    )


def test_health_monitor_persists_counter_and_status_across_batches(warehouse):
    batches = [
        [make_heartbeat(0, 5)],
        [make_heartbeat(1, 5)],
        [make_heartbeat(2, "?", service="receiver")],
        [make_heartbeat(3, 5), make_heartbeat(4, 6)],
    ]
    process_batches(
        warehouse.heartbeats, batches, lambda: monitors.start_health_monitor(warehouse)
    )
    assert values(
        warehouse.status_changes.read(), "checked_at", "status", "previous_status"
    ) == [
        (at(minutes=5), "stalled", "ok"),
        (at(minutes=10), "unreadable", None),
        (at(minutes=20), "ok", "stalled"),
    ]


def test_page_deduplication_prefers_lowest_page_regardless_of_arrival_order(warehouse):
    batches = [
        [
            page([make_raw_kline(at(), "1"), make_raw_kline(at(60), "1")], number=1),
            page([make_raw_kline(at(), "1")], symbol="BBB"),
        ],
        [page([make_raw_kline(at(60), "2"), make_raw_kline(at(120), "2")], number=2)],
        [page([make_raw_kline(at(), "0")], number=0)] * 2,
    ]
    process_batches(
        warehouse.candle_pages, batches, lambda: start_page_ingest(warehouse)
    )
    assert values(warehouse.bronze_candles.read(), "symbol", "minute", "close") == [
        *(("AAA", at(), "0"), ("AAA", at(60), "1"), ("AAA", at(120), "2")),
        ("BBB", at(), "1"),
    ]


def test_live_reconciliation_processes_new_bars_without_duplicate_alerts(warehouse):
    overwrite_table(warehouse.raw_candles, map(candle, range(3)))
    first_batch = [candle(0, trades=2, batch_id=0), candle(1, batch_id=0)]
    batches = [first_batch, [candle(2, trades=4, batch_id=1)], [], first_batch]
    process_batches(
        warehouse.bronze_bars,
        batches,
        lambda: monitors.start_live_reconciliation(warehouse),
    )
    assert values(warehouse.bar_alerts.read(), "minute", "verdict") == [
        (at(), "stream_missed_trades"),
        (at(120), "stream_double_counted"),
    ]
