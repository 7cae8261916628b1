import numpy as np

from candlewick.analytics.liquidity import minute_volume_quantiles
from candlewick.operators import feed_audit
from candlewick.operators.listings import flatten_listings
from candlewick.operators.trades import decode_trades
from candlewick.queries import feed as reports
from candlewick.queries import market, sql
from candlewick.sources.schemas import SYMBOL_RESPONSES, TRADE_FEED
from tests.reports import run_sql
from tests.rows import (
    at,
    candle,
    candles,
    day,
    entry,
    feed,
    frame,
    make_trade_message,
    make_symbol_response,
    values,
)


def assert_is_quantile(estimate, sample, quantile):
    sample = np.array(sample)
    nearest = sample[np.abs(sample - estimate).argmin()]
    assert np.isclose(nearest, estimate, rtol=1e-12, atol=0)
    assert (sample <= nearest).mean() >= quantile - 0.005
    assert (sample < nearest).mean() <= quantile + 0.005


def test_finds_trade_id_gaps_within_and_between_blocks(spark):
    ids = [1, 3, 3, 65_535, 65_536, 2**40]
    trades_df = decode_trades(
        feed(
            spark,
            *[make_trade_message(n, t=trade_id) for n, trade_id in enumerate(ids)],
            make_trade_message(s="BBB"),
        )
    )
    assert values(
        feed_audit.find_trade_id_gaps(trades_df),
        "first_missing_id",
        "last_missing_id",
        "time_before",
    ) == [
        (2, 2, at(0)),
        (4, 65_534, at(1)),
        (65_537, 2**40 - 1, at(4)),
    ]


def test_duplicate_trades_conflict_on_value_not_formatting(spark):
    messages = (
        make_trade_message(t=1),
        make_trade_message(t=1, p="1e2"),
        make_trade_message(t=2, q="5"),
        make_trade_message(t=2, q="3"),
        make_trade_message(t=2, s="BBB"),
    )
    duplicates_df = feed_audit.resent_trades(decode_trades(feed(spark, *messages)))
    assert values(duplicates_df, "trade_id", "surplus_volume", "is_conflicting") == [
        (1, 1, False),
        (2, 3, True),
    ]


def test_feed_gap_of_exactly_thirty_seconds_is_not_reported(spark):
    arrivals = [
        {"msg_partition": 0, "received_at": at(seconds)}
        for seconds in (0, 30, 60.001, 89.999, 200)
    ]
    gaps_df = feed_audit.silences(
        feed_audit.compute_activity_spans(frame(spark, TRADE_FEED, arrivals))
    )
    assert values(gaps_df, "silent_from", "silence_s") == [
        (at(30), 30.001),
        (at(89.999), 110.001),
    ]


def test_trades_are_validated_against_rules_as_of_trade_date(spark):
    def make_listing(tick_size, step_size, min_notional):
        filters = {
            "PRICE_FILTER": {"tickSize": tick_size},
            "LOT_SIZE": {"stepSize": step_size},
            "NOTIONAL": {"minNotional": min_notional},
        }
        return entry(
            "AAA",
            filters=[
                {"filterType": filter_type} | limit
                for filter_type, limit in filters.items()
            ],
        )

    limits_by_day = {
        1: ("0.3", "0.000000003", "1e3"),
        3: ("0", "n/a", "-1"),
        10: ("9" * 30, None, "9" * 30),
    }
    responses = [
        make_symbol_response(make_listing(*limits), offset=offset)
        for offset, limits in limits_by_day.items()
    ]
    listings_df = flatten_listings(frame(spark, SYMBOL_RESPONSES, responses))
    price_qty_pairs = [("0.9", "99999999999"), ("1.0", "99999999998"), ("0.3", "3")]
    messages = [
        make_trade_message(86_400 * offset, p=price, q=qty)
        for offset in (0, 2, 9, 12)
        for price, qty in price_qty_pairs
    ]
    violations_df = feed_audit.count_trade_rule_violations(
        decode_trades(feed(spark, *messages)), listings_df
    )
    assert values(
        violations_df, "dt", "rules_date", "off_tick", "off_step", "below_notional"
    ) == [
        (day(0), None, 0, 0, 0),
        (day(2), day(1), 1, 1, 1),
        (day(9), day(3), 0, 0, 0),
        (day(12), day(10), 3, 0, 3),
    ]


def test_small_distinct_counts_ignore_duplicates_and_malformed_messages(spark):
    messages = [
        *[make_trade_message(t=5)] * 40,
        make_trade_message(t=-3),
        None,
        "{}",
        make_trade_message(86_400, t=5),
        make_trade_message(s="BBB", t=2**63 - 1),
    ]
    estimates_df = feed_audit.estimate_distinct_trades(
        decode_trades(feed(spark, *messages))
    )
    assert values(
        estimates_df, "symbol", "dt", "messages", "id_span", "distinct_trades"
    ) == [
        ("AAA", day(0), 41, 9, 2),
        ("AAA", day(1), 1, 1, 1),
        ("BBB", day(0), 1, 1, 1),
    ]


def test_latency_quantiles_handle_ties_and_negative_delays(spark):
    delays_s = [-2] * 30 + [0] * 40 + [*range(1, 30), 86_400]
    messages = [
        make_trade_message(3600 + offset - delay)
        for offset, delay in enumerate(delays_s)
    ]
    (row,) = feed_audit.compute_latency_quantiles(
        decode_trades(feed(spark, *messages, None))
    ).collect()
    assert (row.trades, row.max_ms) == (100, 86_400_000)
    for percentile in (50, 95, 99):
        assert_is_quantile(row[f"p{percentile}_ms"] / 1000, delays_s, percentile / 100)


def test_volume_quantiles_exclude_minutes_without_trades(spark):
    volumes = [-1, 0, 1e-12, 5, 5, 5, 1e20]
    traded = [
        candle(minute, quote_volume=volume) for minute, volume in enumerate(volumes)
    ]
    untraded = [candle(9, trades=0, quote_volume=1e21), candle(0, "IDLE", trades=-1)]
    (row,) = minute_volume_quantiles(candles(spark, *traded, *untraded)).collect()
    assert (row.traded_minutes, row.max_quote_volume) == (7, 1e20)
    for percentile in (50, 90, 99):
        assert_is_quantile(row[f"p{percentile}"], volumes, percentile / 100)


def test_distinct_trades_are_estimated_within_five_percent(spark, data_root):
    exact_counts = run_sql(
        data_root / "sf0.1",
        f"""SELECT symbol, event_time::DATE AS dt, count(*) AS messages, count(DISTINCT trade_id) AS trades,
                max(trade_id) - min(trade_id) + 1 AS id_span
            FROM ({sql.read_statement("decode_trades")}) GROUP BY ALL ORDER BY ALL""",
    ).to_pylist()
    estimates = sorted(
        reports.distinct_trades_estimate(spark, str(data_root / "sf0.1")).collect()
    )
    for estimate, expected in zip(estimates, exact_counts, strict=True):
        assert (estimate.messages, estimate.id_span) == (
            expected["messages"],
            expected["id_span"],
        )
        assert abs(estimate.distinct_trades - expected["trades"]) <= max(
            2, 0.05 * expected["trades"]
        )
        assert 1 <= estimate.distinct_trades <= min(estimate.messages, estimate.id_span)


def test_latency_quantiles_are_within_rank_error(spark, data_root):
    delays_by_group = run_sql(
        data_root / "sf0.1",
        f"""SELECT msg_partition, date_trunc('hour', received_at) AS hour,
                list(date_diff('microsecond', event_time, received_at) / 1000) AS delays
            FROM ({sql.read_statement("decode_trades")}) GROUP BY ALL ORDER BY 1, 2""",
    )["delays"].to_pylist()
    estimates = sorted(
        reports.feed_latency_quantiles(spark, str(data_root / "sf0.1")).collect()
    )
    for row, delays in zip(estimates, delays_by_group, strict=True):
        assert (row.trades, row.max_ms) == (len(delays), max(delays))
        for percentile in (50, 95, 99):
            assert_is_quantile(row[f"p{percentile}_ms"], delays, percentile / 100)


def test_volume_quantiles_are_within_rank_error(spark, data_root):
    statement = "SELECT symbol, list(quote_volume::DOUBLE) AS v FROM raw_candles WHERE trades > 0 GROUP BY 1 ORDER BY 1"
    estimates = sorted(
        market.minute_volume_quantiles(spark, str(data_root / "sf0.1")).collect()
    )
    for row, volumes in zip(
        estimates, run_sql(data_root / "sf0.1", statement)["v"].to_pylist(), strict=True
    ):
        assert row.traded_minutes == len(volumes)
        for percentile in (50, 90, 99):
            assert_is_quantile(row[f"p{percentile}"], volumes, percentile / 100)
