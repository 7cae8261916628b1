"""Data-quality check definitions for each warehouse table."""

from candlewick.functions.times import MINUTES_PER_DAY
from candlewick.operators.listings import DELISTED
from candlewick.operators.reconciliation import VERDICTS
from candlewick.quality import audits
from candlewick.quality.checks import (
    Check,
    assertion,
    foreign_key,
    in_range,
    never,
    not_null,
    one_of,
    unique,
)

# Delisted symbols have no attributes, so they are excluded from attribute checks.
_LISTED = f"status != '{DELISTED}'"

CHECKS: dict[str, list[Check]] = {
    "raw_candles": [not_null("symbol"), not_null("minute")],
    "raw_bars": [not_null("symbol"), not_null("minute")],
    "symbol_snapshots": [
        not_null("snapshot_date"),
        not_null("symbol"),
        not_null("status"),
    ],
    "staging_candles": [
        *map(not_null, ("symbol", "minute", "minute_key", "date_key")),
        in_range("minute_key", 0, MINUTES_PER_DAY - 1),
        *(rule.as_blocking() for rule in audits.candle_rules()),
        unique("symbol", "minute"),
    ],
    "symbol_history": [],
    "dim_date": [
        not_null("date_key"),
        unique("date_key"),
        not_null("date"),
        unique("date"),
    ],
    "dim_time": [
        not_null("minute_key"),
        unique("minute_key"),
        in_range("minute_key", 0, MINUTES_PER_DAY - 1),
        in_range("hour_utc", 0, 23),
        one_of("session", "asia", "europe", "americas"),
    ],
    "dim_symbol": [
        *map(not_null, ("symbol_version_key", "symbol", "valid_from", "is_current")),
        unique("symbol_version_key"),
        not_null("quote_asset").only_where(_LISTED).as_blocking(),
        one_of("quote_asset", audits.QUOTE_ASSET).only_where(_LISTED).as_blocking(),
        never("days_observed_not_positive", "days_observed <= 0"),
        assertion(
            "several_current_versions",
            lambda versions, _: audits.audit_symbol_versions(versions).filter(
                "open_versions > 1"
            ),
        ).as_blocking(),
    ],
    "fact_ohlcv_1m": [
        *map(not_null, ("symbol_version_key", "date_key", "minute_key")),
        foreign_key("symbol_version_key", "dim_symbol"),
        foreign_key("date_key", "dim_date"),
        foreign_key("minute_key", "dim_time"),
        in_range("taker_buy_ratio", 0, 1),
        unique("symbol", "date_key", "minute_key"),
        assertion(
            "incomplete_day",
            lambda fact, _: audits.find_incomplete_days(fact),
            "date_key",
        ),
        assertion(
            "raw_rows_lost",
            lambda _, read: audits.find_row_count_mismatch(
                read("raw_candles"), read("fact_ohlcv_1m")
            ),
        ),
        assertion(
            "minute_in_several_dates",
            lambda fact, _: audits.find_cross_date_duplicates(fact, "date_key"),
            "first_date_key",
        ),
    ],
    "layer_reconciliation": [
        *map(not_null, ("symbol", "minute", "verdict")),
        one_of("verdict", *VERDICTS),
        unique("symbol", "minute"),
    ],
    "stream_coverage": [
        in_range("coverage_pct", 0, 100),
        never("minutes_missing_negative", "minutes_missing < 0"),
    ],
}
