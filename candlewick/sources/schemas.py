"""Explicit schemas for all stored tables. Schemas are never inferred from files."""

from candlewick.functions.numbers import AMOUNT_TYPE, PRICE_TYPE, QUANTITY_TYPE

Schema = dict[str, str]

TIMESTAMP = "timestamp_ntz"

# The nine measures of a candle or bar. All but `trades` are amounts.
PRICES = ("open", "high", "low", "close")
VOLUMES = ("volume", "quote_volume", "taker_base", "taker_quote")
AMOUNTS = (*PRICES, *VOLUMES)
MEASURES = (*PRICES, "volume", "quote_volume", "trades", "taker_base", "taker_quote")

# The trading limits that the exchange lists for a symbol.
LIMITS = (
    "tick_size",
    "min_price",
    "max_price",
    "step_size",
    "min_qty",
    "max_qty",
    "min_notional",
    "max_notional",
)


def to_ddl(schema: Schema) -> str:
    """Convert a schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def _columns_of_type(data_type: str, *names: str) -> Schema:
    return dict.fromkeys(names, data_type)


def _ohlcv_schema(amount_type: str, count_type: str) -> Schema:
    return {
        "symbol": "string",
        "minute": TIMESTAMP,
        "dt": "date",
        **_columns_of_type(amount_type, *MEASURES),
        "trades": count_type,
    }


def _symbol_attributes(limit_type: str) -> Schema:
    return {
        **_columns_of_type("string", "status", "base_asset", "quote_asset"),
        **_columns_of_type("bigint", "base_precision", "quote_precision"),
        **_columns_of_type("boolean", "spot_trading_allowed", "margin_trading_allowed"),
        **_columns_of_type(limit_type, *LIMITS),
    }


_LOG_POSITION = _columns_of_type("bigint", "msg_partition", "msg_offset")
_TRADE_IDS = _columns_of_type("bigint", "first_trade_id", "last_trade_id")
_SERVICE_CHECK = {"host_id": "bigint", "service": "string", "checked_at": TIMESTAMP}
_BATCH_ID = {"batch_id": "bigint"}

# Landing layer: data exactly as received.

TRADE_FEED = {
    "msg_key": "string",
    "msg_value": "string",
    **_LOG_POSITION,
    "received_at": TIMESTAMP,
}
CANDLE_PAGES = {"symbol": "string", "dt": "date", "page": "bigint", "body": "string"}
SYMBOL_RESPONSES = {"response_id": "bigint", "snapshot_date": "date", "body": "string"}
SYMBOL_UNIVERSE = {"symbol": "string"}
HEARTBEATS = {**_SERVICE_CHECK, "body": "string"}

# Bronze layer: parsed into columns, preserving the source's numeric strings.

TEXT_CANDLES = {**_ohlcv_schema("string", "bigint"), "open_time": "bigint"}
BRONZE_CANDLES = {**TEXT_CANDLES, **_columns_of_type("bigint", "page", "page_position")}
BRONZE_LISTINGS = {
    "snapshot_date": "date",
    "symbol": "string",
    **_symbol_attributes("string"),
}
FORWARDED_FRAMES = {
    **_LOG_POSITION,
    **_columns_of_type("string", "route_key", "msg_value"),
    "received_at": TIMESTAMP,
    "dt": "date",
    **_BATCH_ID,
}
BARS = {**_ohlcv_schema(AMOUNT_TYPE, "bigint"), **_TRADE_IDS}
BRONZE_BARS = {**BARS, **_BATCH_ID}
LATE_TRADES = {
    **_LOG_POSITION,
    "symbol": "string",
    "minute": TIMESTAMP,
    "dt": "date",
    "trade_id": "bigint",
    "price": PRICE_TYPE,
    "qty": QUANTITY_TYPE,
    "event_time_ms": "bigint",
    "lateness_s": "double",
    **_BATCH_ID,
}
QUARANTINE = {
    **_LOG_POSITION,
    "received_at": TIMESTAMP,
    "msg_value": "string",
    "reason": "string",
    "dt": "date",
}
STREAM_QUARANTINE = {**QUARANTINE, **_BATCH_ID}
TRADE_LEDGER = {
    **_LOG_POSITION,
    **_columns_of_type(TIMESTAMP, "received_at", "minute"),
    "symbol": "string",
    **_columns_of_type("bigint", "trade_id", "event_time_ms", "epoch_hour"),
    "price": PRICE_TYPE,
    "qty": QUANTITY_TYPE,
    "is_buyer_maker": "boolean",
    **_BATCH_ID,
}

# Bars and late trades from aggregators that compute in floating point.

FLOAT_BARS = {**_ohlcv_schema("double", "bigint"), **_TRADE_IDS}
FLOAT_LATE_TRADES = {
    "symbol": "string",
    "minute": TIMESTAMP,
    **_columns_of_type("bigint", "trade_id", "event_time_ms"),
    **_columns_of_type("double", "price", "qty", "lateness_s"),
}

# Raw layer: typed columns, overwritten one full date partition at a time.

RAW_CANDLES = {**_ohlcv_schema(AMOUNT_TYPE, "int"), "loaded_at": TIMESTAMP}
RAW_BARS = {**_ohlcv_schema(AMOUNT_TYPE, "int"), **_TRADE_IDS, "loaded_at": TIMESTAMP}
SYMBOL_SNAPSHOTS = {
    **BRONZE_LISTINGS,
    **_symbol_attributes(AMOUNT_TYPE),
    "loaded_at": TIMESTAMP,
}

# Marts.

SYMBOL_HISTORY = {
    "symbol": "string",
    **_columns_of_type(TIMESTAMP, "valid_from", "valid_to"),
    "snapshot_date": "date",
    **_symbol_attributes(AMOUNT_TYPE),
    "opened_month": "date",
}
DIM_DATE = {
    "date_key": "int",
    "date": "date",
    **_columns_of_type(
        "int", "year", "quarter", "month", "day_of_month", "iso_week", "iso_day_of_week"
    ),
    **_columns_of_type("string", "day_name", "month_name"),
    **_columns_of_type("boolean", "is_weekend", "is_month_start", "is_month_end"),
}
DIM_TIME = {
    **_columns_of_type("int", "minute_key", "hour_utc", "minute_of_hour"),
    **_columns_of_type("string", "time_utc", "session"),
    **_columns_of_type("boolean", "is_overlap_hour", "is_hour_start"),
}
DIM_SYMBOL = {
    **_columns_of_type(
        "string",
        "symbol_version_key",
        "symbol_key",
        "symbol",
        "base_asset",
        "quote_asset",
        "status",
    ),
    **_columns_of_type(
        AMOUNT_TYPE, "tick_size", "step_size", "min_notional", "min_qty", "max_qty"
    ),
    **_columns_of_type("boolean", "spot_trading_allowed", "margin_trading_allowed"),
    **_columns_of_type(TIMESTAMP, "valid_from", "valid_to"),
    "is_current": "boolean",
    **_columns_of_type("date", "first_seen_date", "last_seen_date"),
    **_columns_of_type("bigint", "days_observed", "lifetime_trades"),
    "lifetime_quote_volume": AMOUNT_TYPE,
    "is_stale": "boolean",
}
FACT = {
    **_columns_of_type("string", "symbol_version_key", "symbol_key"),
    **_columns_of_type("int", "date_key", "minute_key"),
    "symbol": "string",
    "minute": TIMESTAMP,
    **{name: RAW_CANDLES[name] for name in MEASURES},
    **_columns_of_type("double", "taker_buy_ratio", "vwap"),
    "change_abs": AMOUNT_TYPE,
    "change_pct": "double",
    "range_abs": AMOUNT_TYPE,
    "is_empty_minute": "boolean",
    "loaded_at": TIMESTAMP,
}
LAYER_RECONCILIATION = {
    "symbol": "string",
    "minute": TIMESTAMP,
    "dt": "date",
    **_columns_of_type("bigint", "batch_trades", "stream_trades"),
    **_columns_of_type(
        AMOUNT_TYPE, "batch_volume", "stream_volume", "batch_open", "stream_open"
    ),
    **_columns_of_type(
        AMOUNT_TYPE,
        "batch_close",
        "stream_close",
        "batch_taker_base",
        "stream_taker_base",
    ),
    "trade_count_diff": "bigint",
    "volume_diff": AMOUNT_TYPE,
    **_columns_of_type("double", "volume_diff_pct", "trade_diff_pct"),
    **_columns_of_type("boolean", "open_matches", "close_matches"),
    "verdict": "string",
}
STREAM_COVERAGE = {
    "dt": "date",
    "symbol": "string",
    **_columns_of_type(
        "bigint", "minutes_available", "minutes_captured", "minutes_missing"
    ),
    "coverage_pct": "double",
}
REPAIRED_BARS = {
    "symbol": "string",
    "minute": TIMESTAMP,
    **_columns_of_type(AMOUNT_TYPE, *PRICES, "volume", "quote_volume"),
    **_columns_of_type("bigint", "trades", "late_count"),
    "dt": "date",
}
SYMBOL_DAYS = {
    "dt": "date",
    "symbol": "string",
    "trades": "bigint",
    "quote_volume": AMOUNT_TYPE,
}
SERVING_CANDLES = {**_ohlcv_schema(AMOUNT_TYPE, "int"), "source": "string"}
CORRECTED_BARS = {**BARS, "epoch_hour": "bigint"}

# Operational tables: job audit records, metrics, check results and alerts.

INGEST_REGISTER = {
    "dt": "date",
    **_columns_of_type("bigint", "symbols", "total_rows", "damaged_symbols"),
    "status": "string",
    "was_over": "boolean",
}
UNTRADABLE_SYMBOLS = {"symbol": "string", "is_listed": "boolean", "status": "string"}
BRONZE_REPAIRS = {
    "dt": "date",
    **_columns_of_type("string", "symbol", "fault", "outcome"),
    "rows_before": "bigint",
}
FACT_BASIS = {
    "symbol": "string",
    **_columns_of_type(TIMESTAMP, "valid_from", "valid_to", "loaded_up_to"),
}
CHECK_RESULTS = {
    **_columns_of_type("string", "table_name", "check_name", "kind", "status"),
    "violations": "bigint",
    "blocked_by": "string",
}
TABLE_INVENTORY = {
    "table_name": "string",
    "is_built": "boolean",
    **_columns_of_type("bigint", "row_count", "symbols"),
}
STREAM_COUNTERS = {
    **_columns_of_type(TIMESTAMP, "slot_start", "received_at"),
    **_columns_of_type(
        "bigint",
        "received",
        "consumed",
        "late",
        "malformed",
        "windows_written",
        "slot_records",
    ),
    "dt": "date",
    **_BATCH_ID,
}
RECEIVER_COUNTERS = {
    **_columns_of_type(TIMESTAMP, "slot_start", "beat_at"),
    **_columns_of_type("bigint", "received", "published"),
    "dt": "date",
    **_BATCH_ID,
}
HEALTH_ALERTS = {
    "host_id": "bigint",
    "checked_at": TIMESTAMP,
    **_columns_of_type("string", "failed_services", "summary"),
    "dt": "date",
}
STATUS_CHANGES = {
    **_SERVICE_CHECK,
    **_columns_of_type("string", "status", "previous_status"),
    **_BATCH_ID,
}
FEED_SILENCES = {
    "msg_partition": "bigint",
    **_columns_of_type(TIMESTAMP, "silent_from", "silent_until"),
    "silence_s": "double",
    **_BATCH_ID,
}
BAR_ALERTS = {
    "symbol": "string",
    "minute": TIMESTAMP,
    "dt": "date",
    "verdict": "string",
    **_columns_of_type("bigint", "batch_trades", "stream_trades"),
    **_BATCH_ID,
}
