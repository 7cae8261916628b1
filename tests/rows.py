"""Builders for small test inputs. All symbols, prices and messages are synthetic."""

import json
from datetime import date, datetime, timedelta

import pyarrow as pa

from candlewick.functions.times import EPOCH
from candlewick.sources import schemas

# This timestamp falls in a daylight saving time gap, so it does not exist in the test session's time zone.
BASE = datetime(2024, 3, 10, 2, 5)
DAY = BASE.date()
MIDNIGHT = datetime(2024, 3, 10)
NOW = datetime(2024, 3, 20, 9, 30)


def at(seconds: float = 0, minutes: int = 0) -> datetime:
    return BASE + timedelta(seconds=seconds, minutes=minutes)


def day(offset: int) -> date:
    return DAY + timedelta(days=offset)


def epoch_ms(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


def frame(spark, schema, records):
    """Create a DataFrame from dicts by casting stringified values to the schema's types. Missing values are null."""
    records = list(records)
    string_columns = {
        name: pa.array(
            [
                None if record.get(name) is None else str(record[name])
                for record in records
            ],
            pa.string(),
        )
        for name in schema
    }
    casts = [
        f"CAST(`{name}` AS {data_type}) AS `{name}`"
        for name, data_type in schema.items()
    ]
    return spark.createDataFrame(pa.table(string_columns)).selectExpr(*casts)


def overwrite_table(table, records):
    table.overwrite(frame(table.spark, table.schema, records).coalesce(1))


def append_to_table(table, records):
    table.append(frame(table.spark, table.schema, records).coalesce(1))


def values(df, *columns):
    """Collect the given columns as sorted tuples, or as sorted scalars for a single column."""
    sorted_rows = sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: [(v is None, v) for v in row],
    )
    return [value for (value,) in sorted_rows] if len(columns) == 1 else sorted_rows


def make_trade_message(seconds: float = 0, **overrides) -> str:
    """Build a trade message in the exchange's standard JSON format, timestamped `seconds` after BASE."""
    trade = {
        "e": "trade",
        "s": "AAA",
        "t": 1,
        "p": "100.0",
        "q": "1.0",
        "T": epoch_ms(at(seconds)),
        "m": False,
    }
    return json.dumps(
        {"stream": "aaa@trade", "data": trade | overrides}, separators=(",", ":")
    )


def records(*messages, first_offset: int = 0):
    """Build feed records received one second apart, with offset 0 arriving an hour after BASE."""
    return [
        {
            "msg_value": message,
            "msg_partition": 0,
            "msg_offset": offset,
            "received_at": at(3600 + offset),
        }
        for offset, message in enumerate(messages, first_offset)
    ]


def feed(spark, *messages):
    return frame(spark, schemas.TRADE_FEED, records(*messages))


def candle(minutes: int = 0, symbol: str = "AAA", **overrides):
    """Build a valid candle or bar record `minutes` after BASE, with the columns of all candle and bar tables."""
    minute = at(minutes=minutes)
    prices = {"open": 10, "high": 12, "low": 9, "close": 11}
    totals = {
        "volume": 4,
        "quote_volume": 42,
        "trades": 3,
        "taker_base": 1,
        "taker_quote": 10,
    }
    key_fields = {
        "symbol": symbol,
        "minute": minute,
        "dt": minute.date(),
        "open_time": epoch_ms(minute),
    }
    return key_fields | prices | totals | {"loaded_at": at(minutes=1440)} | overrides


def candles(spark, *rows):
    return frame(spark, schemas.RAW_CANDLES, rows)


def bars(spark, *rows):
    return frame(spark, schemas.RAW_BARS, rows)


def make_raw_kline(minute: datetime, close: str = "11.00", trades=3) -> list:
    open_time_ms = epoch_ms(minute)
    return [
        open_time_ms,
        "10.00",
        "12.00",
        "9.00",
        close,
        "4.0",
        open_time_ms + 59_999,
        "42.0",
        trades,
        "1.0",
        "10.0",
        "0",
    ]


def page(raw_klines, number: int = 0, symbol: str = "AAA", dt: date = DAY):
    return {
        "symbol": symbol,
        "dt": dt,
        "page": number,
        "body": json.dumps(list(raw_klines)),
    }


def make_day_page(
    symbol: str, offset: int = 0, minutes: int = 1440, close: str = "11.00"
):
    start = MIDNIGHT + timedelta(days=offset)
    return page(
        (make_raw_kline(start + timedelta(minutes=n), close) for n in range(minutes)),
        0,
        symbol,
        day(offset),
    )


def entry(symbol: str, **overrides):
    return {
        "symbol": symbol,
        "status": "TRADING",
        "quoteAsset": "USDT",
        "isSpotTradingAllowed": True,
    } | overrides


def make_symbol_response(*entries, response_id: int = 1, offset: int = 0):
    return {
        "response_id": response_id,
        "snapshot_date": day(offset),
        "body": json.dumps({"symbols": entries}),
    }


def make_snapshot(offset: int, symbol: str = "AAA", **overrides):
    defaults = {
        "status": "TRADING",
        "quote_asset": "USDT",
        "tick_size": "0.01",
        "loaded_at": NOW,
    }
    return {"symbol": symbol, "snapshot_date": day(offset)} | defaults | overrides


def make_symbol_universe(*symbols):
    return [{"symbol": symbol} for symbol in symbols]


def make_heartbeat(
    check_index: int,
    counter,
    age_s: float = 5,
    service: str = "aggregator",
    host_id: int = 1,
):
    """Build the heartbeat record for health check `check_index`. Checks run every five minutes from BASE."""
    checked_at = at(minutes=5 * check_index)
    body = f"{epoch_ms(checked_at) / 1000 - age_s} {counter}\n"
    return {
        "host_id": host_id,
        "service": service,
        "checked_at": checked_at,
        "body": body,
    }
