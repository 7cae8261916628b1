"""Helpers that write corrupted or empty copies of a dataset. All corruptions are synthetic."""

from pathlib import Path

import duckdb

from candlewick.sources.dataset import DATASET_SCHEMAS

_CANDLE_CORRUPTIONS = [
    *("dt = dt - 1", "dt = dt + 1", "loaded_at = loaded_at + INTERVAL 1 MICROSECOND"),
    *("open = 0", "open = -open", "close = 0", "high = low / 2", "taker_base = -1"),
    *(
        "volume = 0",
        "volume = -volume",
        "volume = volume + 0.000000000001",
        "quote_volume = -quote_volume",
    ),
    *("trades = 0", "trades = -trades", "trades = 2147483647", "trades = -2147483648"),
    "minute = minute - INTERVAL 400 DAY, dt = dt - 400",
]


def _set_json_field_sql(key: str, value: str) -> str:
    return f"""msg_value = regexp_replace(msg_value, '"{key}":"?[0-9.]+"?', '"{key}":{value}')"""


# Maps each table to (N, SQL assignments). Each assignment is applied to about one in N rows.
CORRUPTIONS = {
    "raw_candles": (300, _CANDLE_CORRUPTIONS),
    "raw_bars": (90, _CANDLE_CORRUPTIONS),
    "bronze_candles": (
        200,
        ["volume = volume || '1234567'", "open = '-0'", "high = '000' || high"],
    ),
    "bronze_bars": (
        300,
        ["open = 'nan'", "close = 'inf'", "volume = 1e30", "trades = 3000000000"],
    ),
    "late_trades": (
        12,
        ["price = 'nan'", "qty = '-inf'", "qty = -qty", "trade_id = -trade_id"],
    ),
    "symbol_snapshots": (
        25,
        [
            "status = 'trading'",
            "tick_size = 0",
            "min_notional = NULL",
            "quote_asset = 'usdt'",
        ],
    ),
    "heartbeats": (
        70,
        [
            "service = upper(service)",
            "body = '-5 -7'",
            "body = chr(11) || body || chr(12)",
        ],
    ),
    "trade_feed": (
        150,
        [
            *(
                _set_json_field_sql("T", "5"),
                _set_json_field_sql("t", "-3"),
                _set_json_field_sql("p", "-1.25e-3"),
            ),
            *(
                _set_json_field_sql("q", '"0"'),
                _set_json_field_sql("q", '"99999999999.99999999"'),
            ),
            "received_at = date_trunc('minute', received_at)",
            "msg_partition = -msg_partition - 4000000000000",
        ],
    ),
}

# Three tracked symbols are renamed to these wherever they occur.
EDGE_CASE_SYMBOLS = ["Ω a/b=%", "", "lower"]
_SYMBOL_COLUMNS = {
    "trade_feed": ["msg_key", "msg_value"],
    "symbol_responses": ["body"],
    "heartbeats": [],
}


def write_corrupted_datasets(source: Path, target: Path) -> Path:
    with duckdb.connect() as connection:
        tracked_symbols = (
            connection.read_parquet(str(source / "symbol_universe.parquet"))
            .order("symbol")
            .fetchall()
        )
        for name in DATASET_SCHEMAS:
            connection.read_parquet(str(source / f"{name}.parquet")).create(name)
            for column in _SYMBOL_COLUMNS.get(name, ["symbol"]):
                for (old,), new in zip(tracked_symbols, EDGE_CASE_SYMBOLS):
                    connection.execute(
                        f"UPDATE {name} SET {column} = replace({column}, ?, ?)",
                        [old, new],
                    )
            sample_modulus, assignments = CORRUPTIONS.get(name, (1, []))
            for seed, assignment in enumerate(assignments):
                connection.execute(
                    f"UPDATE {name} SET {assignment} WHERE hash(rowid, {seed}) % {sample_modulus} = 0"
                )
            connection.sql(f"FROM {name} ORDER BY hash(rowid)").write_parquet(
                str(target / f"{name}.parquet")
            )
    return target


def write_empty_datasets(source: Path, target: Path) -> Path:
    with duckdb.connect() as connection:
        for name in DATASET_SCHEMAS:
            rows = connection.read_parquet(str(source / f"{name}.parquet"))
            rows.limit(0).write_parquet(str(target / f"{name}.parquet"))
    return target
