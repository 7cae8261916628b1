SELECT symbol, minute, dt, COLUMNS('^(open|high|low|close|volume|quote_volume)$')::DOUBLE,
    trades::BIGINT AS trades, COLUMNS('^taker_')::DOUBLE, loaded_at
FROM {{candles_after_pending_load}}
