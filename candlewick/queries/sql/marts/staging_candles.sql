SELECT symbol, minute, dt,
    strftime(dt, '%Y%m%d')::BIGINT AS date_key,
    hour(minute) * 60 + minute(minute) AS minute_key,
    COLUMNS('^(open|high|low|close|volume|quote_volume)$')::DOUBLE,
    trades::BIGINT AS trades,
    COLUMNS('^taker_')::DOUBLE,
    CASE WHEN volume > 0 THEN quote_volume / volume END AS vwap,
    (close - open)::DOUBLE AS change_abs,
    CASE WHEN open > 0 THEN (close - open) / open END AS change_pct,
    (high - low)::DOUBLE AS range_abs,
    trades = 0 AS is_empty_minute,
    loaded_at
FROM raw_candles
