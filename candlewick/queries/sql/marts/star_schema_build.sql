SELECT symbol_version_key, symbol_key, date_key, minute_key, symbol, minute,
    open, high, low, close, volume, quote_volume, trades, taker_base, taker_quote,
    CASE WHEN volume > 0 THEN taker_base / volume END AS taker_buy_ratio,
    vwap, change_abs, change_pct, range_abs, is_empty_minute, loaded_at
FROM {{staging_candles}}
JOIN {{exact_versions}} USING (symbol)
WHERE minute >= valid_from AND minute < coalesce(valid_to, TIMESTAMP 'infinity')
