SELECT symbol, open_time, minute, dt,
    open, high, low, close, volume, quote_volume, trades, taker_base, taker_quote,
    count(*) OVER (PARTITION BY symbol, open_time) AS copies
FROM {{decode_candle_pages}}
WHERE CAST(minute AS DATE) = dt
QUALIFY row_number() OVER (PARTITION BY symbol, open_time ORDER BY page, page_position) = 1
