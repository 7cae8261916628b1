SELECT symbol, minute, count(*) AS copies,
    count(DISTINCT (open, high, low, close, volume, quote_volume, trades, taker_base, taker_quote)) AS variants
FROM bronze_candles
GROUP BY symbol, minute
HAVING copies > 1
