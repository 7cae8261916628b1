SELECT dt, symbol,
    count(*) FILTER (is_candle) AS minutes_available,
    count(*) FILTER (NOT is_candle) AS minutes_captured,
    minutes_available - minutes_captured AS minutes_missing,
    ((20000 * minutes_captured + minutes_available) // (2 * minutes_available)) / 100 AS coverage_pct
FROM (SELECT dt, symbol, true AS is_candle FROM raw_candles UNION ALL SELECT dt, symbol, false FROM raw_bars)
GROUP BY dt, symbol
HAVING bool_or(is_candle)
