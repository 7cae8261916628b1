SELECT symbol, date_trunc('hour', minute) AS hour_start,
    (arg_max(close, minute) - arg_min(open, minute)) / arg_min(open, minute) AS change_pct,
    sum(quote_volume)::DOUBLE AS quote_volume
FROM raw_candles
GROUP BY symbol, hour_start
HAVING sum(trades) > 0 AND arg_min(open, minute) > 0
