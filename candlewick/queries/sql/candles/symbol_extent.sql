SELECT symbol, count(*) AS minutes, min(minute) AS first_minute, max(minute) AS last_minute
FROM bronze_candles
GROUP BY symbol
