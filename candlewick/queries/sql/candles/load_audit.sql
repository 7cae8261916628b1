SELECT dt, count(DISTINCT symbol) AS symbols, count(*) AS row_count, max(loaded_at) AS last_loaded_at,
    rank() OVER (ORDER BY dt DESC) <= 3 AS is_recent
FROM raw_candles
GROUP BY dt
