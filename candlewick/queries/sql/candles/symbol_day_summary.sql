WITH wanted AS (
    SELECT unnest((SELECT list(DISTINCT dt) FROM candle_pages)) AS dt, symbol
    FROM {{active_universe}}
    WHERE is_tradable
)
SELECT dt, symbol,
    count(minute) AS row_count,
    (CASE WHEN dt < DATE '2023-01-06' THEN 1440 WHEN dt = DATE '2023-01-06' THEN 720 ELSE 0 END)::BIGINT AS expected,
    min(minute) AS first_minute,
    max(minute) AS last_minute,
    row_count = expected AS is_complete,
    expected - row_count AS missing
FROM wanted
LEFT JOIN {{dedup_candles}} USING (dt, symbol)
GROUP BY dt, symbol
