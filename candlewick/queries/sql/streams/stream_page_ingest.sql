SELECT symbol, dt, count(*) AS row_count, min(minute) AS first_minute, max(minute) AS last_minute,
    coalesce(sum(trades), 0)::BIGINT AS trades
FROM {{dedup_candles}}
GROUP BY symbol, dt
