WITH days AS (SELECT symbol, dt, sum(trades) AS trades, sum(quote_volume) AS traded FROM raw_candles GROUP BY ALL)
SELECT symbol, min(dt) AS first_seen_date, max(dt) AS last_seen_date, count(*) AS days_observed,
    sum(trades)::BIGINT AS lifetime_trades, sum(traded)::DOUBLE AS lifetime_quote_volume,
    max(dt) < max(max(dt)) OVER () AS is_stale
FROM days
GROUP BY symbol
