WITH late AS (
    SELECT symbol, minute, count(*) AS n, sum(qty) AS qty, sum(price * qty) AS traded,
        list(price ORDER BY trade_id) AS prices, min(trade_id) AS first_id, max(trade_id) AS last_id
    FROM {{distinct_late_trades}}
    GROUP BY symbol, minute
)
SELECT symbol, minute,
    (CASE WHEN trades IS NULL OR first_id < first_trade_id THEN prices[1] ELSE open END)::DOUBLE AS open,
    greatest(high, list_max(prices))::DOUBLE AS high,
    least(low, list_min(prices))::DOUBLE AS low,
    (CASE WHEN trades IS NULL OR last_id > last_trade_id THEN prices[-1] ELSE close END)::DOUBLE AS close,
    (coalesce(volume, 0) + coalesce(qty, 0))::DOUBLE AS volume,
    (coalesce(quote_volume, 0) + round(coalesce(traded, 0), 12))::DOUBLE AS quote_volume,
    coalesce(trades, 0) + coalesce(n, 0) AS trades,
    coalesce(n, 0) AS late_count
FROM raw_bars
FULL JOIN late USING (symbol, minute)
