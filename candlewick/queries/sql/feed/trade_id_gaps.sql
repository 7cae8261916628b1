WITH ids AS (SELECT symbol, trade_id, min(event_time) AS event_time FROM {{exact_trades}} GROUP BY ALL)
SELECT symbol,
    lag(trade_id) OVER by_id + 1 AS first_missing_id,
    trade_id - 1 AS last_missing_id,
    trade_id - first_missing_id AS missing_trades,
    lag(event_time) OVER by_id AS time_before,
    event_time AS time_after
FROM ids
WINDOW by_id AS (PARTITION BY symbol ORDER BY trade_id)
QUALIFY missing_trades > 0
