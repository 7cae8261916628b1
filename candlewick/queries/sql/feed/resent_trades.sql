SELECT symbol, trade_id,
    count(*) AS copies,
    min(received_at) AS first_received_at,
    max(received_at) AS last_received_at,
    (sum(qty) - arg_min(qty, arrival))::DOUBLE AS surplus_volume,
    count(DISTINCT (price, qty, event_time, is_buyer_maker)) > 1 AS is_conflicting
FROM {{exact_trades}}
GROUP BY symbol, trade_id
HAVING count(*) > 1
