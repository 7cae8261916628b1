WITH chosen AS (
    SELECT *, row_number() OVER (ORDER BY trade_id, event_time) AS place
    FROM {{exact_trades}}
    QUALIFY arrival = min(arrival) OVER (PARTITION BY symbol, trade_id, event_time)
)
SELECT * EXCLUDE (dt) FROM {{bars_of_chosen}}
