WITH bronze_candles AS {{dedup_candles}}, raw_candles AS {{accepted_candles}}, trades AS {{judged_trades}},
raw_bars AS (
    SELECT symbol, minute, arg_min(price, arrival) AS open, arg_max(price, arrival) AS close,
        sum(qty) AS volume, count(*) AS trades, sum(if(is_buyer_maker, 0, qty)) AS taker_base
    FROM trades
    WHERE status = 'closed'
    GROUP BY symbol, minute
)
SELECT compared.*, coalesce(late_count, 0) AS late_count
FROM {{layer_reconciliation}} AS compared
LEFT JOIN (SELECT symbol, minute, count(*) AS late_count FROM trades WHERE status = 'late' GROUP BY ALL)
    USING (symbol, minute)
