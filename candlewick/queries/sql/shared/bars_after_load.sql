WITH accepted AS (
    SELECT symbol, minute, dt,
        TRY_CAST(COLUMNS('^(open|high|low|close|volume|quote_volume|taker_.*)$')::VARCHAR AS DECIMAL(38, 12)),
        trades, first_trade_id, last_trade_id, TIMESTAMP '2023-01-06 12:00:00' AS loaded_at
    FROM bronze_bars
    WHERE dt IN (SELECT dt FROM {{bar_quality_gate}} WHERE is_accepted)
)
SELECT * FROM raw_bars WHERE dt NOT IN (SELECT dt FROM accepted)
UNION ALL BY NAME
SELECT * FROM accepted
