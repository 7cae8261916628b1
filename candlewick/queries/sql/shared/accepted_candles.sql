-- The Bronze candles of accepted dates, typed as the raw table.
SELECT symbol, minute, dt,
    TRY_CAST(COLUMNS('^(open|high|low|close|volume|quote_volume)$') AS DECIMAL(38, 12)),
    trades,
    TRY_CAST(COLUMNS('^taker_') AS DECIMAL(38, 12)),
    TIMESTAMP '2023-01-06 12:00:00' AS loaded_at
FROM bronze_candles
WHERE dt IN (SELECT dt FROM {{bronze_quality_gate}} WHERE is_accepted)
