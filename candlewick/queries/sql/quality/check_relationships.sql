SELECT table_name, symbol, count(*) AS orphan_rows
FROM (
    SELECT 'raw_candles' AS table_name, symbol FROM raw_candles
    UNION ALL SELECT 'raw_bars', symbol FROM raw_bars
    UNION ALL SELECT 'late_trades', symbol FROM late_trades
    UNION ALL SELECT 'trade_feed', msg_key FROM trade_feed
)
WHERE symbol IS NOT NULL AND symbol NOT IN (SELECT symbol FROM symbol_snapshots)
GROUP BY ALL
