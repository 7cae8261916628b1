SELECT symbol, minute,
    CASE
        WHEN TRY_CAST(bar.open AS DECIMAL(38, 8)) IS DISTINCT FROM round(candle.open, 8)
            OR TRY_CAST(bar.close AS DECIMAL(38, 8)) IS DISTINCT FROM round(candle.close, 8)
            THEN 'boundary_mismatch'
        WHEN bar.trades < candle.trades THEN 'stream_missed_trades'
        WHEN bar.trades > candle.trades THEN 'stream_double_counted'
    END AS verdict,
    candle.trades::BIGINT AS batch_trades,
    bar.trades AS stream_trades
FROM bronze_bars AS bar
JOIN raw_candles AS candle USING (symbol, minute)
WHERE verdict IS NOT NULL
