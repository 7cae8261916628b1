-- Each settled minute with the whole `candle` and the whole `bar`.
SELECT symbol, minute, candle.dt, candle, bar,
    bar.trades::BIGINT - candle.trades AS trade_count_diff,
    bar.volume - candle.volume AS volume_diff,
    CASE WHEN (bar.open, bar.close) <> (candle.open, candle.close) THEN 'boundary_mismatch'
        ELSE ['stream_missed_trades', 'exact', 'stream_double_counted'][sign(trade_count_diff) + 2]
    END AS verdict
FROM raw_candles AS candle
JOIN raw_bars AS bar USING (symbol, minute)
WHERE minute <> (SELECT max(minute) FROM raw_bars)
