WITH considered AS (
    SELECT c.*, b.trades IS NULL AS is_missed, count(b.trades) OVER (PARTITION BY symbol ORDER BY minute) AS run
    FROM raw_candles AS c
    LEFT JOIN raw_bars AS b USING (symbol, minute)
    WHERE c.trades > 0
        AND minute >= (SELECT min(minute) FROM raw_bars) AND minute < (SELECT max(minute) FROM raw_bars)
)
SELECT symbol, min(minute) AS first_minute, max(minute) AS last_minute, count(*) AS missed_minutes,
    sum(trades)::BIGINT AS missed_trades, sum(quote_volume)::DOUBLE AS missed_quote_volume
FROM considered
WHERE is_missed
GROUP BY symbol, run
