-- The candle of each symbol and minute, or else its settled bar.
SELECT symbol, minute, CAST(minute AS DATE) AS dt,
    COLUMNS('^(open|high|low|close|volume|quote_volume)$')::DOUBLE, trades::BIGINT AS trades, COLUMNS('^taker_')::DOUBLE,
    source
FROM (
    SELECT *, dt AS filed, 'batch' AS source FROM raw_candles
    UNION ALL BY NAME
    SELECT *, dt AS filed, 'stream' AS source FROM raw_bars WHERE minute < (SELECT max(minute) FROM raw_bars)
)
QUALIFY row_number() OVER (PARTITION BY symbol, minute ORDER BY source, filed <> CAST(minute AS DATE)) = 1
