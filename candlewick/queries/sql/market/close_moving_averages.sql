WITH RECURSIVE closes AS MATERIALIZED (
    SELECT symbol, minute, close::DOUBLE AS close, row_number() OVER (PARTITION BY symbol ORDER BY minute) AS step
    FROM raw_candles
), averages AS (
    SELECT *, close AS ema_12, close AS ema_26 FROM closes WHERE step = 1
    UNION ALL
    SELECT c.*, 2 / 13 * c.close + 11 / 13 * ema_12, 2 / 27 * c.close + 25 / 27 * ema_26
    FROM averages AS a
    JOIN closes AS c ON c.symbol = a.symbol AND c.step = a.step + 1
)
SELECT * EXCLUDE (step) FROM averages
