WITH traded AS (
    SELECT symbol, minute, quote_volume::DOUBLE AS quote_volume, ln(quote_volume) AS x,
        dt = (SELECT max(dt) FROM raw_candles) AS is_scored
    FROM raw_candles
    WHERE quote_volume > 0
), norms AS (
    SELECT symbol, median(x) AS center, mad(x) AS spread
    FROM traded
    WHERE NOT is_scored
    GROUP BY symbol
    HAVING count(*) >= 30 AND spread > 0
)
SELECT symbol, minute, quote_volume, center, spread, (x - center) / (1.4826 * spread) AS score
FROM traded
JOIN norms USING (symbol)
WHERE is_scored AND score > 2.5
