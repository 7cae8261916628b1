WITH flagged AS (
    SELECT *,
        abs(volume_diff) * 1000000 > abs(candle.volume) AS volume_differs,
        abs(bar.quote_volume - candle.quote_volume) * 1000000 > abs(candle.quote_volume) AS quote_volume_differs,
        abs(bar.taker_base - candle.taker_base) * 1000000 > abs(candle.taker_base) AS taker_base_differs,
        (bar.high, bar.low) <> (candle.high, candle.low) AS range_differs
    FROM {{compared_minutes}}
    WHERE verdict = 'exact'
)
SELECT symbol, minute, if(range_differs, 'range_mismatch', 'volume_only') AS strict_verdict,
    volume_diff::DOUBLE AS volume_diff, COLUMNS('_differs$')
FROM flagged
WHERE volume_differs OR quote_volume_differs OR taker_base_differs OR range_differs
