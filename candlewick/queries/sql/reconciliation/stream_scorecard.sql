WITH days AS (
    SELECT c.dt, symbol,
        avg((b.trades IS NOT NULL)::INTEGER) FILTER (c.trades > 0) AS traded_coverage,
        count(verdict) AS minutes_compared,
        count(*) FILTER (verdict = 'exact') AS exact_minutes,
        count(*) FILTER (verdict = 'boundary_mismatch') AS boundary_minutes,
        count(*) FILTER (verdict = 'stream_missed_trades') AS missed_minutes,
        count(*) FILTER (verdict = 'stream_double_counted') AS doubled_minutes,
        exact_minutes / nullif(minutes_compared, 0) AS exact_share,
        max(volume_diff_pct) AS worst_volume_diff_pct
    FROM raw_candles AS c
    LEFT JOIN raw_bars AS b USING (symbol, minute)
    LEFT JOIN {{layer_reconciliation}} USING (symbol, minute)
    GROUP BY c.dt, symbol
)
SELECT dt, symbol, coverage_pct, days.* EXCLUDE (dt, symbol)
FROM {{stream_coverage}}
JOIN days USING (dt, symbol)
