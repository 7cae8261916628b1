WITH late AS (SELECT symbol, minute, count(*) AS n, sum(qty) AS qty FROM {{distinct_late_trades}} GROUP BY ALL)
SELECT symbol, minute, verdict, trade_count_diff, volume_diff::DOUBLE AS volume_diff,
    coalesce(n, 0) AS late_count,
    coalesce(qty, 0)::DOUBLE AS late_volume,
    trade_count_diff + coalesce(n, 0) = 0 AS count_explained,
    volume_diff + coalesce(qty, 0) = 0 AS volume_explained
FROM {{compared_minutes}}
LEFT JOIN late USING (symbol, minute)
WHERE trade_count_diff < 0 OR n > 0
