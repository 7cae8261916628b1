WITH trades AS {{judged_trades}}
SELECT grace_s::BIGINT AS grace_s,
    count(symbol) AS late_count,
    count(symbol) / (SELECT nullif(count(*), 0) FROM trades) AS late_share,
    count(DISTINCT (symbol, minute)) FILTER (symbol IS NOT NULL) AS bars_affected,
    coalesce(sum(traded_value), 0)::DOUBLE AS late_quote_volume
FROM unnest([0, 1, 5, 15, 60, 300]) AS graces (grace_s)
LEFT JOIN trades ON date_diff('millisecond', minute, newest) >= (60 + grace_s) * 1000
GROUP BY grace_s
