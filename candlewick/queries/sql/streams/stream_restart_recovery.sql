SELECT symbol, minute,
    count(*) FILTER (status = 'closed') AS bar_trades,
    count(*) FILTER (status = 'late') AS late_count,
    count(*) AS total_trades,
    sum(qty)::DOUBLE AS total_volume
FROM {{judged_trades}}
WHERE status <> 'open'
GROUP BY symbol, minute
