SELECT dt,
    count(*) AS symbols,
    sum(row_count)::BIGINT AS total_rows,
    count(*) FILTER (row_count < 0.99 * expected) AS damaged_symbols,
    CASE WHEN max(expected) = 0 THEN 'skipped' WHEN damaged_symbols > 0 THEN 'failed' ELSE 'passed' END AS status
FROM {{symbol_day_summary}}
GROUP BY dt
