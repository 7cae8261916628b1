SELECT symbol,
    count(*) AS versions,
    count(*) - count(valid_to) AS open_versions,
    count(*) FILTER (valid_from > previous_end) AS validity_gaps,
    count(*) FILTER (status <> 'DELISTED' AND quote_asset IS DISTINCT FROM 'USDT') AS bad_quote_versions,
    open_versions <= 1 AND bad_quote_versions = 0 AS passes
FROM (SELECT *, lag(valid_to) OVER (PARTITION BY symbol ORDER BY valid_from) AS previous_end FROM {{exact_history}})
GROUP BY symbol
