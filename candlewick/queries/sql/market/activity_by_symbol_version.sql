SELECT symbol, valid_from, status, tick_size::DOUBLE AS tick_size,
    count(*) AS minutes,
    count(*) FILTER (is_empty_minute) AS empty_minutes,
    sum(trades)::BIGINT AS trades,
    fsum(quote_volume) AS quote_volume,
    CASE WHEN sum(trades) > 0 THEN fsum(quote_volume) / sum(trades) END AS mean_trade_size,
    CASE WHEN tick_size > 0 THEN avg(range_abs) FILTER (NOT is_empty_minute) / tick_size END AS mean_range_ticks
FROM {{star_schema_build}}
JOIN {{exact_versions}} USING (symbol, symbol_version_key)
GROUP BY symbol, valid_from, status, tick_size
