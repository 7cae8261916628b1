WITH sums AS (
    SELECT symbol, session, is_overlap_hour, is_weekend,
        count(*) AS minutes, avg(is_empty_minute::INTEGER) AS empty_share, sum(trades)::BIGINT AS trades,
        fsum(quote_volume) AS quote_volume, fsum(taker_base) AS bought, fsum(volume) AS volume
    FROM {{star_schema_build}}
    JOIN {{dim_time}} USING (minute_key)
    JOIN {{dim_date}} USING (date_key)
    GROUP BY ALL
)
SELECT * EXCLUDE (bought, volume, total),
    quote_volume / minutes AS quote_volume_per_minute,
    CASE WHEN volume > 0 THEN bought / volume END AS taker_buy_ratio,
    CASE WHEN total > 0 THEN quote_volume / total END AS symbol_share
FROM (SELECT *, sum(quote_volume) OVER (PARTITION BY symbol) AS total FROM sums)
