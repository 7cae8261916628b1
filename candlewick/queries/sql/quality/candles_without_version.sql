WITH versions AS {{exact_versions}}, dropped AS (
    SELECT *,
        CASE
            WHEN symbol NOT IN (SELECT symbol FROM versions) THEN 'unknown_symbol'
            WHEN EXISTS (FROM versions AS v WHERE v.symbol = c.symbol AND valid_from > minute) THEN 'between_versions'
            ELSE 'after_last_version'
        END AS reason
    FROM raw_candles AS c
    ANTI JOIN {{star_schema_build}} USING (symbol, minute)
)
SELECT symbol, dt, reason, count(*) AS candles, sum(quote_volume)::DOUBLE AS quote_volume FROM dropped GROUP BY ALL
