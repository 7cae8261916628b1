WITH stored AS {{star_schema_build}}, reloaded AS {{candles_after_reload}}, fresh AS (
    WITH raw_candles AS (SELECT * FROM reloaded WHERE loaded_at > ALL (SELECT DISTINCT loaded_at FROM stored))
    SELECT * FROM {{star_schema_build}}
)
SELECT * FROM stored ANTI JOIN fresh USING (symbol, date_key, minute_key)
UNION ALL
SELECT * FROM fresh
