WITH stored AS {{star_schema_build}}, reloaded AS {{candles_after_reload}}, touched AS (
    SELECT DISTINCT dt FROM reloaded WHERE loaded_at > ALL (SELECT DISTINCT loaded_at FROM stored)
), rebuilt AS (
    WITH raw_candles AS (SELECT * FROM reloaded SEMI JOIN touched USING (dt))
    SELECT * FROM {{star_schema_build}}
)
SELECT * FROM stored WHERE date_key NOT IN (SELECT strftime(dt, '%Y%m%d')::BIGINT FROM touched)
UNION ALL
SELECT * FROM rebuilt
