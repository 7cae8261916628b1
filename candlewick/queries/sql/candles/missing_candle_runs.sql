WITH absent AS (
    SELECT symbol, day + to_minutes(unnest(range(1440))) AS minute
    FROM (SELECT DISTINCT symbol, CAST(minute AS DATE) AS day FROM raw_candles)
    EXCEPT
    SELECT symbol, minute FROM raw_candles
), runs AS (
    SELECT *,
        minute - to_minutes(row_number() OVER (PARTITION BY symbol ORDER BY minute)) AS run,
        minute NOT IN (SELECT minute FROM raw_candles) AS is_everywhere
    FROM absent
)
SELECT symbol, min(minute) AS first_minute, max(minute) AS last_minute,
    count(*) AS minutes_missing, count(*) FILTER (is_everywhere) AS minutes_missing_everywhere
FROM runs
GROUP BY symbol, CAST(minute AS DATE), run
