SELECT symbol, minute, count(*) AS dates_claiming_this_minute, min(dt) AS first_dt, max(dt) AS last_dt
FROM (SELECT DISTINCT symbol, minute, dt FROM bronze_candles)
GROUP BY ALL
HAVING first_dt < last_dt
