SELECT *, 1440 - minutes_present AS minutes_missing
FROM (SELECT symbol, date_key, count(*) AS minutes_present FROM {{star_schema_build}} GROUP BY ALL)
QUALIFY date_key < max(date_key) OVER () AND minutes_missing <> 0
