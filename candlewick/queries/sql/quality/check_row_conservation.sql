SELECT *, raw_rows - fact_rows AS rows_lost
FROM (SELECT (SELECT count(*) FROM raw_candles) AS raw_rows, count(*) AS fact_rows FROM {{star_schema_build}})
WHERE rows_lost <> 0
