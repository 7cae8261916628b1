-- Every row of the marts that are kept by date, as text.
SELECT 'fact_ohlcv_1m' AS table_name, strptime(date_key::VARCHAR, '%Y%m%d')::DATE AS dt, symbol, mart::VARCHAR AS content
FROM {{star_schema_build}} AS mart
UNION ALL SELECT 'layer_reconciliation', dt, symbol, mart::VARCHAR FROM {{layer_reconciliation}} AS mart
UNION ALL SELECT 'stream_coverage', dt, symbol, mart::VARCHAR FROM {{stream_coverage}} AS mart
