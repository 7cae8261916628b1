WITH wanted AS (
    SELECT DATE '2023-01-02' + unnest(range(4))::INTEGER AS dt, symbol FROM symbol_universe
)
SELECT dt, symbol,
    CASE WHEN held > 0 THEN 'skipped' WHEN fetched > 0 THEN 'written' ELSE 'failed' END AS outcome,
    coalesce(held, fetched, 0) AS stored_rows,
    CASE WHEN outcome = 'written' THEN 1440 - fetched END AS minutes_missing
FROM wanted
LEFT JOIN (SELECT dt, symbol, count(*) AS held FROM bronze_candles GROUP BY ALL) USING (dt, symbol)
LEFT JOIN (SELECT dt, symbol, count(*) AS fetched FROM {{dedup_candles}} GROUP BY ALL) USING (dt, symbol)
