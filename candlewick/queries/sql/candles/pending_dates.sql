SELECT dt, symbols, (SELECT count(*) FROM symbol_universe) AS expected_symbols,
    CASE
        WHEN dt IN (SELECT dt FROM raw_candles) THEN 'loaded'
        WHEN symbols = (SELECT count(*) FROM symbol_universe) THEN 'pending'
        ELSE 'incomplete'
    END AS status
FROM (SELECT dt, count(DISTINCT symbol) AS symbols FROM bronze_candles GROUP BY dt)
