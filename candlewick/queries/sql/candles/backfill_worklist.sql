SELECT DATE '2023-01-05' - unnest(range(90))::INTEGER AS dt, symbol FROM symbol_universe
EXCEPT
SELECT dt, symbol FROM bronze_candles
