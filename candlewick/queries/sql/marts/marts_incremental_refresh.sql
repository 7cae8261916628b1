WITH loaded_candles AS {{candles_after_pending_load}},
loaded_snapshots AS {{snapshots_after_load}},
loaded_bars AS {{bars_after_load}},
earlier AS MATERIALIZED (FROM {{dated_mart_rows}} WHERE NOT (table_name = 'fact_ohlcv_1m' AND {{fact_is_blocked}})),
later AS (
    WITH raw_candles AS (FROM loaded_candles), symbol_snapshots AS (FROM loaded_snapshots), raw_bars AS (FROM loaded_bars)
    FROM {{dated_mart_rows}} WHERE NOT (table_name = 'fact_ohlcv_1m' AND {{fact_is_blocked}})
    UNION ALL FROM earlier WHERE table_name = 'fact_ohlcv_1m' AND {{fact_is_blocked}}
)
SELECT table_name, dt, symbol, count(later.content) AS row_count,
    count(*) FILTER (earlier.content IS NULL) AS new_rows, count(*) FILTER (later.content IS NULL) AS gone_rows
FROM earlier FULL JOIN later USING (table_name, dt, symbol, content)
GROUP BY ALL
