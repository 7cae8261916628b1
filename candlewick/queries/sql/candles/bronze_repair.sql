WITH fetched AS MATERIALIZED {{dedup_candles}},
refetches AS (WITH bronze_candles AS (FROM fetched) FROM {{symbol_day_faults}}),
repairs AS (
    SELECT dt, symbol, stored.fault,
        CASE WHEN refetches.row_count IS NULL THEN 'not_fetched' WHEN refetches.fault IS NULL THEN 'repaired'
            ELSE 'still_faulty' END AS outcome,
        stored.row_count AS rows_before,
        if(outcome = 'repaired', refetches.row_count, stored.row_count) AS rows_after
    FROM {{symbol_day_faults}} AS stored
    LEFT JOIN refetches USING (dt, symbol)
    WHERE stored.fault IS NOT NULL AND dt < DATE '2023-01-06'
)
SELECT *, bool_and(fault <> 'unloadable' OR outcome = 'repaired') OVER (PARTITION BY dt) AS date_accepted FROM repairs
