-- Every symbol on every captured date, reduced to the dates on which it appears, changes or disappears.
WITH grid AS (
    SELECT symbol, unnest((SELECT list(DISTINCT snapshot_date) FROM symbol_snapshots)) AS snapshot_date
    FROM (SELECT DISTINCT symbol FROM symbol_snapshots)
), states AS (
    SELECT *,
        json_array(
            status, tick_size::VARCHAR, step_size::VARCHAR, min_notional::VARCHAR,
            spot_trading_allowed, margin_trading_allowed
        ) AS state
    FROM grid
    LEFT JOIN symbol_snapshots USING (symbol, snapshot_date)
), changes AS (
    SELECT * FROM states
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY symbol ORDER BY snapshot_date)
)
SELECT symbol,
    snapshot_date::TIMESTAMP AS valid_from,
    lead(snapshot_date::TIMESTAMP) OVER (PARTITION BY symbol ORDER BY snapshot_date) AS valid_to,
    * EXCLUDE (symbol, loaded_at, state)
FROM changes
QUALIFY status IS NOT NULL
