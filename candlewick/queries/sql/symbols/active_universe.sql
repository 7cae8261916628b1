WITH listing AS (
    SELECT * FROM {{flatten_symbol_metadata}} QUALIFY snapshot_date = max(snapshot_date) OVER ()
)
SELECT symbol, snapshot_date IS NOT NULL AS is_listed, status,
    (status = 'TRADING' AND spot_trading_allowed) IS TRUE AS is_tradable
FROM symbol_universe
LEFT JOIN listing USING (symbol)
