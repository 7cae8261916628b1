WITH rules AS (
    SELECT symbol, snapshot_date, TRY_CAST(COLUMNS('tick_size|step_size|min_notional') AS DECIMAL(38, 16))
    FROM {{flatten_symbol_metadata}}
), trades AS (
    SELECT *, CAST(event_time AS DATE) AS dt FROM {{exact_trades}}
)
SELECT trades.symbol, dt, snapshot_date AS rules_date,
    count(*) AS trades,
    count(*) FILTER (price % (CASE WHEN tick_size > 0 THEN tick_size END) <> 0) AS off_tick,
    count(*) FILTER (qty % (CASE WHEN step_size > 0 THEN step_size END) <> 0) AS off_step,
    count(*) FILTER (min_notional > 0 AND traded_value < min_notional) AS below_notional
FROM trades
ASOF LEFT JOIN rules ON trades.symbol = rules.symbol AND trades.dt >= rules.snapshot_date
GROUP BY ALL
