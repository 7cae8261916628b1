WITH attributes AS (
    SELECT symbol, valid_from, valid_to,
        unnest([
            'status', 'tick_size', 'step_size', 'min_notional', 'spot_trading_allowed', 'margin_trading_allowed'
        ]) AS attribute_name,
        unnest([
            status, tick_size::VARCHAR, step_size::VARCHAR, min_notional::VARCHAR,
            spot_trading_allowed::VARCHAR, margin_trading_allowed::VARCHAR
        ]) AS new_value
    FROM {{exact_history}}
)
SELECT symbol, valid_from AS changed_at, attribute_name,
    lag(new_value) OVER by_start AS old_value,
    new_value,
    lag(date_diff('day', valid_from, valid_to)) OVER by_start AS days_held
FROM attributes
WINDOW by_start AS (PARTITION BY symbol, attribute_name ORDER BY valid_from)
QUALIFY row_number() OVER by_start > 1 AND old_value IS DISTINCT FROM new_value
