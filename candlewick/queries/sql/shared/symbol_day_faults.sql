-- The first fault of each Bronze symbol-day.
SELECT dt, symbol, count(*) AS row_count, CASE
    WHEN count(*) > count(DISTINCT minute) OR NOT bool_and(coalesce(
        CAST(minute AS DATE) = dt AND trades BETWEEN -2147483648 AND 2147483647 AND 8 = len(list_filter(
            [open, high, low, close, volume, quote_volume, taker_base, taker_quote],
            lambda x: regexp_full_match(x, '-?[0-9]{1,26}(\.[0-9]+)?')
        )), false
    )) THEN 'unloadable'
    WHEN any_value(is_implausible) THEN 'implausible'
    WHEN count(*) < 1426 THEN 'short' END AS fault
FROM bronze_candles
LEFT JOIN (SELECT DISTINCT dt, symbol, true AS is_implausible FROM {{check_candle_rules}}) USING (dt, symbol)
GROUP BY dt, symbol
