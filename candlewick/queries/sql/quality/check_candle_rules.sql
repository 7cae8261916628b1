WITH numbers AS (
    SELECT dt, symbol, minute, trades,
        TRY_CAST(
            regexp_extract(COLUMNS('^(open|high|low|close|volume)$'), '^-?\d{1,26}(\.\d+)?$') AS DECIMAL(38, 12)
        )
    FROM bronze_candles
), rules AS (
    SELECT dt, symbol, minute,
        COLUMNS('^(open|high|low|close|volume|trades)$') IS NULL AS '\1_null',
        high < COLUMNS('^(low|open|close)$') AS 'high_below_\1',
        low > COLUMNS('^(open|close)$') AS 'low_above_\1',
        COLUMNS('^(open|close)$') <= 0 AS '\1_not_positive',
        COLUMNS('^(volume|trades)$') < 0 AS '\1_negative'
    FROM numbers
)
SELECT dt, symbol, minute, rule_name, count(*) AS violations
FROM (UNPIVOT rules ON COLUMNS(* EXCLUDE (dt, symbol, minute)) INTO NAME rule_name VALUE is_broken)
WHERE is_broken
GROUP BY ALL
