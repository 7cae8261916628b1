WITH candles AS (
    SELECT *, [open, high, low, close, volume, quote_volume, taker_base, taker_quote] AS texts FROM bronze_candles
)
SELECT dt,
    count(*) AS row_count,
    count(*) FILTER (trades IS NULL OR list_count(texts) < 8) AS null_rows,
    count(*) FILTER (
        trades NOT BETWEEN -2147483648 AND 2147483647
        OR len(list_filter(texts, lambda text: NOT regexp_full_match(text, '-?\d{1,26}(\.\d+)?'))) > 0
    ) AS bad_number_rows,
    count(*) - count(DISTINCT (symbol, minute)) AS surplus_rows,
    count(*) FILTER (CAST(minute AS DATE) <> dt) AS misdated_rows,
    null_rows + bad_number_rows + surplus_rows + misdated_rows = 0 AS is_accepted
FROM candles
GROUP BY dt
