SELECT dt,
    count(*) AS row_count,
    count(*) FILTER (symbol IS NULL OR minute IS NULL OR trades IS NULL) AS null_rows,
    count(*) FILTER (
        trades NOT BETWEEN -2147483648 AND 2147483647
        OR len(list_filter(
            [open, high, low, close, volume, quote_volume, taker_base, taker_quote], lambda x: abs(x) < 1e26
        )) < 8
    ) AS bad_number_rows,
    count(symbol || minute) - count(DISTINCT symbol || minute) AS surplus_rows,
    count(*) FILTER (CAST(minute AS DATE) <> dt) AS misdated_rows,
    null_rows + bad_number_rows + surplus_rows + misdated_rows = 0 AS is_accepted
FROM bronze_bars
GROUP BY dt
