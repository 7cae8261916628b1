WITH runs AS (
    SELECT symbol, dt, count(*) AS length, min(minute) AS start
    FROM (
        SELECT *, minute - to_minutes(row_number() OVER (PARTITION BY symbol, dt ORDER BY minute)) AS run
        FROM raw_candles
        WHERE trades = 0
    )
    GROUP BY symbol, dt, run
)
SELECT symbol, dt, candles,
    coalesce(sum(length), 0)::BIGINT AS empty_minutes,
    empty_minutes / candles AS empty_share,
    count(length) AS quiet_runs,
    coalesce(max(length), 0) AS longest_run,
    first(start ORDER BY length DESC, start) AS longest_run_start
FROM (SELECT symbol, dt, count(*) AS candles FROM raw_candles GROUP BY ALL)
LEFT JOIN runs USING (symbol, dt)
GROUP BY symbol, dt, candles
