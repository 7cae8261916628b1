SELECT minute_key, minute_key // 60 AS hour_utc, minute_key % 60 AS minute_of_hour,
    printf('%02d:%02d', hour_utc, minute_of_hour) AS time_utc,
    ['asia', 'europe', 'americas'][hour_utc // 8 + 1] AS session,
    hour_utc IN (13, 14, 15, 16) AS is_overlap_hour,
    minute_of_hour = 0 AS is_hour_start,
    count(symbol) AS candles
FROM range(1440) AS keys (minute_key)
LEFT JOIN {{staging_candles}} USING (minute_key)
GROUP BY minute_key
