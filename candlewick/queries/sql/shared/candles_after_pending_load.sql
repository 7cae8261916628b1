SELECT * FROM raw_candles
UNION ALL BY NAME
SELECT * FROM {{accepted_candles}} WHERE dt IN (SELECT dt FROM {{pending_dates}} WHERE status = 'pending')
