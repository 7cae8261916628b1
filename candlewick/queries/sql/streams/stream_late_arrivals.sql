SELECT msg_partition, msg_offset, symbol, minute, CAST(minute AS DATE) AS dt, trade_id,
    price::DOUBLE AS price, qty::DOUBLE AS qty, event_time_ms,
    date_diff('microsecond', event_time, received_at) / 1e6 AS lateness_s
FROM {{judged_trades}}
WHERE status = 'late'
