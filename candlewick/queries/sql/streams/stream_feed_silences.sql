SELECT msg_partition,
    lag(received_at) OVER (PARTITION BY msg_partition ORDER BY received_at) AS silent_from,
    received_at AS silent_until,
    date_diff('microsecond', silent_from, silent_until) / 1e6 AS silence_s
FROM trade_feed
QUALIFY silence_s > 30
