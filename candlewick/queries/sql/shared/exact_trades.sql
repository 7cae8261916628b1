-- Trades with exact decimals, numbered in arrival order.
SELECT * EXCLUDE (msg_value, reason),
    CAST(price AS DECIMAL(19, 8)) * qty AS traded_value,
    epoch_ms(event_time_ms) AS event_time,
    epoch_ms(event_time_ms - event_time_ms % 60000) AS minute,
    row_number() OVER (ORDER BY received_at, msg_partition, msg_offset) AS arrival
FROM {{parsed_records}}
WHERE reason IS NULL
