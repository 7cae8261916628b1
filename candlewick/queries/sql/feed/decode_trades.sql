SELECT msg_partition, msg_offset, received_at, symbol, trade_id, event_time,
    price::DOUBLE AS price, qty::DOUBLE AS qty, is_buyer_maker
FROM {{exact_trades}}
