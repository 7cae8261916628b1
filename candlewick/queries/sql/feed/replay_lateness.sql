SELECT msg_partition, msg_offset, symbol, trade_id, minute, newest - INTERVAL 5 SECOND AS horizon, status
FROM {{judged_trades}}
