SELECT msg_partition, msg_key,
    count(*) AS key_records,
    (sum(count(*)) OVER (PARTITION BY msg_partition))::BIGINT AS partition_records
FROM trade_feed
WHERE msg_key IS NOT NULL
GROUP BY msg_partition, msg_key
QUALIFY key_records * 20 >= partition_records
