SELECT msg_partition, msg_offset, received_at, msg_value, reason
FROM {{parsed_records}}
WHERE reason IS NOT NULL
