SELECT msg_partition, msg_offset, frame ->> '$.data.s' AS route_key, msg_value
FROM (SELECT *, TRY_CAST(CASE WHEN json_valid(msg_value) THEN msg_value END AS JSON) AS frame FROM trade_feed)
WHERE json_type(frame, '$.data.s') = 'VARCHAR'
