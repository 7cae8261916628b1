-- Every feed record with the typed members of its trade, or the reason why it has none.
WITH frames AS (
    SELECT *, TRY_CAST(CASE WHEN json_valid(msg_value) THEN msg_value END AS JSON) AS frame FROM trade_feed
), located AS (
    SELECT *, CASE WHEN json_exists(frame, '$.data') THEN frame -> '$.data' ELSE frame END AS trade FROM frames
), members AS (
    SELECT *,
        json_extract_string(trade, ['$.s', '$.p', '$.q', '$.T', '$.t', '$.m']) AS texts,
        json_type(trade, '$.s') = 'VARCHAR' AND json_type(trade, '$.m') = 'BOOLEAN' AS has_right_types
    FROM located
), typed AS (
    SELECT *,
        texts[1] AS symbol,
        TRY_CAST(texts[2] AS DECIMAL(18, 8)) AS price,
        TRY_CAST(texts[3] AS DECIMAL(19, 8)) AS qty,
        TRY_CAST(texts[4] AS BIGINT) AS event_time_ms,
        TRY_CAST(texts[5] AS BIGINT) AS trade_id,
        texts[6] = 'true' AS is_buyer_maker
    FROM members
)
SELECT msg_partition, msg_offset, received_at, msg_value,
    symbol, price, qty, event_time_ms, trade_id, is_buyer_maker,
    CASE
        WHEN json_type(frame) IS DISTINCT FROM 'OBJECT' THEN 'not_an_object'
        WHEN coalesce(list_count(texts), 0) < 6 THEN 'missing_field'
        WHEN has_right_types
            AND price = TRY_CAST(texts[2] AS DECIMAL(38, 24)) AND qty = TRY_CAST(texts[3] AS DECIMAL(38, 24))
            AND regexp_full_match(texts[4], '[+-]?\d+') AND event_time_ms BETWEEN 0 AND 253402300799999
            AND regexp_full_match(texts[5], '[+-]?\d+') AND trade_id IS NOT NULL THEN NULL
        ELSE 'bad_value'
    END AS reason
FROM typed
