WITH tokens AS (
    SELECT *, regexp_extract_all(body, '[^ \t\n\r\f\v]+') AS token FROM heartbeats
), readings AS (
    SELECT host_id, service, checked_at,
        CASE WHEN len(token) = 2
            AND regexp_full_match(token[1], '-?\d{1,26}(\.\d+)?') AND regexp_full_match(token[2], '[+-]?\d+')
            THEN TRY_CAST(token[2] AS BIGINT) END AS counter,
        CASE WHEN counter IS NOT NULL
            THEN epoch_us(checked_at) * 0.000001 - TRY_CAST(token[1] AS DECIMAL(38, 11)) END AS age
    FROM tokens
), paired AS (
    SELECT *, lag(counter) OVER (PARTITION BY host_id, service ORDER BY checked_at) AS previous_counter
    FROM readings
)
SELECT host_id, service, checked_at,
    CASE
        WHEN counter IS NULL THEN 'unreadable'
        WHEN age > if(service = 'aggregator', 180, 120) THEN 'stale'
        WHEN service = 'aggregator' AND counter <= previous_counter THEN 'stalled'
        ELSE 'ok'
    END AS status,
    age::DOUBLE AS age_s, counter, previous_counter, counter - previous_counter AS counter_delta
FROM paired
