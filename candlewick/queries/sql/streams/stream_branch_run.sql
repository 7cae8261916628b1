WITH forwarded AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY received_at, msg_partition, msg_offset) AS place
    FROM trade_feed SEMI JOIN {{stream_forward_feed}} USING (msg_partition, msg_offset)
), aggregated AS MATERIALIZED (
    WITH trade_feed AS (SELECT * EXCLUDE (place) FROM forwarded) FROM {{stream_metrics}}
), checks AS (
    SELECT hour + INTERVAL (5 * step) MINUTE AS checked_at
    FROM (SELECT DISTINCT date_trunc('hour', received_at) AS hour FROM trade_feed), range(1, 13) AS steps(step)
), readings AS (
    SELECT checked_at, 'receiver' AS service,
        (SELECT count(*) FROM trade_feed WHERE received_at < checked_at) AS records_read,
        (SELECT count(*) FROM forwarded WHERE received_at < checked_at) AS produced,
        (SELECT max(place) FROM forwarded WHERE received_at < checked_at AND place % 500 = 0) AS counter,
        epoch(checked_at - (SELECT max(received_at) FROM forwarded WHERE received_at < checked_at AND place % 500 = 0))
            AS age_s
    FROM checks
    UNION ALL
    SELECT checked_at, 'aggregator', coalesce(max(received), 0), coalesce(max(windows_written), 0) AS bars, bars, 0
    FROM checks LEFT JOIN aggregated ON slot_start < checked_at
    GROUP BY checked_at
), judged AS (
    SELECT *, CASE WHEN counter IS NULL THEN 'unreadable' WHEN age_s > 120 THEN 'stale'
        WHEN service = 'aggregator' AND counter <= lag(counter) OVER (PARTITION BY service ORDER BY checked_at)
        THEN 'stalled' ELSE 'ok' END AS status
    FROM readings
)
SELECT *, service || ' is ' || status || CASE status WHEN 'unreadable' THEN ''
    WHEN 'stale' THEN printf(' (%.0f s old, limit 120 s)', ceil(age_s))
    WHEN 'stalled' THEN ' (counter stuck at ' || counter || ')' END AS alert
FROM judged
