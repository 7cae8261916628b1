WITH readings AS (
    SELECT *,
        count(*) FILTER (status = 'ok') OVER by_time AS oks_so_far,
        lead(CASE WHEN status = 'ok' THEN checked_at END) OVER by_time AS next_ok
    FROM {{heartbeat_status}}
    WINDOW by_time AS (PARTITION BY host_id, service ORDER BY checked_at)
)
SELECT host_id, service,
    min(checked_at) AS started_at,
    arg_min(status, checked_at) AS first_status,
    count(*) AS failed_checks,
    max(next_ok) AS recovered_at,
    date_diff('microsecond', started_at, recovered_at) / 1e6 AS downtime_s
FROM readings
WHERE status <> 'ok'
GROUP BY host_id, service, oks_so_far
