SELECT host_id, service, checked_at, status,
    lag(status) OVER (PARTITION BY host_id, service ORDER BY checked_at) AS previous_status
FROM {{heartbeat_status}}
QUALIFY status <> coalesce(previous_status, 'ok')
