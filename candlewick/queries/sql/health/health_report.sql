WITH checks AS (
    SELECT host_id, checked_at,
        coalesce(max(status) FILTER (service = 'receiver'), 'unreadable') AS receiver_status,
        coalesce(max(status) FILTER (service = 'aggregator'), 'unreadable') AS aggregator_status,
        coalesce(max(figures) FILTER (service = 'receiver'), '') AS receiver_figures,
        coalesce(max(figures) FILTER (service = 'aggregator'), '') AS aggregator_figures
    FROM (
        SELECT *, CASE status
            WHEN 'stale' THEN printf(' (%.0f s old, limit %d s)', ceil(age_s), if(service = 'aggregator', 180, 120))
            WHEN 'stalled' THEN ' (counter stuck at ' || counter || ')' END AS figures
        FROM {{heartbeat_status}}
    )
    GROUP BY ALL
)
SELECT * EXCLUDE (receiver_figures, aggregator_figures),
    receiver_status = 'ok' AND aggregator_status = 'ok' AS is_healthy,
    concat_ws(',', if(receiver_status = 'ok', NULL, 'receiver'), if(aggregator_status = 'ok', NULL, 'aggregator'))
        AS failed_services,
    CASE WHEN is_healthy THEN 'healthy' ELSE 'degraded: ' || concat_ws(
        '; ',
        'receiver is ' || nullif(receiver_status, 'ok') || receiver_figures,
        'aggregator is ' || nullif(aggregator_status, 'ok') || aggregator_figures
    ) END AS summary
FROM checks
