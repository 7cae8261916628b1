-- Trades with the newest event time so far, and what the five-second grace makes of them.
SELECT *,
    CASE
        WHEN minute + INTERVAL 65 SECOND <= newest THEN 'late'
        WHEN minute + INTERVAL 65 SECOND <= max(event_time) OVER () THEN 'closed'
        ELSE 'open'
    END AS status
FROM (SELECT *, max(event_time) OVER (ORDER BY arrival) AS newest FROM {{exact_trades}})
