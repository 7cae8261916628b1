-- The merged history is the rebuilt one, with the newest date's changes moved from midnight to 01:30.
SELECT * EXCLUDE (newest) REPLACE (
        if(valid_from = newest, newest + INTERVAL 90 MINUTE, valid_from) AS valid_from,
        if(valid_to = newest, newest + INTERVAL 90 MINUTE, valid_to) AS valid_to
    )
FROM (
    SELECT *, CASE newest WHEN valid_from THEN 'opened' WHEN valid_to THEN 'closed' ELSE 'kept' END AS merge_action
    FROM (SELECT *, (SELECT max(snapshot_date)::TIMESTAMP FROM symbol_snapshots) AS newest FROM {{symbol_history}})
)
