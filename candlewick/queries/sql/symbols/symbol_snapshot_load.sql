SELECT COLUMNS('^(snapshot_date|symbol|status)$|_(asset|precision|allowed)$'),
    COLUMNS('_size$|^min_|^max_')::DOUBLE, loaded_at
FROM {{snapshots_after_load}}
