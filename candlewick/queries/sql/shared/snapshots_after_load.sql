WITH listings AS {{flatten_symbol_metadata}}, captured AS (
    SELECT * REPLACE (coalesce(status, 'DELISTED') AS status)
    FROM (
        SELECT unnest((SELECT list(DISTINCT snapshot_date) FROM listings)) AS snapshot_date, symbol
        FROM symbol_universe
    )
    LEFT JOIN listings USING (snapshot_date, symbol)
), limits AS (
    SELECT snapshot_date, unnest([*COLUMNS('_size$|^min_|^max_')]) AS text FROM captured
), accepted AS (
    SELECT COLUMNS('^(snapshot_date|symbol|status)$|_(asset|precision|allowed)$'),
        TRY_CAST(COLUMNS('_size$|^min_|^max_') AS DECIMAL(38, 12)),
        TIMESTAMP '2023-01-06 12:00:00' AS loaded_at
    FROM captured
    WHERE snapshot_date NOT IN (
        SELECT snapshot_date FROM limits WHERE NOT regexp_full_match(text, '-?\d{1,26}(\.\d+)?')
    )
)
SELECT * FROM accepted
UNION ALL BY NAME
SELECT * FROM symbol_snapshots WHERE snapshot_date NOT IN (SELECT snapshot_date FROM accepted)
