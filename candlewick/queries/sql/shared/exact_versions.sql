SELECT *, md5(symbol || '-' || valid_from) AS symbol_version_key, md5(symbol) AS symbol_key
FROM (
    SELECT * REPLACE (
        if(valid_from = min(valid_from) OVER (PARTITION BY symbol), TIMESTAMP '1970-01-01', valid_from) AS valid_from
    )
    FROM {{exact_history}}
)
