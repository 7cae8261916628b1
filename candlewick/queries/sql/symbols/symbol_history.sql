SELECT symbol, valid_from, valid_to, snapshot_date, status, base_asset, quote_asset,
    COLUMNS('_precision$')::BIGINT, COLUMNS('_allowed$'), COLUMNS('_size$|^min_|^max_')::DOUBLE
FROM {{exact_history}}
