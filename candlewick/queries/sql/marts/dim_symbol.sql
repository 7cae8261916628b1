SELECT symbol_version_key, symbol_key, versions.symbol, base_asset, quote_asset, status,
    tick_size::DOUBLE AS tick_size, step_size::DOUBLE AS step_size, min_notional::DOUBLE AS min_notional,
    min_qty::DOUBLE AS min_qty, max_qty::DOUBLE AS max_qty, spot_trading_allowed, margin_trading_allowed,
    valid_from, valid_to, valid_to IS NULL AS is_current, activity.* EXCLUDE (symbol)
FROM {{exact_versions}} AS versions
LEFT JOIN {{symbol_activity}} AS activity ON activity.symbol = versions.symbol AND valid_to IS NULL
