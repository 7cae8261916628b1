WITH answers AS (
    SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$.symbols[*]') AS entries
    FROM symbol_responses
), entries AS (
    SELECT snapshot_date, response_id, generate_subscripts(entries, 1) AS place, unnest(entries) AS entry
    FROM answers
), picked AS (
    SELECT *,
        json_extract(entry, '$.filters[*]') AS filters,
        list_filter(filters, lambda f: (f ->> 'filterType') = 'PRICE_FILTER')[-1] AS price,
        list_filter(filters, lambda f: (f ->> 'filterType') = 'LOT_SIZE')[-1] AS lot,
        list_filter(filters, lambda f: (f ->> 'filterType') = 'NOTIONAL')[-1] AS notional
    FROM entries
)
SELECT snapshot_date,
    entry ->> 'symbol' AS symbol,
    entry ->> 'status' AS status,
    entry ->> 'baseAsset' AS base_asset,
    entry ->> 'quoteAsset' AS quote_asset,
    TRY_CAST(entry ->> 'baseAssetPrecision' AS BIGINT) AS base_precision,
    TRY_CAST(entry ->> 'quotePrecision' AS BIGINT) AS quote_precision,
    TRY_CAST(entry ->> 'isSpotTradingAllowed' AS BOOLEAN) AS spot_trading_allowed,
    TRY_CAST(entry ->> 'isMarginTradingAllowed' AS BOOLEAN) AS margin_trading_allowed,
    price ->> 'tickSize' AS tick_size, price ->> 'minPrice' AS min_price, price ->> 'maxPrice' AS max_price,
    lot ->> 'stepSize' AS step_size, lot ->> 'minQty' AS min_qty, lot ->> 'maxQty' AS max_qty,
    notional ->> 'minNotional' AS min_notional, notional ->> 'maxNotional' AS max_notional
FROM picked
WHERE symbol IS NOT NULL AND status IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY snapshot_date, symbol ORDER BY response_id DESC, place DESC) = 1
