WITH grid AS (
    SELECT symbol, unnest(generate_series(min(minute), max(minute), INTERVAL 1 MINUTE)) AS slot
    FROM raw_bars
    GROUP BY symbol, CAST(minute AS DATE)
), matched AS (
    SELECT slot, slot <> minute AS is_filled, bars.*
    FROM grid
    ASOF JOIN raw_bars AS bars ON grid.symbol = bars.symbol AND slot >= minute
)
SELECT symbol, slot AS minute,
    if(is_filled, close, COLUMNS('^(open|high|low|close)$'))::DOUBLE AS '\0',
    if(is_filled, 0, COLUMNS('^(volume|quote_volume)$'))::DOUBLE AS '\0',
    if(is_filled, 0, trades)::BIGINT AS trades,
    if(is_filled, 0, COLUMNS('^taker_.*'))::DOUBLE AS '\0',
    is_filled
FROM matched
