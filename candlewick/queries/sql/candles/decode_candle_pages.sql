WITH pages AS (
    SELECT symbol, dt, page, from_json(CASE WHEN json_valid(body) THEN body END, '[["VARCHAR"]]') AS candles
    FROM (SELECT DISTINCT * FROM candle_pages)
), candles AS (
    SELECT symbol, dt, page, generate_subscripts(candles, 1) - 1 AS page_position, unnest(candles) AS field
    FROM pages
)
SELECT symbol, dt, page, page_position,
    TRY_CAST(field[1] AS BIGINT) AS open_time,
    epoch_ms(open_time) AS minute,
    field[2] AS open, field[3] AS high, field[4] AS low, field[5] AS close,
    field[6] AS volume, field[8] AS quote_volume,
    CASE WHEN regexp_full_match(field[9], '[+-]?\d+') THEN TRY_CAST(field[9] AS BIGINT) END AS trades,
    field[10] AS taker_base, field[11] AS taker_quote
FROM candles
WHERE len(field) = 12 AND regexp_full_match(field[1], '[+-]?\d+') AND open_time IS NOT NULL
