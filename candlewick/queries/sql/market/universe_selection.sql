WITH symbols AS (
    SELECT symbol, max(high) AS top, max(high) - min(low) AS swing, bool_or(dt = oldest) AS has_history,
        sum(quote_volume) FILTER (minute > newest - INTERVAL 1 DAY) AS traded
    FROM (SELECT *, min(dt) OVER () AS oldest, max(minute) OVER () AS newest FROM raw_candles)
    GROUP BY symbol
)
SELECT row_number() OVER (ORDER BY traded DESC, symbol) AS volume_rank,
    symbol, traded::DOUBLE AS quote_volume_24h, swing / top AS price_range
FROM symbols
WHERE has_history AND top > 0 AND traded > 0 AND swing * 200 >= top
QUALIFY volume_rank <= 20
