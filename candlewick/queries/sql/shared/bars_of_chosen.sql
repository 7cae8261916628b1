-- Bars of the trades in the enclosing statement's relation `chosen`, ordered by its `place`.
SELECT symbol, minute, CAST(minute AS DATE) AS dt,
    arg_min(price, place)::DOUBLE AS open,
    max(price)::DOUBLE AS high,
    min(price)::DOUBLE AS low,
    arg_max(price, place)::DOUBLE AS close,
    sum(qty)::DOUBLE AS volume,
    round(sum(traded_value), 12)::DOUBLE AS quote_volume,
    count(*) AS trades,
    coalesce(sum(qty) FILTER (NOT is_buyer_maker), 0)::DOUBLE AS taker_base,
    round(coalesce(sum(traded_value) FILTER (NOT is_buyer_maker), 0), 12)::DOUBLE AS taker_quote,
    arg_min(trade_id, place) AS first_trade_id,
    arg_max(trade_id, place) AS last_trade_id
FROM chosen
GROUP BY symbol, minute
