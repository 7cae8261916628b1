SELECT width_minutes, symbol, time_bucket(to_minutes(width_minutes), minute) AS bucket_start,
    arg_min(open, minute)::DOUBLE AS open,
    max(high)::DOUBLE AS high,
    min(low)::DOUBLE AS low,
    arg_max(close, minute)::DOUBLE AS close,
    sum(volume)::DOUBLE AS volume,
    sum(quote_volume)::DOUBLE AS quote_volume,
    sum(trades)::BIGINT AS trades,
    sum(taker_base)::DOUBLE AS taker_base,
    sum(taker_quote)::DOUBLE AS taker_quote,
    CASE WHEN sum(volume) > 0 THEN sum(quote_volume) / sum(volume) END AS vwap,
    count(*) AS candles
FROM (SELECT *, unnest([5, 60, 1440])::BIGINT AS width_minutes FROM raw_candles)
GROUP BY width_minutes, symbol, bucket_start
