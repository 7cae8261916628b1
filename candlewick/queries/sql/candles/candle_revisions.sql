WITH fetched AS (
    SELECT * FROM {{accepted_candles}} WHERE dt IN (SELECT dt FROM raw_candles)
), held AS (
    SELECT * FROM raw_candles WHERE dt IN (SELECT dt FROM fetched)
)
SELECT dt, symbol, minute,
    CASE WHEN h.trades IS NULL THEN 'added' WHEN f.trades IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    list_sum([
        h.open <> f.open, h.high <> f.high, h.low <> f.low, h.close <> f.close, h.volume <> f.volume,
        h.quote_volume <> f.quote_volume, h.trades <> f.trades, h.taker_base <> f.taker_base,
        h.taker_quote <> f.taker_quote
    ]::INTEGER[])::BIGINT AS changed_measures,
    h.trades::BIGINT AS old_trades, f.trades AS new_trades,
    h.volume::DOUBLE AS old_volume, f.volume::DOUBLE AS new_volume
FROM held AS h
FULL JOIN fetched AS f USING (dt, symbol, minute)
WHERE changed_measures IS DISTINCT FROM 0
