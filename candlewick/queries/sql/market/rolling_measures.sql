SELECT symbol, minute,
    count(*) OVER w AS window_candles,
    CASE WHEN sum(volume) OVER w > 0 THEN sum(quote_volume) OVER w / sum(volume) OVER w END AS vwap_60,
    CASE WHEN sum(volume) OVER w > 0 THEN sum(taker_base) OVER w / sum(volume) OVER w END AS taker_buy_ratio_60,
    (max(high) OVER w)::DOUBLE AS high_60,
    (min(low) OVER w)::DOUBLE AS low_60,
    sqrt(sum(CASE WHEN open > 0 THEN ((close - open) / open) ** 2 ELSE 0 END) OVER w) AS volatility_60
FROM raw_candles
WINDOW w AS (PARTITION BY symbol ORDER BY minute RANGE INTERVAL 59 MINUTE PRECEDING)
