SELECT symbol, minute, date_key, volume, taker_base, taker_buy_ratio
FROM {{star_schema_build}}
SEMI JOIN (FROM raw_candles WHERE volume > 0 AND taker_base NOT BETWEEN 0 AND volume) USING (symbol, minute)
