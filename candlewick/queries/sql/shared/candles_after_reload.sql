WITH accepted AS {{accepted_candles}}
SELECT * FROM raw_candles WHERE dt NOT IN (SELECT dt FROM accepted)
UNION ALL BY NAME
SELECT * FROM accepted
