WITH RECURSIVE linked AS MATERIALIZED (
    SELECT symbol, peer FROM {{comparable_pairs}} WHERE correlation >= 0.7
), reachable AS (
    SELECT DISTINCT symbol, symbol AS other FROM raw_candles
    UNION
    SELECT reachable.symbol, peer FROM reachable JOIN linked ON linked.symbol = other
)
SELECT symbol, min(other) AS group_symbol, count(*) AS group_size,
    (SELECT count(*) FROM linked WHERE linked.symbol = reachable.symbol) AS links
FROM reachable
GROUP BY symbol
