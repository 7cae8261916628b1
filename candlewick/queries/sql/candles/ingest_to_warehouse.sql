WITH ingested AS MATERIALIZED {{candle_ingest_daily}},
loadable AS (WITH bronze_candles AS (FROM ingested) FROM {{accepted_candles}}),
outcomes AS (
    SELECT dt, CASE
        WHEN dt IN (SELECT dt FROM raw_candles) THEN 'already_loaded'
        WHEN dt >= DATE '2023-01-06' THEN 'unfinished'
        WHEN status <> 'passed' THEN 'incomplete'
        WHEN dt IN (SELECT dt FROM loadable) THEN 'loaded'
        ELSE 'rejected' END AS outcome
    FROM {{completeness_gate}}
), held AS (
    SELECT dt, symbol, count(*) AS n, sum(trades)::BIGINT AS trades, sum(quote_volume)::DOUBLE AS quote_volume
    FROM (FROM raw_candles UNION ALL BY NAME FROM loadable JOIN outcomes USING (dt) WHERE outcome = 'loaded')
    GROUP BY ALL
)
SELECT dt, symbol, is_tradable, outcome, coalesce(bronze.n, 0) AS bronze_rows, coalesce(held.n, 0) AS raw_rows,
    trades, quote_volume
FROM (SELECT * FROM outcomes, {{active_universe}})
LEFT JOIN (SELECT dt, symbol, count(*) AS n FROM ingested GROUP BY ALL) AS bronze USING (dt, symbol)
LEFT JOIN held USING (dt, symbol)
