WITH fetched AS MATERIALIZED {{dedup_candles}},
universe AS MATERIALIZED {{active_universe}},
gate AS MATERIALIZED {{completeness_gate}}
SELECT fetched.* EXCLUDE (copies), gate.status = 'passed' AS date_passed
FROM fetched
JOIN universe USING (symbol)
JOIN gate USING (dt)
WHERE dt <= DATE '2023-01-06' AND is_tradable
