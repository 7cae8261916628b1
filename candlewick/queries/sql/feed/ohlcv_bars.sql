WITH chosen AS (SELECT *, arrival AS place FROM {{exact_trades}})
SELECT * EXCLUDE (dt) FROM {{bars_of_chosen}}
