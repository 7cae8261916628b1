WITH chosen AS (SELECT *, arrival AS place FROM {{judged_trades}} WHERE status = 'closed')
SELECT * FROM {{bars_of_chosen}}
