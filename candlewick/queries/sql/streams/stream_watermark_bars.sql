WITH chosen AS (
    SELECT *, arrival AS place FROM {{exact_trades}} QUALIFY minute + INTERVAL 65 SECOND <= max(event_time) OVER ()
)
SELECT * FROM {{bars_of_chosen}}
