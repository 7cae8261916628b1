SELECT hour_start,
    row_number() OVER (PARTITION BY hour_start ORDER BY round(abs(change_pct), 9) DESC, symbol) AS mover_rank,
    symbol, change_pct, quote_volume
FROM {{hourly_returns}}
QUALIFY mover_rank <= 10
