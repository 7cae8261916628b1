SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY round(correlation, 9) DESC, peer) AS peer_rank,
    peer, shared_hours, correlation
FROM {{comparable_pairs}}
QUALIFY peer_rank <= 5
