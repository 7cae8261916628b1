WITH returns AS {{hourly_returns}}
SELECT a.symbol, b.symbol AS peer, count(*) AS shared_hours, corr(a.change_pct, b.change_pct) AS correlation
FROM returns AS a
JOIN returns AS b ON a.hour_start = b.hour_start AND a.symbol <> b.symbol
GROUP BY a.symbol, b.symbol
HAVING count(*) >= 12 AND min(a.change_pct) < max(a.change_pct) AND min(b.change_pct) < max(b.change_pct)
