WITH compared AS {{compared_minutes}}
SELECT a.symbol, a.minute, if(a.trade_count_diff < 0, 'forward', 'backward') AS direction,
    abs(a.trade_count_diff) AS moved_trades, abs(a.volume_diff)::DOUBLE AS moved_volume
FROM compared AS a
JOIN compared AS b ON a.symbol = b.symbol AND b.minute = a.minute + INTERVAL 1 MINUTE
WHERE a.trade_count_diff <> 0 AND a.trade_count_diff = -b.trade_count_diff AND a.volume_diff = -b.volume_diff
