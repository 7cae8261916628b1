SELECT symbol, minute, trade_id,
    max(price)::VARCHAR::DECIMAL(19, 8) AS price, max(qty)::VARCHAR::DECIMAL(19, 8) AS qty
FROM late_trades
WHERE isfinite(price) AND isfinite(qty)
GROUP BY ALL
