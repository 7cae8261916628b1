SELECT dt, (2 ** floor(log2(candle.trades)))::BIGINT AS load_bucket,
    count(*) AS minutes,
    count(*) FILTER (trade_count_diff < 0) AS short_minutes,
    sum(candle.trades)::BIGINT AS batch_trades,
    sum(greatest(-trade_count_diff, 0))::BIGINT AS missed_trades,
    sum(greatest(trade_count_diff, 0))::BIGINT AS surplus_trades,
    missed_trades / batch_trades AS loss_rate
FROM {{compared_minutes}}
WHERE candle.trades > 0
GROUP BY dt, load_bucket
