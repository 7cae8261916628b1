SELECT symbol, minute, dt,
    candle.trades::BIGINT AS batch_trades, bar.trades::BIGINT AS stream_trades,
    candle.volume::DOUBLE AS batch_volume, bar.volume::DOUBLE AS stream_volume,
    candle.open::DOUBLE AS batch_open, bar.open::DOUBLE AS stream_open,
    candle.close::DOUBLE AS batch_close, bar.close::DOUBLE AS stream_close,
    candle.taker_base::DOUBLE AS batch_taker_base, bar.taker_base::DOUBLE AS stream_taker_base,
    trade_count_diff, volume_diff::DOUBLE AS volume_diff,
    abs(volume_diff) / if(candle.volume > 0, candle.volume, NULL) AS volume_diff_pct,
    abs(trade_count_diff) / if(candle.trades > 0, candle.trades, NULL) AS trade_diff_pct,
    bar.open = candle.open AS open_matches, bar.close = candle.close AS close_matches,
    verdict
FROM {{compared_minutes}}
