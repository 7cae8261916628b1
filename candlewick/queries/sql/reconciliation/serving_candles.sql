WITH reloaded_candles AS {{candles_after_reload}},
reloaded_bars AS {{bars_after_load}},
earlier AS {{published_candles}},
later AS (
    WITH raw_candles AS (FROM reloaded_candles), raw_bars AS (FROM reloaded_bars)
    FROM {{published_candles}}
)
SELECT later.*, earlier.source AS previous_source FROM later LEFT JOIN earlier USING (symbol, minute)
