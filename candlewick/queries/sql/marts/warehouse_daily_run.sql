WITH loaded_candles AS {{candles_after_pending_load}},
loaded_snapshots AS {{snapshots_after_load}},
loaded_bars AS {{bars_after_load}},
sizes AS (
    WITH raw_candles AS (FROM loaded_candles),
    symbol_snapshots AS (FROM loaded_snapshots),
    raw_bars AS (FROM loaded_bars),
    sound AS (
        SELECT
            NOT EXISTS (
                FROM raw_candles
                WHERE high < greatest(low, open, close) OR low > least(open, close)
                    OR least(open, close) <= 0 OR volume < 0 OR trades < 0
            ) AS candles,
            NOT EXISTS (FROM {{check_symbol_dimension}} WHERE NOT passes) AS versions
    )
    SELECT 'raw_candles' AS table_name, true AS is_built, count(*) AS n, count(DISTINCT symbol) AS s FROM raw_candles
    UNION ALL SELECT 'symbol_snapshots', true, count(*), count(DISTINCT symbol) FROM symbol_snapshots
    UNION ALL SELECT 'raw_bars', true, count(*), count(DISTINCT symbol) FROM raw_bars
    UNION ALL SELECT 'symbol_history', true, count(*), count(DISTINCT symbol) FROM {{exact_history}}
    UNION ALL SELECT 'dim_date', (SELECT candles FROM sound), count(*), NULL FROM {{dim_date}}
    UNION ALL SELECT 'dim_time', true, 1440, NULL
    UNION ALL SELECT 'dim_symbol', (SELECT candles FROM sound), count(*), count(DISTINCT symbol) FROM {{dim_symbol}}
    UNION ALL SELECT 'fact_ohlcv_1m', (SELECT candles AND versions FROM sound), count(*), count(DISTINCT symbol)
        FROM {{star_schema_build}}
    UNION ALL SELECT 'layer_reconciliation', true, count(*), count(DISTINCT symbol) FROM {{compared_minutes}}
    UNION ALL SELECT 'stream_coverage', true, count(*), count(DISTINCT symbol) FROM {{stream_coverage}}
)
SELECT table_name, is_built, if(is_built, n, NULL) AS row_count, if(is_built, s, NULL) AS symbols FROM sizes
