"""Liquidity and trading activity metrics per symbol."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.numbers import safe_divide
from candlewick.functions.times import since_epoch
from candlewick.operators.quantiles import sketch_quantiles


def session_liquidity(
    fact: DataFrame, dim_time: DataFrame, dim_date: DataFrame
) -> DataFrame:
    """Aggregate activity by symbol, session, overlap hour and weekend, with its share of the symbol's quote volume."""
    period_cols = ["session", "is_overlap_hour", "is_weekend"]
    # The time and date dimensions are bounded in size, so both are safe to broadcast.
    enriched = fact.join(F.broadcast(dim_time), "minute_key").join(
        F.broadcast(dim_date), "date_key"
    )
    totals = enriched.groupBy("symbol", *period_cols).agg(
        F.count("*").alias("minutes"),
        F.count_if("is_empty_minute").alias("empty_minutes"),
        *[
            F.sum(name).alias(name)
            for name in ("trades", "quote_volume", "taker_base", "volume")
        ],
    )
    return totals.select(
        "symbol",
        *period_cols,
        "minutes",
        safe_divide("empty_minutes", "minutes").alias("empty_share"),
        "trades",
        "quote_volume",
        safe_divide("quote_volume", "minutes").alias("quote_volume_per_minute"),
        safe_divide("taker_base", "volume").alias("taker_buy_ratio"),
        safe_divide(
            "quote_volume", F.sum("quote_volume").over(Window.partitionBy("symbol"))
        ).alias("symbol_share"),
    )


def activity_by_version(fact: DataFrame, symbol_versions: DataFrame) -> DataFrame:
    """Aggregate activity per version of a symbol's trading rules, e.g. before and after a tick size change."""
    totals = fact.groupBy("symbol_version_key").agg(
        F.count("*").alias("minutes"),
        F.count_if("is_empty_minute").alias("empty_minutes"),
        F.sum("trades").alias("trades"),
        F.sum("quote_volume").alias("quote_volume"),
        F.expr("sum(range_abs) FILTER (WHERE NOT is_empty_minute) AS traded_range"),
    )
    mean_range = safe_divide("traded_range", F.expr("minutes - empty_minutes"))
    return totals.join(symbol_versions, "symbol_version_key").select(
        "symbol",
        "valid_from",
        "status",
        "tick_size",
        "minutes",
        "empty_minutes",
        "trades",
        "quote_volume",
        safe_divide("quote_volume", "trades").alias("mean_trade_size"),
        safe_divide(mean_range, "tick_size").alias("mean_range_ticks"),
    )


def quiet_minutes(candles: DataFrame) -> DataFrame:
    """Summarise runs of consecutive zero-trade minutes per symbol and day."""
    # Gaps and islands: the epoch minute minus the running count of empty candles is constant within a run.
    running_empty_count = F.count_if("is_empty").over(
        Window.partitionBy("symbol", "dt").orderBy("minute")
    )
    run_id = F.when(
        F.col("is_empty"), since_epoch("MINUTE", "minute") - running_empty_count
    )
    with_run_id = candles.selectExpr(
        "symbol", "dt", "minute", "trades = 0 AS is_empty"
    ).withColumn("run", run_id)
    runs = with_run_id.groupBy("symbol", "dt", "run").agg(
        F.count("*").alias("length"), F.min("minute").alias("start")
    )
    daily_stats = runs.groupBy("symbol", "dt").agg(
        F.sum("length").alias("candles"),
        F.expr("sum(IF(run IS NULL, 0, length)) AS empty_minutes"),
        F.count("run").alias("quiet_runs"),
        F.expr(
            "min(struct(-length AS brevity, start)) FILTER (WHERE run IS NOT NULL) AS longest"
        ),
    )
    return daily_stats.selectExpr(
        "symbol",
        "dt",
        "candles",
        "empty_minutes",
        "empty_minutes / candles AS empty_share",
        "quiet_runs",
        "coalesce(-longest.brevity, 0) AS longest_run",
        "longest.start AS longest_run_start",
    )


def minute_volume_quantiles(candles: DataFrame) -> DataFrame:
    """Return approximate quantiles and the maximum of each symbol's quote volume per minute with trades."""
    active_candles = candles.filter("trades > 0").select(
        "symbol", F.col("quote_volume").cast("double")
    )
    return active_candles.groupBy("symbol").agg(
        F.count("*").alias("traded_minutes"),
        *sketch_quantiles("quote_volume", p50=0.5, p90=0.9, p99=0.99),
        F.max("quote_volume").alias("max_quote_volume"),
    )
