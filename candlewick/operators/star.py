"""Build the star schema: staged candles, the date, time and symbol dimensions, and the minute-grain fact table."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candlewick.functions.columns import surrogate_key
from candlewick.functions.numbers import subtract_amounts, safe_divide
from candlewick.functions.times import (
    EPOCH,
    MINUTES_PER_DAY,
    date_key,
    timestamp_literal,
    minute_of_day,
)
from candlewick.operators.lookup import Lookup
from candlewick.sources.schemas import DIM_SYMBOL, FACT, MEASURES
from candlewick.sources.scratch import materialize


def staging_candles(raw_candles: DataFrame) -> DataFrame:
    """Add dimension keys and the derived measures shared by all marts to each candle."""
    return raw_candles.withColumn(
        "change_abs", subtract_amounts("close", "open")
    ).select(
        "symbol",
        "minute",
        "dt",
        date_key("dt").alias("date_key"),
        minute_of_day("minute").alias("minute_key"),
        *MEASURES,
        safe_divide("quote_volume", "volume").alias("vwap"),
        "change_abs",
        safe_divide("change_abs", "open").alias("change_pct"),
        subtract_amounts("high", "low").alias("range_abs"),
        F.expr("trades = 0 AS is_empty_minute"),
        "loaded_at",
    )


def dim_date(candles: DataFrame) -> DataFrame:
    """Build the date dimension only from dates with candles, so missing data is not mistaken for a quiet day."""
    return (
        candles.select("dt")
        .distinct()
        .withColumn("date_key", date_key("dt"))
        .selectExpr(
            "date_key",
            "dt AS date",
            "year(dt) AS year",
            "quarter(dt) AS quarter",
            "month(dt) AS month",
            "dayofmonth(dt) AS day_of_month",
            "weekofyear(dt) AS iso_week",
            "weekday(dt) + 1 AS iso_day_of_week",
            "rpad(date_format(dt, 'EEEE'), 9) AS day_name",
            "rpad(date_format(dt, 'MMMM'), 9) AS month_name",
            "weekday(dt) >= 5 AS is_weekend",
            "dayofmonth(dt) = 1 AS is_month_start",
            "dt = last_day(dt) AS is_month_end",
        )
    )


def dim_time(spark: SparkSession) -> DataFrame:
    """Build the time dimension: every minute of the UTC day and its trading session, with or without candles."""
    minutes = spark.range(MINUTES_PER_DAY, numPartitions=1).selectExpr(
        "id AS minute_key", "id div 60 AS hour_utc", "id % 60 AS minute_of_hour"
    )
    return minutes.selectExpr(
        "*",
        "format_string('%02d:%02d', hour_utc, minute_of_hour) AS time_utc",
        "CASE WHEN hour_utc < 8 THEN 'asia' WHEN hour_utc < 16 THEN 'europe' ELSE 'americas' END AS session",
        "hour_utc BETWEEN 13 AND 16 AS is_overlap_hour",
        "minute_of_hour = 0 AS is_hour_start",
    )


def build_symbol_versions(history: DataFrame) -> DataFrame:
    """Add surrogate keys to the history and backdate each symbol's first version to the epoch.

    Candles often predate the first snapshot. Without backdating, they would not match any version.
    """
    is_first = (
        F.row_number().over(Window.partitionBy("symbol").orderBy("valid_from")) == 1
    )
    backdated = history.withColumn(
        "valid_from",
        F.when(is_first, timestamp_literal(EPOCH)).otherwise(F.col("valid_from")),
    )
    return backdated.withColumns(
        {
            "symbol_version_key": surrogate_key("symbol", "valid_from"),
            "symbol_key": surrogate_key("symbol"),
            "is_current": F.isnull("valid_to"),
        }
    )


def summarise_symbol_activity(candles: DataFrame) -> DataFrame:
    """Compute lifetime totals per symbol, flagging symbols with no candles on the latest date as stale."""
    activity = candles.groupBy("symbol").agg(
        F.min("dt").alias("first_seen_date"),
        F.max("dt").alias("last_seen_date"),
        F.count_distinct("dt").alias("days_observed"),
        F.sum("trades").alias("lifetime_trades"),
        F.sum("quote_volume").alias("lifetime_quote_volume"),
    )
    return activity.withColumn(
        "is_stale", F.col("last_seen_date") < candles.agg(F.max("dt")).scalar()
    )


def dim_symbol(history: DataFrame, candles: DataFrame) -> DataFrame:
    """Build the symbol dimension with one row per version.

    Only the current version has activity metrics, to avoid double counting when summing across versions.
    """
    activity = summarise_symbol_activity(candles).withColumn("is_current", F.lit(True))
    return (
        build_symbol_versions(history)
        .join(activity, ["symbol", "is_current"], "left")
        .select(*DIM_SYMBOL)
    )


def join_valid_version(
    candles: DataFrame, versions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each candle to the symbol version that was valid at its minute (point-in-time join)."""
    validity_ranges = versions.select(
        "symbol", "symbol_version_key", "symbol_key", "valid_from", "valid_to"
    )
    is_valid = F.expr(
        "valid_from <= minute AND (valid_to IS NULL OR minute < valid_to)"
    )
    return Lookup(validity_ranges, ["symbol"]).join(
        candles, how, salt_by="minute", where=is_valid
    )


def find_candles_with_changed_versions(
    candles: DataFrame, old_versions: DataFrame, new_versions: DataFrame
) -> DataFrame:
    """Return each symbol's candles at or after the earliest time its old and new validity ranges differ."""
    old, new = (
        versions.selectExpr("symbol", "valid_from", f"struct(valid_to) AS {name}")
        for name, versions in (("old", old_versions), ("new", new_versions))
    )
    changed_versions = old.join(new, ["symbol", "valid_from"], "full").filter(
        "NOT old <=> new"
    )
    changed_since = F.expr(
        "min(IF(old IS NULL OR new IS NULL, valid_from, least(old.valid_to, new.valid_to))) AS since"
    )
    change_lookup = Lookup(
        materialize(changed_versions.groupBy("symbol").agg(changed_since)), ["symbol"]
    )
    return change_lookup.join(
        candles, "left_semi", salt_by="minute", where=F.expr("minute >= since")
    )


def fact_rows(raw_candles: DataFrame, versions: DataFrame) -> DataFrame:
    """Build one fact row per candle with a matching symbol version. Minutes without trades are kept."""
    matched = join_valid_version(staging_candles(raw_candles), versions)
    return matched.withColumn(
        "taker_buy_ratio", safe_divide("taker_base", "volume")
    ).select(*FACT)
