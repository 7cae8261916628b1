"""Audit queries that return the offending rows, or an empty result for valid input."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.functions.numbers import decimal_sort_key
from candlewick.functions.times import MINUTES_PER_DAY
from candlewick.operators.bars import BAR_KEY
from candlewick.operators.completeness import MIN_COMPLETE_PERCENT, SYMBOL_DAY_KEY
from candlewick.operators.lookup import Lookup
from candlewick.operators.star import join_valid_version
from candlewick.quality.checks import Check, never, not_null
from candlewick.quality.gates import candle_gate
from candlewick.sources.schemas import MEASURES, PRICES

# Every tracked pair is quoted in this asset.
QUOTE_ASSET = "USDT"


def candle_rules(zero_sql: str = "0") -> list[Check]:
    """Return the row-level candle checks. `zero_sql` is a SQL expression for 0 in the amount columns' type."""
    return [
        *(not_null(name) for name in (*PRICES, "volume", "trades")),
        *(
            never(f"high_below_{name}", f"high < {name}")
            for name in ("low", "open", "close")
        ),
        *(never(f"low_above_{name}", f"low > {name}") for name in ("open", "close")),
        *(
            never(f"{name}_not_positive", f"{name} <= {zero_sql}")
            for name in ("open", "close")
        ),
        never("volume_negative", f"volume < {zero_sql}"),
        never("trades_negative", "trades < 0"),
    ]


def count_candle_rule_violations(bronze_candles: DataFrame) -> DataFrame:
    """Count Bronze violations per symbol-minute and rule, at full precision. Unparseable values count as null."""
    sort_keys = {name: decimal_sort_key(name) for name in (*PRICES, "volume")}
    comparable_df = bronze_candles.withColumns(
        sort_keys | {"zero": decimal_sort_key(F.lit("0"))}
    )
    rules_sql = ", ".join(
        f"IF({rule.broken_when}, '{rule.name}', NULL)" for rule in candle_rules("zero")
    )
    rule_results = comparable_df.selectExpr(
        "dt", *BAR_KEY, f"explode(array({rules_sql})) AS rule_name"
    )
    return (
        rule_results.filter("rule_name IS NOT NULL")
        .groupBy(*rule_results.columns)
        .agg(F.count("*").alias("violations"))
    )


def classify_symbol_day_faults(bronze_candles: DataFrame) -> DataFrame:
    """Return each symbol-day's `row_count` and first matching `fault`: 'unloadable', 'implausible', 'short' or null."""
    violation_counts = (
        count_candle_rule_violations(bronze_candles)
        .groupBy(*SYMBOL_DAY_KEY)
        .agg(F.sum("violations").alias("violations"))
    )
    return (
        candle_gate(bronze_candles, SYMBOL_DAY_KEY)
        .join(violation_counts, SYMBOL_DAY_KEY, "left")
        .select(
            *SYMBOL_DAY_KEY,
            "row_count",
            F.when(~F.col("is_accepted"), "unloadable")
            .when(F.col("violations") > 0, "implausible")
            .when(
                F.col("row_count") * 100 < MIN_COMPLETE_PERCENT * MINUTES_PER_DAY,
                "short",
            )
            .alias("fault"),
        )
    )


def find_duplicate_minutes(candles: DataFrame) -> DataFrame:
    """Return duplicate symbol-minutes. `variants` above 1 means the duplicates have conflicting values."""
    minute_counts = candles.groupBy(*BAR_KEY).agg(
        F.count("*").alias("copies"),
        F.count_distinct(F.struct(*MEASURES)).alias("variants"),
    )
    return minute_counts.filter("copies > 1")


def find_cross_date_duplicates(
    candles: DataFrame, date_column: str = "dt"
) -> DataFrame:
    """Return symbol-minutes stored under multiple dates, a symptom of an inclusive end-of-day boundary."""
    dates_per_minute = candles.groupBy(*BAR_KEY).agg(
        F.size(F.collect_set(date_column)).alias("dates_claiming_this_minute"),
        F.min(date_column).alias(f"first_{date_column}"),
        F.max(date_column).alias(f"last_{date_column}"),
    )
    return dates_per_minute.filter("dates_claiming_this_minute > 1")


def find_incomplete_days(fact: DataFrame) -> DataFrame:
    """Return symbol-days with missing minutes. The latest date is excluded because it may still be in progress."""
    daily_counts = fact.groupBy("symbol", "date_key").agg(
        F.count("*").alias("minutes_present")
    )
    past_days = daily_counts.filter(
        F.col("date_key") < fact.agg(F.max("date_key")).scalar()
    )
    missing_counts = past_days.withColumn(
        "minutes_missing", MINUTES_PER_DAY - F.col("minutes_present")
    )
    return missing_counts.filter("minutes_missing != 0")


def find_row_count_mismatch(raw_candles: DataFrame, fact: DataFrame) -> DataFrame:
    """Return one row if the fact and source row counts differ. An empty fact table passes every other check."""
    tagged_rows = raw_candles.selectExpr("true AS is_raw").union(
        fact.selectExpr("false AS is_raw")
    )
    counts = tagged_rows.selectExpr(
        "count_if(is_raw) AS raw_rows", "count_if(NOT is_raw) AS fact_rows"
    )
    return counts.selectExpr("*", "raw_rows - fact_rows AS rows_lost").filter(
        "rows_lost != 0"
    )


def find_invalid_taker_ratios(fact: DataFrame) -> DataFrame:
    """Return fact rows whose taker buy ratio is outside [0, 1], based on the exact volumes."""
    invalid_rows = fact.filter("volume > 0 AND (taker_base < 0 OR taker_base > volume)")
    return invalid_rows.select(
        *BAR_KEY, "date_key", "volume", "taker_base", "taker_buy_ratio"
    )


def find_unknown_symbols(
    child_tables: Mapping[str, DataFrame], known_symbols: DataFrame
) -> DataFrame:
    """Return each child table's symbols that are missing from `known_symbols`, with their orphan row counts."""
    tagged_dfs = [
        df.select(F.lit(name).alias("table_name"), "symbol")
        for name, df in child_tables.items()
    ]
    keys = reduce(DataFrame.union, tagged_dfs).filter("symbol IS NOT NULL")
    counts = keys.groupBy("table_name", "symbol").agg(F.count("*").alias("orphan_rows"))
    return counts.join(
        known_symbols.select("symbol").distinct(), "symbol", "left_anti"
    ).select(*counts.columns)


def audit_symbol_versions(
    history: DataFrame, quote_asset: str = QUOTE_ASSET
) -> DataFrame:
    """Audit the version history, returning one row per symbol.

    A symbol fails if it has an unexpected quote asset or multiple open versions, which would duplicate its
    fact rows. Validity gaps are reported but do not fail the audit.
    """
    previous_end = F.lag("valid_to").over(
        Window.partitionBy("symbol").orderBy("valid_from")
    )
    has_invalid_quote = F.expr("status != 'DELISTED'") & ~F.col(
        "quote_asset"
    ).eqNullSafe(quote_asset)
    symbol_stats = (
        history.withColumn("previous_end", previous_end)
        .groupBy("symbol")
        .agg(
            F.count("*").alias("versions"),
            F.expr("count_if(valid_to IS NULL) AS open_versions"),
            F.expr("count_if(valid_from > previous_end) AS validity_gaps"),
            F.count_if(has_invalid_quote).alias("bad_quote_versions"),
        )
    )
    return symbol_stats.selectExpr(
        "*", "open_versions <= 1 AND bad_quote_versions = 0 AS passes"
    )


def find_candles_without_version(
    raw_candles: DataFrame, versions: DataFrame
) -> DataFrame:
    """Summarise candles dropped from the fact table for lack of a valid symbol version, by symbol-day and reason."""
    last_start_lookup = Lookup(
        versions.groupBy("symbol").agg(F.max("valid_from").alias("last_start")),
        ["symbol"],
    )
    unmatched_candles = last_start_lookup.join(
        join_valid_version(raw_candles, versions, "left_anti"), "left", salt_by="minute"
    )
    reason = F.expr("""CASE WHEN last_start IS NULL THEN 'unknown_symbol'
                WHEN last_start > minute THEN 'between_versions'
                ELSE 'after_last_version' END AS reason""")
    return unmatched_candles.groupBy("symbol", "dt", reason).agg(
        F.count("*").alias("candles"), F.sum("quote_volume").alias("quote_volume")
    )
