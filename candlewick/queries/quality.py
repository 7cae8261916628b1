"""Data-quality reports."""

from pyspark.sql import DataFrame, SparkSession

from candlewick.operators.history import symbol_history
from candlewick.plans.marts import build_marts
from candlewick.quality import audits, gates
from candlewick.queries.common import format_report, create_scratch_warehouse
from candlewick.queries.marts import build_decimal_fact, build_decimal_versions
from candlewick.sources.dataset import read_table


def bronze_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality gate result and violation counts for each date of Bronze candles."""
    return format_report(
        gates.candle_gate(read_table(spark, data_dir, "bronze_candles")).drop(
            "overflows"
        )
    )


def bar_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality gate result and violation counts for each date of the aggregator's Bronze bars."""
    return format_report(
        gates.bar_gate(read_table(spark, data_dir, "bronze_bars")).drop("overflows")
    )


def warehouse_test_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report violations for every declared check. A failure skips downstream tables and their checks."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, "raw_candles", "raw_bars", "symbol_snapshots"
    )
    build_marts(warehouse, strict=True)
    return format_report(warehouse.check_results.read())


def check_candle_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Bronze minutes that violate a not-null or sanity rule."""
    return format_report(
        audits.count_candle_rule_violations(
            read_table(spark, data_dir, "bronze_candles")
        )
    )


def check_unique_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate minutes in Bronze, distinguishing identical duplicates from conflicting ones."""
    return format_report(
        audits.find_duplicate_minutes(read_table(spark, data_dir, "bronze_candles"))
    )


def check_minute_in_one_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minutes that appear in more than one Bronze date partition."""
    return format_report(
        audits.find_cross_date_duplicates(read_table(spark, data_dir, "bronze_candles"))
    )


def check_complete_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find finished symbol-days with missing minutes in the fact table."""
    return format_report(
        audits.find_incomplete_days(build_decimal_fact(spark, data_dir))
    )


def check_row_conservation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row if the raw candle and fact table row counts differ."""
    return format_report(
        audits.find_row_count_mismatch(
            read_table(spark, data_dir, "raw_candles"),
            build_decimal_fact(spark, data_dir),
        )
    )


def candles_without_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the symbol-days with candles missing from the fact table, and why no symbol version matched."""
    candles = read_table(spark, data_dir, "raw_candles")
    return format_report(
        audits.find_candles_without_version(
            candles, build_decimal_versions(spark, data_dir)
        )
    )


def check_fact_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact rows whose taker buy ratio is outside the range 0 to 1."""
    return format_report(
        audits.find_invalid_taker_ratios(build_decimal_fact(spark, data_dir))
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check referential integrity: find symbols in candles, bars, late trades or the feed with no snapshot."""
    child_tables = {
        name: read_table(spark, data_dir, name)
        for name in ("raw_candles", "raw_bars", "late_trades")
    }
    child_tables["trade_feed"] = read_table(
        spark, data_dir, "trade_feed"
    ).withColumnRenamed("msg_key", "symbol")
    return format_report(
        audits.find_unknown_symbols(
            child_tables, read_table(spark, data_dir, "symbol_snapshots")
        )
    )


def check_symbol_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each symbol has at most one open version and an accepted quote asset, and report version gaps."""
    return format_report(
        audits.audit_symbol_versions(
            symbol_history(read_table(spark, data_dir, "symbol_snapshots"))
        )
    )
