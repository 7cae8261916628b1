"""Reports on the star schema and the jobs that maintain it."""

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import star
from candlewick.operators.history import symbol_history
from candlewick.plans.daily import run_daily
from candlewick.plans.history import rebuild_history
from candlewick.plans.loads import load_candles
from candlewick.plans.marts import build_marts
from candlewick.plans.star import RefreshMode, build_star
from candlewick.queries.common import (
    AS_OF,
    format_report,
    read_tables,
    create_scratch_warehouse,
)
from candlewick.sources.changes import count_changes, row_digest
from candlewick.sources.dataset import read_table
from candlewick.sources.scratch import materialize
from candlewick.sources.warehouse import Warehouse

_DAILY_INPUTS = ("bronze_candles", "bronze_bars", "symbol_responses", "symbol_universe")
_RAW_TABLES = ("raw_candles", "raw_bars", "symbol_snapshots")


def build_decimal_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the keyed symbol versions for downstream reports, preserving exact decimals."""
    return materialize(
        star.build_symbol_versions(
            symbol_history(read_table(spark, data_dir, "symbol_snapshots"))
        )
    )


def build_decimal_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact rows for downstream reports without writing them, preserving exact decimals."""
    return star.fact_rows(
        read_table(spark, data_dir, "raw_candles"),
        build_decimal_versions(spark, data_dir),
    )


def staging_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every candle with its date key, minute key and derived measures."""
    return format_report(
        star.staging_candles(read_table(spark, data_dir, "raw_candles"))
    )


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date dimension covering the dates that have candles."""
    return format_report(star.dim_date(read_table(spark, data_dir, "raw_candles")))


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minute-of-day dimension with the candle count for each minute."""
    staged_candles = star.staging_candles(read_table(spark, data_dir, "raw_candles"))
    candle_counts = staged_candles.groupBy("minute_key").agg(
        F.count("*").alias("candles")
    )
    return format_report(
        star.dim_time(spark)
        .join(F.broadcast(candle_counts), "minute_key", "left")
        .fillna({"candles": 0})
    )


def symbol_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lifetime totals for every symbol with candles, including symbols missing from the dimension."""
    return format_report(
        star.summarise_symbol_activity(read_table(spark, data_dir, "raw_candles"))
    )


def dim_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 symbol dimension, with lifetime activity on each current version."""
    snapshots, candles = read_tables(spark, data_dir, "symbol_snapshots", "raw_candles")
    return format_report(star.dim_symbol(symbol_history(snapshots), candles))


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three dimensions and the fact table, and return the fact table."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, "raw_candles", "symbol_snapshots"
    )
    rebuild_history(warehouse)
    build_star(warehouse)
    return format_report(warehouse.fact_ohlcv_1m.read())


def _fact_after_reload(
    spark: SparkSession, data_dir: str, now: datetime, refresh: RefreshMode
) -> DataFrame:
    warehouse = create_scratch_warehouse(
        spark, data_dir, "bronze_candles", "symbol_snapshots"
    )
    warehouse.restore(data_dir, "raw_candles")
    rebuild_history(warehouse)
    build_star(warehouse, refresh)
    load_candles(warehouse, now, force=True, allow_partial=True, any_stamp=True)
    build_star(warehouse, refresh)
    return format_report(warehouse.fact_ohlcv_1m.read())


def fact_incremental_upsert(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Build the fact table, force a reload from Bronze, and upsert the newly loaded candles by key."""
    return _fact_after_reload(spark, data_dir, now, RefreshMode.KEYS)


def fact_replace_dates(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Build the fact table, force a reload from Bronze, and overwrite the reloaded dates so deletes propagate."""
    return _fact_after_reload(spark, data_dir, now, RefreshMode.DATES)


def warehouse_daily_run(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Run the daily job from loading through mart validation, and return the size of each table."""
    warehouse = create_scratch_warehouse(spark, data_dir, *_DAILY_INPUTS).restore(
        data_dir, *_RAW_TABLES
    )
    run_daily(warehouse, now)
    return format_report(warehouse.table_inventory.read())


def _hash_dated_mart_rows(warehouse: Warehouse) -> DataFrame:
    """Return the table name, date, symbol and row hash for every row in the date-partitioned marts."""
    date_from_key = (
        "make_date(date_key div 10000, date_key div 100 % 100, date_key % 100)"
    )
    date_exprs = {
        "fact_ohlcv_1m": date_from_key,
        "layer_reconciliation": "dt",
        "stream_coverage": "dt",
    }
    hashed_dfs = [
        warehouse.table(name)
        .read()
        .withColumn("content", row_digest(warehouse.table(name)))
        .selectExpr(
            f"'{name}' AS table_name", f"{date_expr} AS dt", "symbol", "content"
        )
        for name, date_expr in date_exprs.items()
    ]
    return reduce(DataFrame.union, hashed_dfs)


def marts_incremental_refresh(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Build the marts, run the next day's job, and count the rows added and removed per symbol-day."""
    warehouse = create_scratch_warehouse(spark, data_dir, *_DAILY_INPUTS).restore(
        data_dir, *_RAW_TABLES
    )
    build_marts(warehouse)
    hashes_before = materialize(_hash_dated_mart_rows(warehouse))
    run_daily(warehouse, now, inventory=False)
    return count_changes(
        hashes_before, _hash_dated_mart_rows(warehouse), ["table_name", "dt", "symbol"]
    )
