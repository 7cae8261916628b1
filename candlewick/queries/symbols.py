"""Reports on symbol metadata and its history."""

from datetime import datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.times import timestamp_literal
from candlewick.operators import history, listings
from candlewick.plans.history import merge_history, rebuild_history
from candlewick.plans.loads import load_snapshots
from candlewick.queries.common import AS_OF, format_report, create_scratch_warehouse
from candlewick.sources.dataset import read_table

# Time of day at which the daily warehouse run merges a snapshot.
MERGE_TIME = time(1, 30)


def flatten_symbol_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of attributes and trading limits per listed symbol and date."""
    return format_report(
        listings.flatten_listings(read_table(spark, data_dir, "symbol_responses"))
    )


def active_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each tracked symbol is currently tradable, halted or delisted."""
    listing = listings.get_current_listing(
        read_table(spark, data_dir, "symbol_responses")
    )
    return format_report(
        listings.get_universe_status(
            read_table(spark, data_dir, "symbol_universe"), listing
        )
    )


def symbol_snapshot_load(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Load each landed listing and return the daily snapshots, with missing symbols marked as delisted."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, "symbol_responses", "symbol_universe"
    )
    warehouse.restore(data_dir, "symbol_snapshots")
    load_snapshots(warehouse, now)
    return format_report(warehouse.symbol_snapshots.read())


def symbol_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the full SCD Type 2 history from all snapshots."""
    return format_report(
        history.symbol_history(read_table(spark, data_dir, "symbol_snapshots"))
    )


def symbol_history_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest snapshot into the history built from earlier ones, and report each version's merge action."""
    warehouse = create_scratch_warehouse(spark, data_dir, "symbol_snapshots")
    snapshots = warehouse.symbol_snapshots.read()
    latest_date = snapshots.agg(F.max("snapshot_date")).first()[0] or AS_OF.date()
    run_time = datetime.combine(latest_date, MERGE_TIME)
    rebuild_history(warehouse, snapshots.filter(F.col("snapshot_date") < latest_date))
    merge_history(warehouse, run_time)

    merge_action = (
        F.when(F.col("valid_from") == timestamp_literal(run_time), "opened")
        .when(F.col("valid_to") == timestamp_literal(run_time), "closed")
        .otherwise("kept")
    )
    return format_report(
        warehouse.symbol_history.read()
        .drop("opened_month")
        .withColumn("merge_action", merge_action)
    )


def symbol_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change to a versioned attribute, such as a new tick size or a suspension."""
    return format_report(
        history.build_change_log(
            history.symbol_history(read_table(spark, data_dir, "symbol_snapshots"))
        )
    )
