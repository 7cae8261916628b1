"""Reports that reconcile stream bars against exchange candles."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.operators import diagnosis
from candlewick.operators.bars import BAR_KEY, densify_bars
from candlewick.operators.reconciliation import reconcile_layers
from candlewick.plans import audit
from candlewick.plans.end_to_end import reconcile_end_to_end
from candlewick.plans.loads import load_bars, load_candles
from candlewick.plans.marts import check_table
from candlewick.queries.common import (
    AS_OF,
    format_report,
    read_tables,
    create_scratch_warehouse,
)
from candlewick.sources.dataset import read_table
from candlewick.sources.scratch import materialize

_LAYER_TABLES = ("raw_candles", "raw_bars")


def _reconcile_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile_layers(*read_tables(spark, data_dir, *_LAYER_TABLES))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write, validate and return the reconciliation differences and verdict for each minute."""
    warehouse = create_scratch_warehouse(spark, data_dir, *_LAYER_TABLES)
    audit.build_reconciliation(warehouse)
    check_table(warehouse, "layer_reconciliation")
    return format_report(warehouse.layer_reconciliation.read())


def stream_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write, validate and return the stream coverage for each symbol-day."""
    warehouse = create_scratch_warehouse(spark, data_dir, *_LAYER_TABLES)
    audit.build_coverage(warehouse)
    check_table(warehouse, "stream_coverage")
    return format_report(warehouse.stream_coverage.read())


def end_to_end_reconciliation(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Reconcile batch and streaming from their landed inputs. Return each minute's verdict and late trade count."""
    warehouse = create_scratch_warehouse(spark, data_dir, "candle_pages")
    reconcile_end_to_end(warehouse, now, read_table(spark, data_dir, "trade_feed"))
    late_counts = (
        warehouse.late_trades.read()
        .groupBy(*BAR_KEY)
        .agg(F.count("*").alias("late_count"))
    )
    return format_report(
        warehouse.layer_reconciliation.read()
        .join(late_counts, BAR_KEY, "left")
        .fillna({"late_count": 0})
    )


def stream_bar_load(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return the raw bars after overwriting each date whose Bronze bars pass the quality gate."""
    warehouse = create_scratch_warehouse(spark, data_dir, "bronze_bars").restore(
        data_dir, "raw_bars"
    )
    load_bars(warehouse, now)
    return format_report(warehouse.raw_bars.read())


def serving_candles(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Publish the serving table, reload both layers and republish. Return each row with its previous source."""
    warehouse = create_scratch_warehouse(
        spark, data_dir, "bronze_candles", "bronze_bars"
    ).restore(data_dir, *_LAYER_TABLES)
    audit.publish_candles(warehouse)
    previous_sources = materialize(
        warehouse.serving_candles.read().selectExpr(
            *BAR_KEY, "source AS previous_source"
        )
    )
    load_candles(warehouse, now, force=True, allow_partial=True)
    load_bars(warehouse, now)
    audit.publish_candles(warehouse)
    return format_report(
        warehouse.serving_candles.read().join(previous_sources, BAR_KEY, "left")
    )


def repair_bars_with_late_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge recorded late trades into their bars, then write and return the result."""
    warehouse = create_scratch_warehouse(spark, data_dir, "raw_bars", "late_trades")
    audit.build_repaired_bars(warehouse)
    return format_report(warehouse.repaired_bars.read().drop("dt"))


def densify_stream_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps between bars with flat candles, as the exchange does for minutes without trades."""
    return format_report(densify_bars(read_table(spark, data_dir, "raw_bars")))


def explain_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the recorded late trades account for each minute's shortfall."""
    return format_report(
        diagnosis.reconcile_late_trades(
            _reconcile_dataset(spark, data_dir),
            read_table(spark, data_dir, "late_trades"),
        )
    )


def reconciliation_volume_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find volume, high or low mismatches in minutes that reconciliation classifies as exact."""
    return format_report(
        diagnosis.find_volume_mismatches(*read_tables(spark, data_dir, *_LAYER_TABLES))
    )


def stream_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stream coverage and accuracy for each symbol-day."""
    return format_report(
        diagnosis.compute_stream_scorecard(
            *read_tables(spark, data_dir, *_LAYER_TABLES)
        )
    )


def stream_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each symbol's stream outage intervals and the trading activity missed during them."""
    return format_report(
        diagnosis.find_stream_outages(*read_tables(spark, data_dir, *_LAYER_TABLES))
    )


def boundary_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trades that the stream assigned to an adjacent minute."""
    return format_report(
        diagnosis.find_boundary_shifts(_reconcile_dataset(spark, data_dir))
    )


def loss_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise trade loss by trade rate, to show whether the stream drops more trades under load."""
    return format_report(
        diagnosis.summarise_loss_by_trade_rate(_reconcile_dataset(spark, data_dir))
    )
