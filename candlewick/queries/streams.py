"""Reports that run the streaming jobs to completion over a dataset and return their output."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from candlewick.functions.numbers import is_finite
from candlewick.functions.times import since_epoch, utc_date
from candlewick.operators.bars import BAR_KEY
from candlewick.operators.completeness import summarise_by_symbol_day
from candlewick.operators.health import alert, with_heartbeat_status
from candlewick.plans.health import check_health, simulate_heartbeat_readings
from candlewick.queries.common import format_report, create_scratch_warehouse
from candlewick.sources.dataset import read_table
from candlewick.sources.partitioning import small_splits
from candlewick.sources.scratch import materialize
from candlewick.sources.table import Table
from candlewick.sources.warehouse import Warehouse
from candlewick.streaming import counters, monitors
from candlewick.streaming.aggregator import start_aggregator
from candlewick.streaming.compaction import compact_stores
from candlewick.streaming.corrections import start_corrections
from candlewick.streaming.pages import start_page_ingest
from candlewick.streaming.receiver import forwarded_feed, start_receiver_stream
from candlewick.streaming.replay import replay_archive
from candlewick.streaming.watermark import start_watermark_bars

# Default time at which the restart recovery report stops the aggregator, chosen to fall mid-minute.
STOP_AT = datetime(2023, 1, 5, 23, 30, 36)

_TIME_COLUMNS = {"trade_feed": "received_at", "heartbeats": "checked_at"}


def _replay_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    start_job: Callable[[Warehouse], StreamingQuery],
    split_times: Sequence[datetime] | None = None,
    unused: Sequence[str] = (),
) -> Warehouse:
    """Replay table `name` through a job in time order, dropping `unused` columns. Return the scratch warehouse."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    archive = read_table(spark, data_dir, name).drop(*unused)
    replay_archive(
        archive,
        _TIME_COLUMNS[name],
        warehouse.table(name),
        lambda: start_job(warehouse),
        split_times,
    )
    return warehouse


def _read_stream_output(table: Table) -> DataFrame:
    return format_report(table.read().drop("batch_id", "epoch_hour"))


def stream_forward_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frames forwarded by the receiver, unchanged and keyed by symbol."""
    warehouse = create_scratch_warehouse(spark, data_dir, "trade_feed")
    with small_splits(spark):
        start_receiver_stream(warehouse).awaitTermination()
    return _read_stream_output(warehouse.forwarded_frames).drop("received_at", "dt")


def stream_trade_aggregator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aggregator's closed bars. Late trades are excluded, and the final minutes remain open."""
    return _read_stream_output(
        _replay_table(spark, data_dir, "trade_feed", start_aggregator).bronze_bars
    )


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trades that reach the aggregator after their one-minute window has closed."""
    return _read_stream_output(
        _replay_table(spark, data_dir, "trade_feed", start_aggregator).late_trades
    )


def stream_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the aggregator's cumulative counters at the end of each five-minute interval."""
    warehouse = _replay_table(spark, data_dir, "trade_feed", start_aggregator)
    return format_report(counters.stream_metrics(warehouse.stream_counters.read()))


def stream_restart_recovery(
    spark: SparkSession, data_dir: str, stop_at: datetime = STOP_AT
) -> DataFrame:
    """Stop the aggregator at `stop_at`, restart it and return trade totals per symbol and minute.

    Each closed minute's bar and late trades must together account for all of its trades.
    """
    warehouse = _replay_table(
        spark, data_dir, "trade_feed", start_aggregator, [stop_at]
    )
    bars = warehouse.bronze_bars.read().selectExpr(
        *BAR_KEY, "trades AS bar_trades", "0L AS late_count", "volume"
    )
    late_trades = warehouse.late_trades.read().selectExpr(*BAR_KEY, "0L", "1L", "qty")
    totals = (
        bars.union(late_trades)
        .groupBy(*BAR_KEY)
        .agg(
            F.sum("bar_trades").alias("bar_trades"),
            F.sum("late_count").alias("late_count"),
            F.expr("sum(bar_trades + late_count) AS total_trades"),
            F.sum("volume").alias("total_volume"),
        )
    )
    return format_report(totals)


def stream_branch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the receiver, then the aggregator on its output. Return their counters and status at each health check."""

    def start_pipeline(warehouse: Warehouse) -> StreamingQuery:
        start_receiver_stream(
            warehouse, warehouse.trade_feed.read_stream()
        ).awaitTermination()
        return start_aggregator(warehouse, forwarded_feed(warehouse))

    warehouse = _replay_table(spark, data_dir, "trade_feed", start_pipeline)
    readings = materialize(simulate_heartbeat_readings(warehouse, host_id=0))
    warehouse.heartbeats.append(readings)
    check_health(warehouse)
    statuses = with_heartbeat_status(warehouse.heartbeats.read()).withColumn(
        "alert", alert()
    )
    join_keys = ["checked_at", "service"]
    return format_report(
        readings.join(statuses, join_keys),
        *join_keys,
        "records_read",
        "produced",
        "counter",
        "age_s",
        "status",
        "alert",
    )


def _summarise_stores(warehouse: Warehouse) -> DataFrame:
    bars, late_trades = (
        table.read().selectExpr(
            f"'{name}' AS store_name",
            "dt",
            *BAR_KEY,
            f"{volume_col} AS volume",
            "input_file_name() AS file",
        )
        for name, table, volume_col in (
            ("bars", warehouse.bronze_bars, "volume"),
            ("late", warehouse.late_trades, "qty"),
        )
    )
    return (
        bars.union(late_trades)
        .groupBy("store_name", "dt", "symbol")
        .agg(
            F.count("*").alias("row_count"),
            F.min("minute").alias("first_minute"),
            F.max("minute").alias("last_minute"),
            F.sum(F.when(is_finite("volume"), F.col("volume")).otherwise(0)).alias(
                "volume"
            ),
            F.count_distinct("file").alias("files"),
        )
    )


def stream_store_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write bars and late trades in hourly batches and compact them. Return totals and file counts per symbol-day."""
    warehouse = create_scratch_warehouse(spark, data_dir)
    for name in ("bronze_bars", "late_trades"):
        df = read_table(spark, data_dir, name).withColumn(
            "batch_id", F.pmod(since_epoch("HOUR", "minute"), 1 << 32)
        )
        df = df if "dt" in df.columns else df.withColumn("dt", utc_date("minute"))
        setattr(warehouse, name, replace(warehouse.table(name), schema=dict(df.dtypes)))
        warehouse.table(name).append(df, keep_together=["dt", "batch_id", "symbol"])

    join_keys = ["store_name", "dt", "symbol"]
    counts_before = materialize(
        _summarise_stores(warehouse).selectExpr(*join_keys, "files AS files_before")
    )
    compact_stores(warehouse)
    is_finished = (
        F.col("dt") < warehouse.bronze_bars.read().agg(F.max("dt")).scalar()
    ).eqNullSafe(True)
    metric_cols = [
        "row_count",
        "first_minute",
        "last_minute",
        "volume",
        "files_before",
        F.col("files").alias("files_after"),
    ]
    return (
        _summarise_stores(warehouse)
        .join(counts_before, join_keys)
        .select(*join_keys, is_finished.alias("is_compacted"), *metric_cols)
    )


def stream_watermark_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars closed by Spark's built-in watermark. A backlog processed in one batch drops no late trades."""
    warehouse = create_scratch_warehouse(spark, data_dir, "trade_feed")
    with small_splits(spark):
        start_watermark_bars(warehouse).awaitTermination()
    return _read_stream_output(warehouse.watermark_bars)


def stream_corrected_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corrected bars, with redelivered trades deduplicated and late trades applied to their minute."""
    warehouse = create_scratch_warehouse(spark, data_dir, "trade_feed")
    start_corrections(warehouse).awaitTermination()
    return _read_stream_output(warehouse.corrected_bars).drop("dt")


def stream_live_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised for incoming bars that do not match the exchange candles."""
    warehouse = create_scratch_warehouse(spark, data_dir, "bronze_bars", "raw_candles")
    monitors.start_live_reconciliation(warehouse).awaitTermination()
    return _read_stream_output(warehouse.bar_alerts).drop("dt")


def stream_page_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the candle pages into an empty Bronze table and summarise it by symbol-day."""
    warehouse = create_scratch_warehouse(spark, data_dir, "candle_pages")
    start_page_ingest(warehouse).awaitTermination()
    return format_report(summarise_by_symbol_day(warehouse.bronze_candles.read()))


def stream_health_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an event for each service status change, including recoveries."""
    return _read_stream_output(
        _replay_table(
            spark, data_dir, "heartbeats", monitors.start_health_monitor
        ).status_changes
    )


def stream_feed_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when a feed partition received no messages for more than 30 seconds."""
    warehouse = _replay_table(
        spark,
        data_dir,
        "trade_feed",
        monitors.start_silence_monitor,
        unused=["msg_value"],
    )
    return _read_stream_output(warehouse.feed_silences)
