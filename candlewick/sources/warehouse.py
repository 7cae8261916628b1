"""Table definitions and storage layout of the warehouse."""

from dataclasses import replace
from functools import partial

from pyspark.sql import SparkSession

from candlewick.session import run_in_parallel
from candlewick.sources import schemas
from candlewick.sources.dataset import dataset_table
from candlewick.sources.partitioning import has_few_splits
from candlewick.sources.table import Table


class Warehouse:
    """A catalog of all tables under one root folder, on any file system that Spark can access.

    Bronze tables are partitioned by date, and each sorted file holds complete groups of symbols.
    `symbol_folders` partitions by both date and symbol (`dt=.../symbol=...`) instead. That suits a few
    dozen trading pairs; with thousands, one file per symbol and day creates too many small files.
    """

    def __init__(self, spark: SparkSession, root: str, symbol_folders: bool = False):
        self.spark = spark
        self.root = str(root).rstrip("/")
        bronze_partition_cols = ("dt", "symbol") if symbol_folders else ("dt",)

        def define_landing_table(name: str, schema: schemas.Schema) -> Table:
            return Table(spark, f"{self.root}/landing/{name}", schema, required=True)

        def define_table(
            path: str, schema: schemas.Schema, *partition_by: str
        ) -> Table:
            return Table(spark, f"{self.root}/{path}", schema, partition_by)

        def define_offset_sharded_table(
            path: str, schema: schemas.Schema, *partition_by: str
        ) -> Table:
            return replace(
                define_table(path, schema, *partition_by), shard_by="msg_offset"
            )

        self.trade_feed = define_landing_table("trade_feed", schemas.TRADE_FEED)
        self.candle_pages = define_landing_table("candle_pages", schemas.CANDLE_PAGES)
        self.symbol_responses = define_landing_table(
            "symbol_responses", schemas.SYMBOL_RESPONSES
        )
        self.symbol_universe = define_landing_table(
            "symbol_universe", schemas.SYMBOL_UNIVERSE
        )
        self.heartbeats = define_landing_table("heartbeats", schemas.HEARTBEATS)

        candles_table = define_table(
            "bronze/candles", schemas.BRONZE_CANDLES, *bronze_partition_cols
        )
        self.bronze_candles = replace(candles_table, shard_folders=not symbol_folders)
        self.bronze_listings = define_table(
            "bronze/listings", schemas.BRONZE_LISTINGS, "snapshot_date"
        )
        self.bronze_bars = define_table(
            "bronze/bars", schemas.BRONZE_BARS, *bronze_partition_cols, "batch_id"
        )
        self.late_trades = define_table(
            "bronze/late_trades",
            schemas.LATE_TRADES,
            *bronze_partition_cols,
            "batch_id",
        )
        self.watermark_bars = define_table(
            "bronze/watermark_bars", schemas.BARS, *bronze_partition_cols
        )
        self.forwarded_frames = define_table(
            "bronze/forwarded_frames", schemas.FORWARDED_FRAMES, "dt", "batch_id"
        )
        self.trade_ledger = define_offset_sharded_table(
            "bronze/trade_ledger", schemas.TRADE_LEDGER, "epoch_hour", "batch_id"
        )
        self.quarantine = define_offset_sharded_table(
            "bronze/quarantine", schemas.QUARANTINE, "dt"
        )
        self.stream_quarantine = define_offset_sharded_table(
            "bronze/stream_quarantine", schemas.STREAM_QUARANTINE, "dt", "batch_id"
        )

        self.raw_candles = define_table("raw/candles", schemas.RAW_CANDLES, "dt")
        self.raw_bars = define_table("raw/bars", schemas.RAW_BARS, "dt")
        self.symbol_snapshots = define_table(
            "raw/symbol_snapshots", schemas.SYMBOL_SNAPSHOTS, "snapshot_date"
        )

        self.symbol_history = define_table(
            "marts/symbol_history", schemas.SYMBOL_HISTORY, "opened_month"
        )
        self.dim_date = define_table("marts/dim_date", schemas.DIM_DATE)
        self.dim_time = define_table("marts/dim_time", schemas.DIM_TIME)
        self.dim_symbol = define_table("marts/dim_symbol", schemas.DIM_SYMBOL)
        self.fact_ohlcv_1m = define_table(
            "marts/fact_ohlcv_1m", schemas.FACT, "date_key"
        )
        self.layer_reconciliation = define_table(
            "marts/layer_reconciliation", schemas.LAYER_RECONCILIATION, "dt"
        )
        self.stream_coverage = define_table(
            "marts/stream_coverage", schemas.STREAM_COVERAGE, "dt"
        )
        self.symbol_days = define_table("marts/symbol_days", schemas.SYMBOL_DAYS, "dt")
        self.serving_candles = define_table(
            "marts/serving_candles", schemas.SERVING_CANDLES, "dt"
        )
        self.repaired_bars = define_table(
            "marts/repaired_bars", schemas.REPAIRED_BARS, "dt"
        )
        corrected_table = define_table(
            "marts/corrected_bars", schemas.CORRECTED_BARS, "epoch_hour"
        )
        self.corrected_bars = replace(corrected_table, shard_folders=True)

        self.ingest_register = define_table(
            "ops/ingest_register", schemas.INGEST_REGISTER, "dt"
        )
        self.untradable_symbols = define_table(
            "ops/untradable_symbols", schemas.UNTRADABLE_SYMBOLS
        )
        self.bronze_repairs = define_table("ops/bronze_repairs", schemas.BRONZE_REPAIRS)
        self.fact_basis = define_table("ops/fact_basis", schemas.FACT_BASIS)
        self.check_results = define_table("ops/check_results", schemas.CHECK_RESULTS)
        self.table_inventory = define_table(
            "ops/table_inventory", schemas.TABLE_INVENTORY
        )
        self.stream_counters = define_table(
            "ops/stream_counters", schemas.STREAM_COUNTERS, "dt", "batch_id"
        )
        self.receiver_counters = define_table(
            "ops/receiver_counters", schemas.RECEIVER_COUNTERS, "dt", "batch_id"
        )
        self.health_alerts = define_table(
            "ops/health_alerts", schemas.HEALTH_ALERTS, "dt"
        )
        self.status_changes = define_table(
            "ops/status_changes", schemas.STATUS_CHANGES, "batch_id"
        )
        self.feed_silences = define_table(
            "ops/feed_silences", schemas.FEED_SILENCES, "batch_id"
        )
        self.bar_alerts = define_table(
            "ops/bar_alerts", schemas.BAR_ALERTS, "dt", "batch_id"
        )

    def table(self, name: str) -> Table:
        """Look up a table by its attribute name."""
        return getattr(self, name)

    def checkpoint(self, job: str) -> str:
        """Return a streaming job's checkpoint path. The checkpoint must be kept with the job's output tables."""
        return f"{self.root}/checkpoints/{job}"

    def attach(self, data_dir: str, *table_names: str) -> "Warehouse":
        """Read the named tables in place from a dataset, instead of from the warehouse folder."""
        for name in table_names:
            setattr(self, name, dataset_table(self.spark, data_dir, name))
        return self

    def restore(self, data_dir: str, *table_names: str) -> "Warehouse":
        """Overwrite the named Bronze or raw tables with copies from a dataset. Missing columns are set to null."""

        def copy_table(name: str) -> None:
            target = self.table(name)
            source = replace(
                dataset_table(self.spark, data_dir, name), schema=target.schema
            )
            df = source.read()
            target.overwrite(
                df,
                rebalance=has_few_splits(df)
                or source.mixes_dates(target.partition_by[0]),
            )

        run_in_parallel(
            self.spark, *[partial(copy_table, name) for name in table_names]
        )
        return self
