"""A dataset is a directory of exported tables, each a Parquet file or directory named `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

from candlewick.sources import schemas
from candlewick.sources.table import Table

DATASET_SCHEMAS = {
    "trade_feed": schemas.TRADE_FEED,
    "candle_pages": schemas.CANDLE_PAGES,
    "symbol_responses": schemas.SYMBOL_RESPONSES,
    "symbol_universe": schemas.SYMBOL_UNIVERSE,
    "heartbeats": schemas.HEARTBEATS,
    "bronze_candles": schemas.TEXT_CANDLES,
    "bronze_bars": schemas.FLOAT_BARS,
    "late_trades": schemas.FLOAT_LATE_TRADES,
    "raw_candles": schemas.RAW_CANDLES,
    "raw_bars": schemas.RAW_BARS,
    "symbol_snapshots": schemas.SYMBOL_SNAPSHOTS,
}

# These tables exist only once the aggregator has run, and are read as empty if missing.
OPTIONAL_TABLES = ("bronze_bars", "late_trades")


def dataset_table(spark: SparkSession, data_dir: str, name: str) -> Table:
    """Return the read-only table `name` from the dataset in `data_dir`."""
    path = f"{str(data_dir).rstrip('/')}/{name}.parquet"
    return Table(
        spark,
        path,
        DATASET_SCHEMAS[name],
        required=name not in OPTIONAL_TABLES,
        read_only=True,
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all rows of the table `name` from the dataset in `data_dir`."""
    return dataset_table(spark, data_dir, name).read()
