"""Tests that each task sorting rows for a write reads only a few files, regardless of the total file count."""

from candlewick.plans.loads import load_candles
from candlewick.sources.dataset import DATASET_SCHEMAS
from tests.rows import NOW, candle, frame, values


def export_one_file_per_candle(spark, output_dir, table_name):
    candles_df = frame(spark, DATASET_SCHEMAS[table_name], map(candle, range(48)))
    candles_df.write.option("maxRecordsPerFile", 1).parquet(
        str(output_dir / f"{table_name}.parquet")
    )


def count_rows_per_file(table):
    return values(
        table.read().selectExpr("input_file_name() AS file").groupBy("file").count(),
        "count",
    )


def test_restore_uses_small_input_splits(spark, warehouse, tmp_path):
    export_one_file_per_candle(spark, tmp_path, "raw_candles")
    row_counts = count_rows_per_file(
        warehouse.restore(str(tmp_path), "raw_candles").raw_candles
    )
    assert sum(row_counts) == 48 and max(row_counts) <= 4


def test_forced_load_uses_small_input_splits(spark, warehouse, tmp_path):
    export_one_file_per_candle(spark, tmp_path, "bronze_candles")
    load_candles(
        warehouse.attach(str(tmp_path), "bronze_candles"),
        NOW,
        force=True,
        allow_partial=True,
    )
    row_counts = count_rows_per_file(warehouse.raw_candles)
    assert sum(row_counts) == 48 and max(row_counts) <= 4
