from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException, NumberFormatException

from candlewick.sources.dataset import dataset_table, read_table
from candlewick.sources.partitioning import spread
from candlewick.sources.schemas import RAW_CANDLES
from candlewick.sources.scratch import materialize, create_scratch_folder
from candlewick.sources.table import Table
from candlewick.sources.warehouse import Warehouse
from tests.rows import DAY, candle, frame, overwrite_table, values


def test_materialize_writes_under_checkpoint_dir(spark):
    (path,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(cluster_session)


def test_required_inputs_must_exist_and_datasets_are_read_only(spark, tmp_path):
    with pytest.raises(AnalysisException):
        read_table(spark, str(tmp_path), "raw_candles")
    optional_table = dataset_table(spark, str(tmp_path), "bronze_bars")
    assert optional_table.read().isEmpty()
    with pytest.raises(PermissionError):
        optional_table.overwrite(optional_table.empty())


def test_failed_or_empty_write_preserves_existing_partition(spark, warehouse):
    overwrite_table(warehouse.raw_candles, [candle()])
    invalid_df = materialize(
        frame(
            spark,
            RAW_CANDLES | {"close": "string"},
            [candle(1), candle(2, close="oops")],
        )
    )
    with pytest.raises(NumberFormatException):
        warehouse.raw_candles.replace_partitions(invalid_df, rebalance=False)
    warehouse.raw_candles.replace_partitions(warehouse.raw_candles.empty())
    assert values(warehouse.raw_candles.read(), "close") == [11]


def test_upsert_recovers_from_interrupted_swap_without_data_loss(
    spark, warehouse, monkeypatch
):
    def clear_partition_and_fail(table, df):
        table.partition(DAY).clear()
        raise InterruptedError

    table = warehouse.raw_candles
    updates_df = frame(spark, RAW_CANDLES, [candle(1, close=12)])
    overwrite_table(table, [candle(0), candle(1)])
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Table, "replace_partitions", clear_partition_and_fail)
        table.upsert(updates_df, ["symbol", "minute"])
    assert table.read().isEmpty()
    table.upsert(updates_df, ["symbol", "minute"])
    assert values(table.read(), "close") == [11, 12]


def test_symbol_folders_use_hive_style_partitioning(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path), symbol_folders=True).bronze_candles
    overwrite_table(table, [candle(0, "007")])
    assert (Path(table.path) / f"dt={DAY}" / "symbol=007").is_dir()
    assert values(table.read_partitions([DAY]), "dt", "symbol") == [(DAY, "007")]


def test_restoring_shuffled_export_avoids_small_files(spark, warehouse, tmp_path):
    export_df = frame(
        spark,
        RAW_CANDLES,
        [candle(1440 * offset + n) for offset in range(20) for n in range(30)],
    )
    export_df.repartition(8).write.parquet(str(tmp_path / "raw_candles.parquet"))
    assert (
        len(
            warehouse.restore(str(tmp_path), "raw_candles")
            .raw_candles.read()
            .inputFiles()
        )
        == 20
    )


def test_spread_repartitions_only_inputs_with_few_partitions(spark):
    single_partition_df = spark.range(10, numPartitions=1)
    many_partitions_df = spark.range(10, numPartitions=64)
    assert (
        spread(single_partition_df, "id").rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    assert spread(many_partitions_df, "id") is many_partitions_df
