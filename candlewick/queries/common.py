"""Shared helpers for reports."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from candlewick.sources.dataset import read_table
from candlewick.sources.scratch import create_scratch_folder
from candlewick.sources.warehouse import Warehouse

# Default as-of timestamp for time-dependent reports.
AS_OF = datetime(2023, 1, 6, 12)


def read_tables(
    spark: SparkSession, data_dir: str, *table_names: str
) -> list[DataFrame]:
    """Read the named tables from a dataset."""
    return [read_table(spark, data_dir, name) for name in table_names]


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str, *attached_tables: str
) -> Warehouse:
    """Create an empty warehouse in shared scratch space that reads `attached_tables` from the dataset."""
    return Warehouse(spark, create_scratch_folder(spark)).attach(
        data_dir, *attached_tables
    )


def format_report(df: DataFrame, *columns: str) -> DataFrame:
    """Select `columns` (all by default), casting decimals to double and ints to bigint.

    Decimals are converted only in this final step, to preserve precision upstream.
    """
    dtypes = dict(df.dtypes)

    def build_cast_expr(name: str) -> str:
        target_type = (
            "double"
            if dtypes[name].startswith("decimal")
            else "bigint" if dtypes[name] == "int" else dtypes[name]
        )
        return f"CAST(`{name}` AS {target_type}) AS `{name}`"

    return df.selectExpr(*map(build_cast_expr, columns or dtypes))
