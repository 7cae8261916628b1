"""Helpers for comparing a Spark report with its reference SQL on the same dataset."""

from importlib import import_module
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa

from candlewick.queries import sql
from candlewick.sources.dataset import DATASET_SCHEMAS


def run_sql(data_dir: Path, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in DATASET_SCHEMAS:
            path = data_dir / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles use a relative tolerance of 1e-9."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in actual.schema
        if field.type != pa.float64()
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.schema.names:
        if actual[name].type == pa.float64():
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name].to_numpy(),
                expected[name].to_numpy(),
                rtol=1e-9,
                err_msg=name,
            )
        else:
            assert actual[name].equals(expected[name]), name


def assert_report_matches_sql(spark, data_dir: Path, name: str) -> pa.Table:
    report = getattr(
        import_module(f"candlewick.queries.{sql.get_report_module(name)}"), name
    )
    actual = report(spark, str(data_dir)).toArrow()
    assert_same_rows(actual, run_sql(data_dir, sql.read_statement(name)))
    return actual
