"""Maintain the SCD Type 2 symbol history, by full rebuild or by merging one snapshot at a time."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.times import as_utc
from candlewick.operators.history import (
    VERSION_KEY,
    compute_scd2_changes,
    symbol_history,
)
from candlewick.operators.listings import get_latest_snapshot
from candlewick.sources.warehouse import Warehouse


def _with_opened_month(versions_df: DataFrame) -> DataFrame:
    return versions_df.withColumn(
        "opened_month", F.expr("trunc(CAST(valid_from AS date), 'month')")
    )


def rebuild_history(
    warehouse: Warehouse, snapshots_df: DataFrame | None = None
) -> None:
    """Rebuild the history from `snapshots_df`, which defaults to all stored snapshots."""
    if snapshots_df is None:
        snapshots_df = warehouse.symbol_snapshots.read()
    warehouse.symbol_history.overwrite(_with_opened_month(symbol_history(snapshots_df)))


def merge_history(warehouse: Warehouse, run_time: datetime) -> None:
    """Merge the latest snapshot into the history, closing and opening versions at `run_time`.

    The first run creates the history, and reruns are idempotent.
    """
    warehouse.symbol_history.recover()
    history_df = warehouse.symbol_history.read()
    (last_changed_at,) = history_df.agg(
        F.max(F.greatest("valid_from", "valid_to"))
    ).first()
    if last_changed_at and as_utc(run_time) < last_changed_at:
        raise ValueError(
            f"cannot merge at {run_time}: the history already has a change at {last_changed_at}"
        )
    changes_df = compute_scd2_changes(
        history_df, get_latest_snapshot(warehouse.symbol_snapshots.read()), run_time
    )
    warehouse.symbol_history.upsert(_with_opened_month(changes_df), VERSION_KEY)
