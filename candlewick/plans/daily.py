"""The daily warehouse run: load all pending data, then build and validate every mart."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame

from candlewick.plans.loads import DateOutcome, load_bars, load_candles, load_snapshots
from candlewick.plans.marts import TableOutcome, build_marts
from candlewick.plans.star import STAGING_VIEW, RefreshMode
from candlewick.session import run_in_parallel
from candlewick.sources.changes import (
    DateMetadataStore,
    date_states,
    digest,
    get_state_digests,
)
from candlewick.sources.warehouse import Warehouse


@dataclass(frozen=True)
class DailyReport:
    """Load outcomes per raw table, build outcomes per table, and the tables that failed a blocking check."""

    loads: dict[str, list[DateOutcome]]
    tables: dict[str, TableOutcome]
    failed: list[str]


def _load_changed_dates(
    checkpoint: DateMetadataStore,
    versions: Mapping[date, str],
    load_fn: Callable[..., list[DateOutcome]],
    redo: Sequence[date],
) -> list[DateOutcome]:
    """Load dates in `redo` or whose source version differs from `checkpoint`. Unloaded dates are retried next run."""
    pending_dates = sorted({*checkpoint.differing(versions), *redo} & versions.keys())
    checkpoint.save(checkpoint.values | dict.fromkeys(pending_dates, "unfinished"))
    outcomes = load_fn(dates=pending_dates) if pending_dates else []
    loaded_versions = {
        outcome.day: versions[outcome.day]
        for outcome in outcomes
        if outcome.status == "loaded"
    }
    checkpoint.save(checkpoint.values | loaded_versions)
    return outcomes


def run_daily(
    warehouse: Warehouse,
    run_time: datetime,
    *,
    dates: Sequence[date] | None = None,
    refresh: RefreshMode = RefreshMode.DATES,
    strict: bool = False,
    merge_history: bool = False,
    by_register: bool = False,
    inventory: bool = True,
) -> DailyReport:
    """Load, reconcile and validate every date whose input has changed, however old. Always reprocess `dates`.

    The three loads are independent. The exchange only serves its current listing, so the metadata is
    captured even if the candle load is a no-op or fails. The marts are built even when nothing
    new was loaded. Every step overwrites its previous output, so an interrupted run can safely be restarted.

    Candle dates loaded by this job are reloaded when their Bronze data changes; other existing dates are skipped.
    With `by_register`, the ingest register determines which dates are complete. The `inventory` of table sizes is the
    only step that scans a column across the full history.
    """
    redo = dates or ()

    def open_checkpoint(table_name: str) -> DateMetadataStore:
        checkpoint = DateMetadataStore(warehouse, f"inputs_of_{table_name}")
        if not warehouse.table(table_name).exists():
            checkpoint.save({})
        return checkpoint

    def load_changed_candles() -> list[DateOutcome]:
        checkpoint = open_checkpoint("raw_candles")
        raw_states = date_states(warehouse, "raw_candles")
        checkpoint.save(
            {
                day: version
                for day, version in checkpoint.values.items()
                if day in raw_states
            }
        )
        bronze_digests = get_state_digests(date_states(warehouse, "bronze_candles"))
        versions = {
            day: version
            for day, version in bronze_digests.items()
            if day in checkpoint.values or day not in raw_states
        }
        options = {
            "force": True,
            "by_register": by_register,
            "any_stamp": refresh != RefreshMode.KEYS,
        }
        return _load_changed_dates(
            checkpoint,
            versions,
            partial(load_candles, warehouse, run_time, **options),
            redo,
        )

    def load_changed_snapshots() -> list[DateOutcome]:
        (universe_digest,) = (
            warehouse.symbol_universe.read()
            .agg(digest(warehouse.symbol_universe))
            .first()
        )
        response_digests = get_state_digests(
            date_states(warehouse, "symbol_responses", "snapshot_date")
        )
        versions = {
            day: f"{version} {universe_digest}"
            for day, version in response_digests.items()
        }
        checkpoint = open_checkpoint("symbol_snapshots")
        return _load_changed_dates(
            checkpoint, versions, partial(load_snapshots, warehouse, run_time), redo
        )

    def load_changed_bars() -> list[DateOutcome]:
        checkpoint = open_checkpoint("raw_bars")
        versions = get_state_digests(date_states(warehouse, "bronze_bars"))
        return _load_changed_dates(
            checkpoint, versions, partial(load_bars, warehouse, run_time), redo
        )

    loaders = {
        "raw_candles": load_changed_candles,
        "symbol_snapshots": load_changed_snapshots,
        "raw_bars": load_changed_bars,
    }
    load_outcomes = dict(
        zip(loaders, run_in_parallel(warehouse.spark, *loaders.values()), strict=True)
    )
    merge_at = run_time if merge_history else None
    tables = build_marts(
        warehouse, dates=dates, refresh=refresh, strict=strict, merge_at=merge_at
    )
    if inventory:
        inventory_dfs = [
            _inventory_row(warehouse, outcome)
            for name, outcome in tables.items()
            if name != STAGING_VIEW
        ]
        warehouse.table_inventory.overwrite(reduce(DataFrame.union, inventory_dfs))
    return DailyReport(
        load_outcomes,
        tables,
        [name for name, outcome in tables.items() if name in outcome.blockers(strict)],
    )


def _inventory_row(warehouse: Warehouse, outcome: TableOutcome) -> DataFrame:
    """Return a table's row and symbol counts. Both are null for a blocked table, even if an earlier run wrote data."""
    table = warehouse.table(outcome.name)
    if not outcome.is_built:
        df = warehouse.spark.range(1, numPartitions=1)
        row_count_expr = "NULL"
        symbol_count_expr = "NULL"
    else:
        df, row_count_expr = table.read(), "count(*)"
        symbol_count_expr = (
            "count(DISTINCT symbol)" if "symbol" in table.schema else "NULL"
        )
    return df.selectExpr(
        f"'{outcome.name}' AS table_name",
        f"{outcome.is_built} AS is_built",
        f"{row_count_expr} AS row_count",
        f"{symbol_count_expr} AS symbols",
    )
