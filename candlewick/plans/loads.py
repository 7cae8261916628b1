"""Load Bronze data into the raw tables.

Every load validates a date and then overwrites its whole partition, so source deletions are
propagated and loads are idempotent. A run with nothing to load succeeds.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime

from pyspark.sql import DataFrame, Row

from candlewick.functions.times import as_utc
from candlewick.operators.calendar import distinct_dates, date_filter
from candlewick.operators.completeness import count_symbols_per_date
from candlewick.operators.listings import flatten_listings, build_universe_snapshots
from candlewick.operators.loading import cast_to_raw_schema
from candlewick.plans.star import get_fact_watermark
from candlewick.quality.gates import bar_gate, candle_gate, snapshot_gate
from candlewick.sources.partitioning import small_splits, spread
from candlewick.sources.scratch import materialize
from candlewick.sources.table import MAX_DATES_PER_TASK, Table
from candlewick.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

QualityGate = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True, order=True)
class DateOutcome:
    """The load outcome for one date: 'loaded', 'rejected', 'incomplete', 'unfinished' or 'failed'."""

    day: date
    status: str
    rows: int | None = None
    symbols: int | None = None

    def __str__(self) -> str:
        counts = {"symbols": self.symbols, "rows": self.rows}
        return ", ".join(
            [
                f"{self.day} {self.status}",
                *(f"{n} {unit}" for unit, n in counts.items() if n is not None),
            ]
        )


def _load_accepted_dates(
    bronze_df: DataFrame,
    quality_gate: QualityGate,
    target: Table,
    loaded_at: datetime,
    rebalance: bool = True,
) -> list[DateOutcome]:
    """Overwrite `target` partitions with the Bronze dates that pass `quality_gate`. An overflow fails only its date."""

    def get_status(result: Row) -> str:
        return (
            "rejected"
            if not result.is_accepted
            else "failed" if result.overflows else "loaded"
        )

    (partition_col,) = target.partition_by
    with small_splits(target.spark):
        gate_results = quality_gate(bronze_df).collect()
    outcomes = [
        DateOutcome(result[partition_col], get_status(result), result.row_count)
        for result in gate_results
    ]
    accepted_dates = [outcome.day for outcome in outcomes if outcome.status == "loaded"]
    if accepted_dates:
        raw_df = cast_to_raw_schema(
            bronze_df.filter(date_filter(partition_col, accepted_dates)),
            target.schema,
            loaded_at,
        )
        target.replace_partitions(raw_df, rebalance)
    return outcomes


def _log_outcomes(dataset_name: str, outcomes: list[DateOutcome]) -> list[DateOutcome]:
    for outcome in sorted(outcomes):
        level = logging.INFO if outcome.status == "loaded" else logging.WARNING
        log.log(level, "%s of %s", dataset_name, outcome)
    return sorted(outcomes)


def load_candles(
    warehouse: Warehouse,
    loaded_at: datetime,
    *,
    force: bool = False,
    allow_partial: bool = False,
    by_register: bool = False,
    dates: Sequence[date] | None = None,
    any_stamp: bool = False,
) -> list[DateOutcome]:
    """Load the Bronze dates that have every tracked symbol and are not loaded yet.

    `force` also reloads existing dates, and `allow_partial` also accepts dates with missing symbols. `by_register`
    instead selects dates that passed ingest validation after they ended, so a halted symbol does not block a load.

    A fact table that detects new rows by load time would miss a `loaded_at` at or before its watermark. Such
    a load raises `ValueError` unless `any_stamp` is set.
    """
    bronze_df = warehouse.bronze_candles.read_dates(dates)
    if not force:
        bronze_df = bronze_df.filter(
            ~date_filter("dt", distinct_dates(warehouse.raw_candles.read_dates(dates)))
        )
    symbol_counts = dict(count_symbols_per_date(bronze_df).collect())
    if by_register:
        passed_dates = distinct_dates(
            warehouse.ingest_register.read_dates(symbol_counts).filter(
                "status = 'passed' AND was_over"
            )
        )
        today = as_utc(loaded_at).date()
        skip_reasons = {
            day: "incomplete" if day < today else "unfinished"
            for day in symbol_counts
            if day not in passed_dates
        }
    else:
        expected_count = (
            None if allow_partial else warehouse.symbol_universe.read().count()
        )
        skip_reasons = {
            day: "incomplete"
            for day, count in symbol_counts.items()
            if not allow_partial and count != expected_count
        }
    skip_reasons |= {
        day: "unfinished"
        for day in warehouse.bronze_candles.dates_in_swap()
        if day in symbol_counts
    }
    pending_dates = [day for day in symbol_counts if day not in skip_reasons]
    if (
        pending_dates
        and not any_stamp
        and (watermark := get_fact_watermark(warehouse))
        and as_utc(loaded_at) <= watermark
    ):
        raise ValueError(
            f"cannot load at {loaded_at}: the fact already holds a load at {watermark}"
        )

    candles_df = spread(
        bronze_df.filter(date_filter("dt", pending_dates)), "dt", "symbol"
    )
    rebalance = (
        len(pending_dates) > MAX_DATES_PER_TASK
        and warehouse.bronze_candles.mixes_dates()
    )
    outcomes = _load_accepted_dates(
        candles_df, candle_gate, warehouse.raw_candles, loaded_at, rebalance
    )
    outcomes += [DateOutcome(day, reason) for day, reason in skip_reasons.items()]
    return _log_outcomes(
        "candles",
        [replace(outcome, symbols=symbol_counts[outcome.day]) for outcome in outcomes],
    )


def load_bars(
    warehouse: Warehouse, loaded_at: datetime, dates: Sequence[date] | None = None
) -> list[DateOutcome]:
    """Load the aggregator's bars, for all Bronze dates by default. A partial or missing day is not an error."""
    swapping_dates = warehouse.bronze_bars.dates_in_swap()
    bronze_df = warehouse.bronze_bars.read_dates(dates).filter(
        ~date_filter("dt", swapping_dates)
    )
    unfinished_outcomes = [
        DateOutcome(day, "unfinished")
        for day in swapping_dates
        if dates is None or day in dates
    ]
    return _log_outcomes(
        "bars",
        _load_accepted_dates(bronze_df, bar_gate, warehouse.raw_bars, loaded_at)
        + unfinished_outcomes,
    )


def load_snapshots(
    warehouse: Warehouse, loaded_at: datetime, dates: Sequence[date] | None = None
) -> list[DateOutcome]:
    """Write each date's listing snapshot of the tracked symbols to Bronze, as strings, and to the raw table.

    A date whose responses contain no usable listing fails, rather than recording every symbol as delisted.
    """
    responses_df = warehouse.symbol_responses.read_dates(dates, "snapshot_date")
    snapshots_df = materialize(
        build_universe_snapshots(
            warehouse.symbol_universe.read(), flatten_listings(responses_df)
        )
    )
    warehouse.bronze_listings.replace_partitions(snapshots_df)

    outcomes = _load_accepted_dates(
        snapshots_df, snapshot_gate, warehouse.symbol_snapshots, loaded_at
    )
    snapshot_dates = {outcome.day for outcome in outcomes}
    expected_dates = (
        distinct_dates(responses_df, "snapshot_date") if dates is None else dates
    )
    outcomes += [
        DateOutcome(day, "failed")
        for day in expected_dates
        if day not in snapshot_dates
    ]
    return _log_outcomes("listing", outcomes)
