"""Build the marts in dependency order, validating each table before building its downstream tables."""

import logging
from collections import Counter, defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.operators.calendar import date_number
from candlewick.operators.star import staging_candles
from candlewick.plans import audit, history, star
from candlewick.plans.layers import LayerStates, find_partitions_for_days
from candlewick.quality.checks import count_violations, count_violations_by_date
from candlewick.quality.suite import CHECKS
from candlewick.session import run_in_parallel
from candlewick.sources.changes import (
    DateMetadataStore,
    get_state_digests,
    get_file_digests,
)
from candlewick.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

_DATE_COLUMNS = {
    **dict.fromkeys(
        (
            "raw_candles",
            "raw_bars",
            star.STAGING_VIEW,
            "layer_reconciliation",
            "stream_coverage",
        ),
        "dt",
    ),
    "fact_ohlcv_1m": "date_key",
}
_CROSS_DATE_CHECKS = {"symbol_minute_repeated", "minute_in_several_dates"}


@dataclass(frozen=True)
class Model:
    """A table with its upstream dependencies and build function. Raw tables are validated but not built."""

    name: str
    inputs: tuple[str, ...] = ()
    build: Callable[[Warehouse], None] | None = None


@dataclass(frozen=True)
class TableOutcome:
    """A table's violation counts per check, or the failed upstream tables that blocked its build."""

    name: str
    violations: dict[str, int] = field(default_factory=dict)
    blocked_by: tuple[str, ...] = ()

    @property
    def is_built(self) -> bool:
        return not self.blocked_by

    def blockers(self, strict: bool) -> tuple[str, ...]:
        """Return the failed tables that block builds downstream of this table."""
        failed = any(
            self.violations.get(check.name)
            for check in CHECKS[self.name]
            if strict or check.blocking
        )
        return (self.name,) if failed else self.blocked_by

    def check_results(self) -> list[dict[str, object]]:
        """Return one record per declared check: 'passed', 'failed', or 'skipped' if the table was blocked."""
        return [
            {
                "table_name": self.name,
                "check_name": check.name,
                "kind": check.kind,
                "status": (
                    "skipped"
                    if self.blocked_by
                    else "failed" if self.violations[check.name] else "passed"
                ),
                "violations": self.violations.get(check.name),
                "blocked_by": ",".join(self.blocked_by) or None,
            }
            for check in CHECKS[self.name]
        ]


def _get_build_stages(
    layers: LayerStates,
    refresh: star.RefreshMode,
    merge_at: datetime | None,
    redo: Sequence[date],
) -> list[list[Model]]:
    """Return the models grouped into ordered stages. Models within a stage are independent of each other."""
    build_history = (
        partial(history.merge_history, run_time=merge_at)
        if merge_at
        else history.rebuild_history
    )
    incremental_kwargs = {"layers": layers, "redo": redo}

    def build_staging(warehouse: Warehouse) -> None:
        star.create_staging_view(warehouse)
        star.summarise_symbol_days(warehouse, **incremental_kwargs)

    return [
        [
            Model("raw_candles"),
            Model("raw_bars"),
            Model("symbol_snapshots"),
            Model("dim_time", (), star.build_dim_time),
        ],
        [
            Model(star.STAGING_VIEW, ("raw_candles",), build_staging),
            Model("symbol_history", ("symbol_snapshots",), build_history),
            Model(
                "layer_reconciliation",
                ("raw_candles", "raw_bars"),
                partial(audit.refresh_reconciliation, **incremental_kwargs),
            ),
            Model(
                "stream_coverage",
                ("raw_candles", "raw_bars"),
                partial(audit.refresh_coverage, **incremental_kwargs),
            ),
        ],
        [
            Model(
                "dim_date",
                (star.STAGING_VIEW,),
                partial(star.build_dim_date, source="symbol_days"),
            ),
            Model(
                "dim_symbol",
                (star.STAGING_VIEW, "symbol_history"),
                partial(star.build_dim_symbol, source="symbol_days"),
            ),
        ],
        [
            Model(
                "fact_ohlcv_1m",
                (star.STAGING_VIEW, "dim_date", "dim_time", "dim_symbol"),
                partial(
                    star.refresh_changed_fact, refresh=refresh, **incremental_kwargs
                ),
            )
        ],
    ]


def _get_date_versions(
    warehouse: Warehouse, table_name: str, layers: LayerStates
) -> dict[date, str]:
    """Return a version string per date that changes whenever the table's check results for that date could change."""
    if table_name in ("raw_candles", star.STAGING_VIEW, "raw_bars"):
        return get_state_digests(
            layers.bars if table_name == "raw_bars" else layers.candles
        )
    digests = get_file_digests(warehouse.table(table_name))
    # The latest date is exempt from the completeness check, so tag it to force a recheck once a later date arrives.
    return digests | {day: f"{digests[day]} newest" for day in sorted(digests)[-1:]}


def check_table(
    warehouse: Warehouse,
    name: str,
    layers: LayerStates | None = None,
    redo: Sequence[date] = (),
) -> TableOutcome:
    """Count violations for each check declared on a table and log the failures.

    If `layers` is given, validation is incremental: changed dates are read and the rest reuse cached results.
    """

    def read(table: str, dates: Sequence[date] | None = None) -> DataFrame:
        if table == star.STAGING_VIEW:
            return staging_candles(read("raw_candles", dates))
        if table == "fact_ohlcv_1m" and dates is not None:
            return warehouse.fact_ohlcv_1m.read_partitions(map(date_number, dates))
        return warehouse.table(table).read_dates(dates)

    if layers is None or name not in _DATE_COLUMNS:
        violations = count_violations(name, CHECKS[name], read)
    else:
        cache = DateMetadataStore(warehouse, f"checks_of_{name}")
        versions = _get_date_versions(warehouse, name, layers)
        stale_dates = {
            day
            for day, version in versions.items()
            if day in redo or cache.values.get(day, [None])[0] != version
        }
        # Cross-date duplicates can only involve partitions with misdated rows and the dates those rows belong to.
        # The completeness check also needs the latest date.
        if stale_dates:
            misdated_partitions = [
                day for day, state in layers.candles.items() if state.days != [str(day)]
            ]
            dates_with_duplicates = [
                day
                for day, (_, counts) in cache.values.items()
                if not _CROSS_DATE_CHECKS.isdisjoint(counts)
            ]
            stale_dates |= {
                max(versions),
                *dates_with_duplicates,
                *find_partitions_for_days(
                    layers.candles, layers.candle_days(misdated_partitions)
                ),
            }
        counts_by_date = defaultdict(
            dict,
            {
                day: counts
                for day, (_, counts) in cache.values.items()
                if day not in stale_dates
            },
        )
        for check, day, count in count_violations_by_date(
            read(name, stale_dates), CHECKS[name], read, F.col(_DATE_COLUMNS[name])
        ):
            counts_by_date[day and date.fromisoformat(str(day))][check] = count
        cache.save(
            {day: [version, counts_by_date[day]] for day, version in versions.items()}
        )
        totals = sum(
            (Counter(counts_by_date[day]) for day in (None, *versions)), Counter()
        )
        violations = {check.name: totals[check.name] for check in CHECKS[name]}
    for check, count in violations.items():
        if count:
            log.warning("%s fails %s with %d violations", name, check, count)
    return TableOutcome(name, violations)


def build_marts(
    warehouse: Warehouse,
    *,
    dates: Sequence[date] | None = None,
    refresh: star.RefreshMode = star.RefreshMode.DATES,
    strict: bool = False,
    merge_at: datetime | None = None,
) -> dict[str, TableOutcome]:
    """Build and validate all marts from the raw tables, and store the result of every check.

    If a table fails a blocking check, its downstream tables are skipped so that bad data cannot propagate
    undetected. With `strict`, every check is blocking. With `merge_at`, the latest snapshot is merged into
    the symbol history at that timestamp instead of rebuilding the history.

    Only dates whose input has changed, regardless of age, are rewritten and validated. `dates` are always
    reprocessed, and a full `refresh` reprocesses every date.
    """
    layers = LayerStates(warehouse)
    redo = (
        sorted({*layers.candles, *layers.bars})
        if refresh == star.RefreshMode.FULL
        else dates or ()
    )
    outcomes: dict[str, TableOutcome] = {}

    def build_model(model: Model) -> TableOutcome:
        blockers = {
            table for name in model.inputs for table in outcomes[name].blockers(strict)
        }
        if blockers:
            log.warning(
                "%s is not built because of %s", model.name, ", ".join(sorted(blockers))
            )
            return TableOutcome(model.name, blocked_by=tuple(sorted(blockers)))
        if model.build:
            model.build(warehouse)
        return check_table(warehouse, model.name, layers, redo)

    for stage in _get_build_stages(layers, refresh, merge_at, redo):
        stage_outcomes = run_in_parallel(
            warehouse.spark, *[partial(build_model, model) for model in stage]
        )
        outcomes.update({outcome.name: outcome for outcome in stage_outcomes})

    results = [
        result for outcome in outcomes.values() for result in outcome.check_results()
    ]
    warehouse.check_results.overwrite_report(results)
    return outcomes
