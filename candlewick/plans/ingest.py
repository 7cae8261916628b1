"""Ingest candle pages into Bronze: daily ingest, backfill and repair jobs."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.times import MINUTES_PER_DAY, as_utc
from candlewick.operators.calendar import (
    date_range,
    days_ending,
    distinct_dates,
    date_filter,
    cross_join_dates,
)
from candlewick.operators.completeness import (
    SYMBOL_DAY_KEY,
    check_date_completeness,
    find_missing_symbol_days,
    summarise_completeness,
)
from candlewick.operators.listings import get_universe_status, get_current_listing
from candlewick.operators.lookup import Lookup
from candlewick.operators.pages import PAGE_KEY, get_first_fetched_candles
from candlewick.plans.loads import load_candles
from candlewick.quality.audits import classify_symbol_day_faults
from candlewick.sources.partitioning import spread
from candlewick.sources.scratch import materialize
from candlewick.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

BACKFILL_DAYS = 90


class NoTradableSymbolsError(RuntimeError):
    """Raised when no tracked symbol is tradable in the current listing, which suggests a broken listing."""


def _read_pages(warehouse: Warehouse, dates: Sequence[date]) -> DataFrame:
    return spread(
        warehouse.candle_pages.read().filter(date_filter("dt", dates)), *PAGE_KEY
    )


def _read_tradable_symbols(warehouse: Warehouse) -> DataFrame:
    listing_df = get_current_listing(warehouse.symbol_responses.read())
    universe_df = materialize(
        get_universe_status(warehouse.symbol_universe.read(), listing_df)
    )
    warehouse.untradable_symbols.overwrite(universe_df.filter("NOT is_tradable"))
    counts = dict(universe_df.groupBy("is_tradable").count().collect())
    if False in counts:
        log.warning(
            "%d tracked symbols are not tradable; see %s",
            counts[False],
            warehouse.untradable_symbols.path,
        )
    if True not in counts:
        raise NoTradableSymbolsError("none of the tracked symbols is tradable")
    return universe_df.filter("is_tradable").select("symbol")


def ingest_candles(
    warehouse: Warehouse, run_dates: Sequence[date], now: datetime
) -> dict[date, str]:
    """Upsert the candles of tradable symbols for `run_dates`, then validate and register each date.

    Only fetched symbol-days are replaced. An incomplete symbol-day fails its date but is retained for
    investigation. Returns each date's status: 'passed', 'failed' or, for future dates, 'skipped'.
    """
    tradable_df = _read_tradable_symbols(warehouse)
    today = as_utc(now).date()
    started_dates = [day for day in run_dates if day <= today]
    pages_df = Lookup(tradable_df, ["symbol"]).join(
        _read_pages(warehouse, started_dates), "left_semi"
    )
    warehouse.bronze_candles.upsert(get_first_fetched_candles(pages_df), SYMBOL_DAY_KEY)

    bronze_df = warehouse.bronze_candles.read_partitions(started_dates)
    summary_df = summarise_completeness(
        bronze_df, cross_join_dates(tradable_df, set(run_dates)), now
    )
    warehouse.ingest_register.replace_partitions(
        check_date_completeness(summary_df).withColumn("was_over", F.col("dt") < today)
    )

    register_rows = sorted(
        warehouse.ingest_register.read_partitions(run_dates).collect()
    )
    for row in register_rows:
        level = logging.ERROR if row.status == "failed" else logging.INFO
        message = "%(dt)s %(status)s: %(total_rows)d rows of %(symbols)d symbols, %(damaged_symbols)d damaged"
        log.log(level, message, row.asDict())
    return {row.dt: row.status for row in register_rows}


def ingest_and_load(
    warehouse: Warehouse, now: datetime, dates: Sequence[date] | None = None
) -> dict[date, str]:
    """Ingest `dates` (default: all dates with pages), then load those marked as passed in the ingest register.

    Returns each date's status: 'already_loaded', 'unfinished', 'incomplete', 'rejected', 'failed' or 'loaded'.
    """
    dates = distinct_dates(warehouse.candle_pages.read()) if dates is None else dates
    ingest_candles(warehouse, dates, now)
    statuses = {
        day: "incomplete" if day < as_utc(now).date() else "unfinished" for day in dates
    }
    statuses |= dict.fromkeys(
        distinct_dates(warehouse.raw_candles.read_dates(dates)), "already_loaded"
    )
    return statuses | {
        outcome.day: outcome.status
        for outcome in load_candles(warehouse, now, by_register=True, dates=dates)
    }


def repair_bronze(warehouse: Warehouse, now: datetime) -> dict[str, int]:
    """Replace faulty symbol-days before today that have a valid refetch, leaving all others unchanged.

    `bronze_repairs` lists each faulty symbol-day as 'repaired', 'not_fetched' or 'still_faulty'. The last two must be
    refetched. Returns the count for each outcome.
    """
    bronze_table = warehouse.bronze_candles
    repairs_table = warehouse.bronze_repairs
    bronze_table.recover()
    past_days_df = spread(
        bronze_table.read().filter(F.col("dt") < as_utc(now).date()), *SYMBOL_DAY_KEY
    )
    faulty_df = materialize(
        classify_symbol_day_faults(past_days_df).filter("fault IS NOT NULL")
    )
    pages_df = Lookup(faulty_df.select(*SYMBOL_DAY_KEY), SYMBOL_DAY_KEY).join(
        _read_pages(warehouse, distinct_dates(faulty_df)), "left_semi"
    )
    refetched_df = materialize(get_first_fetched_candles(pages_df))

    outcomes_df = classify_symbol_day_faults(refetched_df).selectExpr(
        *SYMBOL_DAY_KEY, "nvl2(fault, 'still_faulty', 'repaired') AS outcome"
    )
    report_df = faulty_df.join(outcomes_df, SYMBOL_DAY_KEY, "left").fillna(
        {"outcome": "not_fetched"}
    )
    repairs_table.overwrite(report_df.withColumnRenamed("row_count", "rows_before"))
    repaired_keys = Lookup(
        repairs_table.read().filter("outcome = 'repaired'").select(*SYMBOL_DAY_KEY),
        SYMBOL_DAY_KEY,
    )
    bronze_table.upsert(repaired_keys.join(refetched_df, "left_semi"), SYMBOL_DAY_KEY)

    totals = dict.fromkeys(("repaired", "not_fetched", "still_faulty"), 0)
    totals.update(repairs_table.read().groupBy("outcome").count().collect())
    log.info("faulty symbol-days, listed in %s: %s", repairs_table.path, totals)
    return totals


@dataclass(frozen=True)
class BackfillReport:
    """The outcome of each symbol-day, with totals for 'written', 'skipped' and 'failed'."""

    symbol_days: DataFrame
    totals: dict[str, int]


def backfill_candles(
    warehouse: Warehouse,
    now: datetime,
    *,
    days: int = BACKFILL_DAYS,
    start: date | None = None,
    end: date | None = None,
    force: bool = False,
) -> BackfillReport:
    """Backfill tracked symbol-days missing from Bronze between `start` and `end`, or replace them all with `force`.

    The range defaults to the `days` days ending yesterday. Each symbol-day is written atomically, so an interrupted
    run resumes by skipping existing ones. A symbol-day without usable pages fails without affecting the others.
    """
    end = end or as_utc(now).date() - timedelta(days=1)
    dates = date_range(start, end) if start else days_ending(end, days)
    bronze_table = warehouse.bronze_candles
    universe_df = warehouse.symbol_universe.read()
    bronze_table.recover()

    expected_df = cross_join_dates(universe_df, dates)
    pending_df = (
        expected_df
        if force
        else materialize(
            find_missing_symbol_days(
                bronze_table.read_partitions(dates), universe_df, dates
            )
        )
    )
    pages_df = Lookup(pending_df, SYMBOL_DAY_KEY).join(
        _read_pages(warehouse, dates), "left_semi"
    )
    candles_df = materialize(get_first_fetched_candles(pages_df))
    if force:
        bronze_table.upsert(candles_df, SYMBOL_DAY_KEY)
    else:
        bronze_table.append(candles_df, keep_together=SYMBOL_DAY_KEY)

    outcomes_df = materialize(
        _classify_backfill_outcomes(
            expected_df, pending_df, candles_df, bronze_table.read_partitions(dates)
        )
    )
    totals = {
        "written": 0,
        "skipped": 0,
        "failed": 0,
        **dict(outcomes_df.groupBy("outcome").count().collect()),
    }
    log.info("backfill of %s to %s: %s", dates[0], dates[-1], totals)
    return BackfillReport(outcomes_df, totals)


def _classify_backfill_outcomes(
    expected_df: DataFrame,
    pending_df: DataFrame,
    written_df: DataFrame,
    bronze_df: DataFrame,
) -> DataFrame:
    return (
        expected_df.join(
            pending_df.withColumn("was_due", F.lit(True)), SYMBOL_DAY_KEY, "left"
        )
        .join(
            written_df.select(*SYMBOL_DAY_KEY)
            .distinct()
            .withColumn("was_written", F.lit(True)),
            SYMBOL_DAY_KEY,
            "left",
        )
        .join(bronze_df.groupBy(*SYMBOL_DAY_KEY).count(), SYMBOL_DAY_KEY, "left")
        .selectExpr(
            *SYMBOL_DAY_KEY,
            "CASE WHEN was_written THEN 'written' WHEN was_due THEN 'failed' ELSE 'skipped' END AS outcome",
            "coalesce(count, 0) AS stored_rows",
            f"IF(was_written, {MINUTES_PER_DAY} - count, NULL) AS minutes_missing",
        )
    )
