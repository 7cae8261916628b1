"""Build the star schema and refresh its fact table."""

import logging
from collections.abc import Sequence
from datetime import date, datetime
from enum import StrEnum
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.times import timestamp_literal
from candlewick.operators import star
from candlewick.operators.calendar import date_number, distinct_dates, date_filter
from candlewick.plans.layers import LayerStates
from candlewick.quality.audits import find_row_count_mismatch
from candlewick.session import run_in_parallel
from candlewick.sources.changes import (
    DateMetadataStore,
    get_state_digests,
    refresh_dates,
)
from candlewick.sources.partitioning import spread
from candlewick.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGING_VIEW = "staging_candles"
FACT_KEY = ("symbol", "date_key", "minute_key")


class RefreshMode(StrEnum):
    """Strategy for applying newly loaded candles to the fact table.

    KEYS upserts by key, so rows deleted at the source are retained. DATES rebuilds each date partition
    that was reloaded or whose symbol versions changed. FULL rebuilds the whole table.
    """

    KEYS = "keys"
    DATES = "dates"
    FULL = "full"


def create_staging_view(warehouse: Warehouse) -> None:
    """Register the staged candles as a temporary SQL view, without materialising a second copy."""
    star.staging_candles(warehouse.raw_candles.read()).createOrReplaceTempView(
        STAGING_VIEW
    )


def summarise_symbol_days(
    warehouse: Warehouse, layers: LayerStates, redo: Sequence[date] = ()
) -> None:
    """Aggregate candles per symbol-day for changed dates, so dimension builds need not scan the full history."""

    def aggregate_daily_totals(dates: list[date]) -> DataFrame:
        sum_exprs = [F.sum(name).alias(name) for name in ("trades", "quote_volume")]
        return (
            warehouse.raw_candles.read_dates(dates)
            .groupBy("dt", "symbol")
            .agg(*sum_exprs)
        )

    refresh_dates(
        warehouse,
        "symbol_days",
        get_state_digests(layers.candles),
        aggregate_daily_totals,
        redo,
    )


def build_dim_date(warehouse: Warehouse, source: str = "raw_candles") -> None:
    """Rebuild the date dimension from the candles or their daily totals."""
    warehouse.dim_date.overwrite(star.dim_date(warehouse.table(source).read()))


def build_dim_time(warehouse: Warehouse) -> None:
    """Rebuild the minute-of-day dimension."""
    warehouse.dim_time.overwrite(star.dim_time(warehouse.spark))


def build_dim_symbol(warehouse: Warehouse, source: str = "raw_candles") -> None:
    """Rebuild the symbol dimension from the stored history and the candles or their daily totals."""
    warehouse.dim_symbol.overwrite(
        star.dim_symbol(warehouse.symbol_history.read(), warehouse.table(source).read())
    )


def get_fact_watermark(warehouse: Warehouse) -> datetime | None:
    """Return the latest load time covered by the last completed fact refresh, or None if there is none."""
    checkpoint = warehouse.fact_basis
    return (
        checkpoint.read().agg(F.max("loaded_up_to")).first()[0]
        if checkpoint.exists()
        else None
    )


def read_newly_loaded_candles(warehouse: Warehouse) -> DataFrame:
    """Return the raw candles loaded after the fact table's watermark, or all of them if there is no watermark."""
    raw_candles = warehouse.raw_candles.read()
    watermark = get_fact_watermark(warehouse)
    return (
        raw_candles
        if watermark is None
        else raw_candles.filter(F.col("loaded_at") > timestamp_literal(watermark))
    )


def refresh_fact(
    warehouse: Warehouse,
    refresh: RefreshMode = RefreshMode.DATES,
    changed_dates: Sequence[date] | None = None,
) -> None:
    """Refresh the fact table from the candles loaded since its watermark. The first run does a full build.

    Filtering by load time rather than by date picks up backfills and corrections. The checkpoint
    (`fact_basis`) holds the watermark and the symbol versions used, and is saved only after a run
    completes. A run interrupted between two dates is therefore retried from the previous checkpoint.

    In DATES mode, pass `changed_dates` if they are already known to skip the scan for newly loaded candles.
    """
    fact = warehouse.fact_ohlcv_1m
    checkpoint = warehouse.fact_basis
    raw_candles = warehouse.raw_candles.read()
    versions = warehouse.dim_symbol.read()
    rebalance = warehouse.raw_candles.mixes_dates()

    def build_fact_rows(candles: DataFrame) -> DataFrame:
        return star.fact_rows(spread(candles, "dt", "symbol"), versions)

    if refresh == RefreshMode.FULL or not fact.exists():
        if checkpoint.exists():
            checkpoint.clear()
        fact.overwrite(build_fact_rows(raw_candles), rebalance)
    elif refresh == RefreshMode.KEYS:
        fact.upsert(build_fact_rows(read_newly_loaded_candles(warehouse)), FACT_KEY)
    else:
        changed_dates = (
            distinct_dates(read_newly_loaded_candles(warehouse))
            if changed_dates is None
            else changed_dates
        )
        stale_dates = {
            *changed_dates,
            *distinct_dates(
                star.find_candles_with_changed_versions(
                    raw_candles, checkpoint.read(), versions
                )
            ),
        }
        fact.rebuild_partitions(
            map(date_number, stale_dates),
            build_fact_rows(raw_candles.filter(date_filter("dt", stale_dates))),
            rebalance,
        )
    checkpoint.overwrite(
        versions.withColumn(
            "loaded_up_to", fact.read().agg(F.max("loaded_at")).scalar()
        )
    )


def refresh_changed_fact(
    warehouse: Warehouse,
    layers: LayerStates,
    refresh: RefreshMode,
    redo: Sequence[date] = (),
) -> None:
    """Refresh the fact table for every date whose candles changed since the last build, regardless of load time."""
    digest_store = DateMetadataStore(warehouse, "inputs_of_fact_ohlcv_1m")
    digests = get_state_digests(layers.candles)
    changed_dates = {
        *digest_store.differing(digests),
        *redo,
        *(() if get_fact_watermark(warehouse) else digests),
    }
    digest_store.save(digest_store.values | dict.fromkeys(changed_dates, "unfinished"))
    refresh_fact(warehouse, refresh, sorted(changed_dates))
    digest_store.save(digests)


def build_star(warehouse: Warehouse, refresh: RefreshMode = RefreshMode.DATES) -> int:
    """Build the dimensions and refresh the fact table. Return the raw row count minus the fact row count."""
    create_staging_view(warehouse)
    dimension_builders = (build_dim_date, build_dim_time, build_dim_symbol)
    run_in_parallel(
        warehouse.spark, *[partial(build, warehouse) for build in dimension_builders]
    )
    refresh_fact(warehouse, refresh)
    mismatch = find_row_count_mismatch(
        warehouse.raw_candles.read(), warehouse.fact_ohlcv_1m.read()
    ).first()
    if mismatch is None:
        return 0
    log.warning(
        "the fact has %d rows for %d raw candles", mismatch.fact_rows, mismatch.raw_rows
    )
    return mismatch.rows_lost
