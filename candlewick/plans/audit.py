"""Maintain the tables that merge streaming data with the exchange's candles or audit the stream."""

from collections.abc import Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame

from candlewick.operators.bars import repair_bars
from candlewick.operators.calendar import date_filter
from candlewick.operators.reconciliation import (
    merge_batch_and_stream,
    reconcile_layers,
    join_candles_and_bars,
    stream_coverage,
    with_verdict,
)
from candlewick.operators.trades import parse_feed, get_rejected_records
from candlewick.plans.layers import LayerStates, find_partitions_for_days
from candlewick.sources.changes import get_state_digests, rebuild_table, refresh_dates
from candlewick.sources.partitioning import repartition_feed
from candlewick.sources.warehouse import Warehouse


def build_reconciliation(
    warehouse: Warehouse, volume_tolerance: Fraction | None = None
) -> None:
    """Fully rebuild the per-minute reconciliation of bars and candles."""
    reconciled_df = reconcile_layers(
        warehouse.raw_candles.read(), warehouse.raw_bars.read(), volume_tolerance
    )
    rebuild_table(warehouse, "layer_reconciliation", reconciled_df)


def build_coverage(warehouse: Warehouse) -> None:
    """Rebuild stream coverage for every symbol-day."""
    coverage_df = stream_coverage(
        warehouse.raw_candles.read(), warehouse.raw_bars.read()
    )
    rebuild_table(warehouse, "stream_coverage", coverage_df)


def refresh_reconciliation(
    warehouse: Warehouse, layers: LayerStates, redo: Sequence[date] = ()
) -> None:
    """Reconcile bars and candles for the dates where either has changed, plus those in `redo`."""

    def reconcile_dates(dates: list[date]) -> DataFrame:
        joined_df = join_candles_and_bars(
            warehouse.raw_candles.read_dates(dates),
            layers.settled_bars(layers.candle_days(dates)),
        )
        return with_verdict(joined_df)

    versions = {
        day: f"{state.digest} {layers.bars_version(state.days)}"
        for day, state in layers.candles.items()
    }
    refresh_dates(warehouse, "layer_reconciliation", versions, reconcile_dates, redo)


def refresh_coverage(
    warehouse: Warehouse, layers: LayerStates, redo: Sequence[date] = ()
) -> None:
    """Recompute stream coverage per symbol-day for the dates that have changed, plus those in `redo`."""

    def compute_coverage(dates: list[date]) -> DataFrame:
        return stream_coverage(
            warehouse.raw_candles.read_dates(dates),
            warehouse.raw_bars.read_dates(dates),
        )

    bar_digests = get_state_digests(layers.bars)
    versions = {
        day: f"{state.digest} {bar_digests.get(day)}"
        for day, state in layers.candles.items()
    }
    refresh_dates(warehouse, "stream_coverage", versions, compute_coverage, redo)


def publish_candles(warehouse: Warehouse) -> None:
    """Publish the exchange's candle for each minute of the changed dates, falling back to the stream's bar."""
    layers = LayerStates(warehouse)

    def build_serving_candles(days: list[date]) -> DataFrame:
        candles_df = warehouse.raw_candles.read_dates(
            find_partitions_for_days(layers.candles, days)
        )
        return merge_batch_and_stream(candles_df, layers.settled_bars(days)).filter(
            date_filter("dt", days)
        )

    def get_version(day: str) -> str:
        candle_digests = [
            layers.candles[dt].digest
            for dt in find_partitions_for_days(layers.candles, [day])
        ]
        return f"{candle_digests} {layers.bars_version([day])}"

    days = {
        day
        for state in (*layers.candles.values(), *layers.bars.values())
        for day in state.days
    }
    refresh_dates(
        warehouse,
        "serving_candles",
        {date.fromisoformat(day): get_version(day) for day in days},
        build_serving_candles,
    )


def build_repaired_bars(warehouse: Warehouse) -> None:
    """Rebuild the bars with late trades merged in. Raw bars are not modified, so no trade is double-counted."""
    warehouse.repaired_bars.overwrite(
        repair_bars(warehouse.raw_bars.read(), warehouse.late_trades.read())
    )


def quarantine_feed(warehouse: Warehouse) -> None:
    """Write invalid feed records to the quarantine table, partitioned by date received."""
    parsed_df = parse_feed(repartition_feed(warehouse.trade_feed.read()))
    warehouse.quarantine.replace_partitions(get_rejected_records(parsed_df))
