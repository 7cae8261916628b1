"""Run the candle and trade branches end to end, from landed inputs to reconciliation."""

from datetime import datetime

from pyspark.sql import DataFrame

from candlewick.operators.completeness import SYMBOL_DAY_KEY
from candlewick.operators.pages import get_first_fetched_candles
from candlewick.plans.audit import build_reconciliation
from candlewick.plans.loads import load_bars, load_candles
from candlewick.session import run_in_parallel
from candlewick.sources.warehouse import Warehouse
from candlewick.streaming.aggregator import start_aggregator
from candlewick.streaming.replay import replay_archive


def reconcile_end_to_end(
    warehouse: Warehouse, run_time: datetime, archive_df: DataFrame | None = None
) -> None:
    """Build candles from all landed pages and bars from the landed feed, then load and reconcile them.

    If given, the archived feed `archive_df` is landed and aggregated in ordered chunks to limit the batch size.
    """

    def run_candle_branch() -> None:
        # Partition pages by symbol-day so that candles can be deduplicated without another shuffle.
        pages_df = warehouse.candle_pages.read().repartition(*SYMBOL_DAY_KEY)
        warehouse.bronze_candles.upsert(
            get_first_fetched_candles(pages_df), SYMBOL_DAY_KEY
        )
        load_candles(warehouse, run_time, force=True, allow_partial=True)

    def run_trade_branch() -> None:
        if archive_df is None:
            start_aggregator(warehouse).awaitTermination()
        else:
            replay_archive(
                archive_df,
                "received_at",
                warehouse.trade_feed,
                lambda: start_aggregator(warehouse),
            )
        load_bars(warehouse, run_time)

    run_in_parallel(warehouse.spark, run_candle_branch, run_trade_branch)
    build_reconciliation(warehouse)
