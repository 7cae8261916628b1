"""Streaming ingestion of candle pages from the landing table."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from candlewick.operators.pages import (
    CANDLE_KEY,
    PAGE_KEY,
    get_first_fetched_candles,
    filter_new_or_earlier_candles,
)
from candlewick.sources.partitioning import spread
from candlewick.sources.table import Table
from candlewick.sources.warehouse import Warehouse
from candlewick.streaming.runner import read_bounded_stream, start_foreach_batch


def merge_pages(bronze: Table, pages: DataFrame) -> None:
    """Upsert `pages` into Bronze. Candles store their source page, so the lowest page wins in any arrival order."""
    bronze.recover()
    existing_candles = bronze.read_beside(pages)
    bronze.upsert(
        filter_new_or_earlier_candles(
            get_first_fetched_candles(spread(pages, *PAGE_KEY)), existing_candles
        ),
        CANDLE_KEY,
    )


def start_page_ingest(
    warehouse: Warehouse,
    *,
    every: timedelta | None = None,
    max_bytes_per_batch: int | None = None
) -> StreamingQuery:
    """Merge incoming pages into Bronze. The merge is idempotent and independent of arrival order."""
    landing = warehouse.candle_pages
    return start_foreach_batch(
        (
            landing.read_stream(max_bytes_per_batch)
            if max_bytes_per_batch
            else read_bounded_stream(landing)
        ),
        lambda pages, _: merge_pages(warehouse.bronze_candles, pages),
        warehouse.checkpoint("page_ingest"),
        every,
    )
