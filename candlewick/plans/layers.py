"""Per-date state of the raw candle and bar tables, used for change detection in incremental jobs."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.functions.times import EPOCH, timestamp_literal
from candlewick.session import run_in_parallel
from candlewick.sources.changes import DateState, date_states
from candlewick.sources.warehouse import Warehouse


def find_partitions_for_days(
    states: Mapping[date, DateState], event_dates: Iterable[object]
) -> list[date]:
    """Return the date partitions that contain rows for `event_dates`.

    Loads partition rows by their event date, but copied data may be partitioned differently.
    """
    target_dates = set(map(str, event_dates))
    return [
        dt for dt, state in states.items() if not target_dates.isdisjoint(state.days)
    ]


class LayerStates:
    """Per-date state of both layers, plus the stream's latest minute, which is not yet final."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        table_names = ("raw_candles", "raw_bars")
        self.candles, self.bars = run_in_parallel(
            warehouse.spark,
            *[partial(date_states, warehouse, name) for name in table_names]
        )
        self._newest = max(
            (state.newest for state in self.bars.values() if state.newest),
            default=str(EPOCH),
        )

    def candle_days(self, partition_dates: Iterable[date]) -> set[str]:
        """Return the UTC event dates of the candles in the given partitions."""
        return {
            day
            for dt in partition_dates
            if dt in self.candles
            for day in self.candles[dt].days
        }

    def settled_bars(self, event_dates: Iterable[object]) -> DataFrame:
        """Return all finalized bars for `event_dates`. The result may also include bars from other dates."""
        bars_df = self._warehouse.raw_bars.read_dates(
            find_partitions_for_days(self.bars, event_dates)
        )
        return bars_df.filter(
            F.col("minute") < timestamp_literal(datetime.fromisoformat(self._newest))
        )

    def bars_version(self, event_dates: list[str]) -> str:
        """Return a version string that changes whenever the finalized bars for `event_dates` change.

        This includes bars becoming final because a newer minute has arrived.
        """
        open_minutes = [self._newest] if self._newest[:10] in event_dates else []
        return " ".join(
            [
                *(
                    self.bars[dt].digest
                    for dt in find_partitions_for_days(self.bars, event_dates)
                ),
                *open_minutes,
            ]
        )
