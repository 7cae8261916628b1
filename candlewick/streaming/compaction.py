"""Compact the small files that micro-batches leave in completed partitions, without changing the data.

Tables do not support concurrent writers, so run compaction while the job is stopped, or from within the job itself.
"""

from datetime import date

from candlewick.functions.times import EPOCH
from candlewick.sources.warehouse import Warehouse
from candlewick.streaming.runner import get_uncommitted_batch_id

# Output tables of each job. A partition is complete once the job's first table has a later partition.
STORES_BY_JOB = {
    "aggregator": (
        "bronze_bars",
        "late_trades",
        "stream_quarantine",
        "stream_counters",
    ),
    "receiver": ("receiver_counters",),
    "corrections": ("corrected_bars", "trade_ledger"),
    "page_ingest": ("bronze_candles",),
    "live_reconciliation": ("bar_alerts",),
}

# The next batch resumes its counters from the latest date partition of these tables, so it is not compacted.
_COUNTER_TABLES = ("stream_counters", "receiver_counters")


def _newest(warehouse: Warehouse, table_name: str) -> date | int:
    table = warehouse.table(table_name)
    if table.partition_by[0] == "dt":
        return max(
            map(date.fromisoformat, table.files_by_partition()), default=EPOCH.date()
        )
    return max(map(int, table.files_by_partition()), default=0)


def compact_stores(
    warehouse: Warehouse, job: str = "aggregator"
) -> dict[str, list[str]]:
    """Compact a job's completed date or hour partitions, and return the rewritten partitions for each table.

    Late-arriving rows are kept and compacted by the next run. An interrupted run is completed by the next write.
    """
    latest_partition = _newest(warehouse, STORES_BY_JOB[job][0])
    uncommitted_batch_id = get_uncommitted_batch_id(warehouse, job)
    cutoffs = {
        name: (
            min(latest_partition, _newest(warehouse, name))
            if name in _COUNTER_TABLES
            else latest_partition
        )
        for name in STORES_BY_JOB[job]
    }
    return {
        name: warehouse.table(name).compact(cutoff, uncommitted_batch_id)
        for name, cutoff in cutoffs.items()
    }
