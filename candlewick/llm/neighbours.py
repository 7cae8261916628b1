"""Sorted-neighbourhood matching: compare each row with its predecessors in a global order, across partitions.

Rows are range-partitioned by key and node, so a skewed key is spread over many tasks. The first rows of a partition
(its head) have predecessors in earlier partitions. They are emitted along with each partition's last rows (its tail)
and compared in a small second pass. The comparisons are exactly those of a single sorted scan.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from candlewick.llm.graph import contract_to_stars
from candlewick.sources.scratch import materialize

CompareFunction = Callable[[pa.Table, int], tuple[np.ndarray, np.ndarray]]

_SCAN_SCHEMA = pa.schema(
    dict.fromkeys(("a", "b", "slot", "node"), pa.int64())
    | dict.fromkeys(("key", "payload"), pa.binary())
)


def _build_scan_batches(size: int, **columns) -> list[pa.RecordBatch]:
    """Build scan output batches of either links or boundary rows tagged with a `slot`. Missing columns are null."""
    all_columns = {
        field.name: columns.get(field.name, pa.nulls(size, field.type))
        for field in _SCAN_SCHEMA
    }
    return pa.table(all_columns).to_batches()


def find_neighbour_links(
    entries: DataFrame, compare: CompareFunction, window: int
) -> DataFrame:
    """Return materialized links (`a`, `b`) connecting nodes matched by `compare`. `entries` has key, node and payload.

    `compare(rows, start)` receives consecutive entries. It matches each row from `start` onward against the preceding
    `window` rows and returns both row indices of every pair. Pairs are contracted to star edges before being emitted.
    """

    def find_links(rows: pa.Table, start: int) -> dict[str, np.ndarray]:
        nodes = rows["node"].to_numpy()
        left, right = compare(rows, start) if start < len(rows) else ([], [])
        return dict(zip("ab", contract_to_stars(nodes[left], nodes[right])))

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def build_boundary_batches(rows: pa.Table, slot: int) -> list[pa.RecordBatch]:
            return _build_scan_batches(
                len(rows),
                slot=np.full(len(rows), slot),
                **dict(zip(rows.column_names, rows.columns))
            )

        head_slot = 2 * TaskContext.get().partitionId()
        rows_seen = 0
        tail_batches = []
        for batch in batches:
            rows = pa.Table.from_batches([*tail_batches, batch])
            yield from build_boundary_batches(
                rows.slice(min(rows_seen, window), max(window - rows_seen, 0)),
                head_slot,
            )
            links = find_links(rows, window)
            yield from _build_scan_batches(len(links["a"]), **links)
            rows_seen = rows_seen + len(batch)
            tail_batches = rows.slice(max(len(rows) - window, 0)).to_batches()
        if rows_seen > window:
            yield from build_boundary_batches(
                pa.Table.from_batches(tail_batches), head_slot + 1
            )

    def find_boundary_links(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(
            [("slot", "ascending"), ("key", "ascending"), ("node", "ascending")]
        )
        return pa.table(find_links(rows, int((rows["slot"].to_numpy() % 2).sum())))

    partitioned = entries.select("key", "node", "payload").repartitionByRange(
        "key", "node"
    )
    scanned = materialize(
        partitioned.sortWithinPartitions("key", "node").mapInArrow(
            scan_partition, from_arrow_schema(_SCAN_SCHEMA)
        )
    )
    # A boundary group spans one partition's tail, any partitions shorter than the window, and the next one's head.
    tail_slots = [
        row.slot
        for row in scanned.where("slot % 2 = 1").select("slot").distinct().collect()
    ]
    slot_to_boundary = np.searchsorted(
        sorted(tail_slots), np.arange(max(tail_slots, default=0) + 1), side="right"
    )
    boundary_id = F.coalesce(
        F.get(F.lit(slot_to_boundary), F.col("slot").cast("int")),
        F.lit(len(tail_slots)),
    )
    boundary_rows = scanned.where("slot IS NOT NULL").select(
        boundary_id.alias("seam"), "slot", "key", "node", "payload"
    )
    boundary_links = materialize(
        boundary_rows.groupBy("seam").applyInArrow(
            find_boundary_links, "a long, b long"
        )
    )
    return scanned.where("slot IS NULL").select("a", "b").unionByName(boundary_links)
