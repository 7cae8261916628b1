"""Exact pairwise comparison within arbitrarily large groups, without materializing a row per pair.

Each group is hash-partitioned into blocks of bounded size. A tile is a pair of blocks. It is computed as a single
matrix product in one task and emits a few rows per member.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import groupby, islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.frames import broadcast_if_small
from candlewick.sources.scratch import materialize

_TILE_KEY = ["group", "low", "high"]
_TILES_PER_BATCH = 500


def assign_block(node_col: str, num_blocks_col: str) -> Column:
    """Hash a node to a zero-based block index, given the number of blocks in its group."""
    return F.pmod(F.xxhash64(node_col), F.col(num_blocks_col))


def _iter_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_keyed_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in filter(len, batches):
            keys = np.column_stack([batch[name].to_numpy() for name in _TILE_KEY])
            boundaries = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for start, end in pairwise([0, *boundaries, len(batch)]):
                yield tuple(keys[start]), batch.slice(start, end - start)

    for _, slices in groupby(iter_keyed_slices(), key=lambda item: item[0]):
        yield pa.concat_batches([rows for _, rows in slices])


def map_tiles(
    members: DataFrame,
    block: Column,
    partner_blocks: Column,
    tile_func: Callable[[pa.RecordBatch], Mapping[str, np.ndarray]],
    schema: str,
) -> DataFrame:
    """Replicate each `group` member to the tiles pairing its `block` with `partner_blocks`, then apply `tile_func`.

    `tile_func` receives one tile's rows, including their `block` and the tile's `low` and `high` block indices,
    and returns the output columns.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = map(tile_func, _iter_tiles(batches))
        while chunk := list(islice(results, _TILES_PER_BATCH)):
            yield pa.record_batch(
                {
                    name: np.concatenate([result[name] for result in chunk])
                    for name in chunk[0]
                }
            )

    tiled = members.withColumn("block", block).withColumn(
        "partner", F.explode(partner_blocks)
    )
    tiled = tiled.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )
    return (
        tiled.drop("partner")
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY)
        .mapInArrow(process_partition, schema)
    )


def over_open_pairs(
    members: DataFrame,
    weight: Column,
    tile_func: Callable[[pa.RecordBatch], Mapping[str, np.ndarray]],
    schema: str,
) -> DataFrame:
    """Apply `tile_func` to tiles covering every unresolved pair within each `group`.

    Pairs where both members are `in_core` are already resolved and are skipped. `weight` is the fraction of a
    block's capacity that a member uses.
    """
    block_counts = members.groupBy("group").agg(
        F.ceil(F.sum(F.when(F.col("in_core"), weight).otherwise(0))).alias(
            "core_blocks"
        ),
        F.ceil(F.sum(F.when(F.col("in_core"), 0).otherwise(weight))).alias(
            "loose_blocks"
        ),
    )
    members = members.join(
        broadcast_if_small(materialize(block_counts.filter("loose_blocks > 0"))),
        "group",
    )
    core_block = F.col("loose_blocks") + assign_block("node", "core_blocks")
    block = F.when(F.col("in_core"), core_block).otherwise(
        assign_block("node", "loose_blocks")
    )
    partner_blocks = F.expr(
        "sequence(0, loose_blocks - 1 + IF(in_core, 0, core_blocks))"
    )
    return map_tiles(members, block, partner_blocks, tile_func, schema)
