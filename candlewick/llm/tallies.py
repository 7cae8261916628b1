"""Count large numbers of small records through Spark's shuffle, using only a few bytes per record.

A tally is a matrix of 64-bit integers with one column per record. Its first `key_width` rows form the key and the
rest are counts. Records are aggregated map-side, hash-partitioned into shards and shuffled as compressed blocks.
This avoids skew: even a hot key that makes up a third of the corpus adds only one entry per block to its shard.

Partitioning into too many shards at once would produce blocks of only one or two records. A tally is therefore split
into at most `FAN_OUT` shard ranges, which later shuffles subdivide.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from candlewick.llm.arrays import hash_columns, narrow, run_starts
from candlewick.llm.hash_arrays import assign_shards

BLOCK_SCHEMA = "shard int, records int, planes array<array<binary>>"
FAN_OUT = 512

_MERGE_RECORDS = 1 << 20


def _range_sizes(shards: int) -> list[int]:
    """Return the maximum number of shards a block can span in each shuffle stage."""
    sizes = [1]
    while sizes[0] * FAN_OUT < shards:
        sizes.insert(0, sizes[0] * FAN_OUT)
    return sizes


def merge(tally: np.ndarray, key_width: int) -> tuple[np.ndarray, np.ndarray]:
    """Sum counts by key. Return the sorted key hashes and the merged tally in the same order."""
    keys = hash_columns(tally[:key_width])
    order = np.argsort(keys)
    keys = keys.take(order)
    key_starts = run_starts(keys)
    duplicate_positions = np.flatnonzero(keys[1:] == keys[:-1])
    unique_indices = order.take(key_starts)
    duplicate_indices = order.take(duplicate_positions + 1)
    target_indices = duplicate_positions - np.arange(len(duplicate_positions))
    merged = np.empty((len(tally), len(key_starts)), np.uint64)
    for row_index, row in enumerate(map(narrow, tally)):
        merged[row_index] = row[unique_indices]
        if row_index >= key_width:
            np.add.at(
                merged[row_index],
                target_indices,
                row[duplicate_indices].astype(np.uint64),
            )
    return keys.take(key_starts), merged


def partition_counts(
    tally: np.ndarray, key_width: int, shards: int, shuffles_done: int = 0
) -> pa.RecordBatch:
    """Merge a tally and split it into one block per shard range, routed to an arbitrary shard in that range.

    Each block is sorted by its first row, which is delta-encoded. Each byte plane of each row is compressed
    separately, and all-zero high-order planes are omitted.
    """
    keys, tally = merge(tally, key_width)
    range_size = _range_sizes(shards)[shuffles_done]
    range_ids = assign_shards(keys, shards) // range_size
    block_starts = run_starts(range_ids)
    codec = pa.Codec("zstd")
    first_shards = range_ids[block_starts] * range_size
    target_shards = first_shards + int(keys.sum() >> 32) % np.minimum(
        range_size, shards - first_shards
    )

    order = np.argsort(range_ids << 32 | (tally[0] & 0xFFFFFFFF).view(np.int64))
    rows = [narrow(row)[order] for row in tally]
    rows[0][1:], rows[0][block_starts] = np.diff(rows[0]), rows[0][block_starts]
    byte_widths = [(int(row.max(initial=0)).bit_length() + 7) // 8 for row in rows]
    planes = [
        row.view(np.uint8).reshape(-1, row.itemsize)[:, :size].T.copy()
        for row, size in zip(rows, byte_widths)
    ]
    blocks = [
        [
            [codec.compress(plane[start:end], asbytes=True) for plane in row]
            for row in planes
        ]
        for start, end in pairwise([*block_starts, len(keys)])
    ]
    return pa.record_batch(
        {
            "shard": target_shards.astype(np.int32),
            "records": np.diff(block_starts, append=len(keys)).astype(np.int32),
            "planes": pa.array(blocks, pa.list_(pa.list_(pa.binary()))),
        }
    )


def shuffle_by_shard(blocks: DataFrame, key_width: int, shards: int) -> DataFrame:
    """Shuffle blocks until each partition holds exactly one shard."""

    def repartition_blocks(
        batches: Iterable[pa.RecordBatch], shuffles_done: int
    ) -> Iterator[pa.RecordBatch]:
        return (
            partition_counts(tally, key_width, shards, shuffles_done)
            for _, _, tally in merge_shard_counts(batches, key_width)
        )

    for stage in range(1, len(_range_sizes(shards))):
        blocks = blocks.repartitionById(shards, "shard").mapInArrow(
            partial(repartition_blocks, shuffles_done=stage), BLOCK_SCHEMA
        )
    return blocks.repartitionById(shards, "shard")


def merge_shard_counts(
    batches: Iterable[pa.RecordBatch], key_width: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the shard id, sorted key hashes and merged tally for a partition of blocks, or nothing if it is empty."""
    shard, tallies, n_unmerged, codec = None, [], 0, pa.Codec("zstd")
    for batch in batches:
        for shard, n_records, planes in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            buffer = np.zeros((len(planes), n_records, 8), np.uint8)
            for row_index, row in enumerate(planes):
                for byte_index, plane in enumerate(row):
                    buffer[row_index, :, byte_index] = np.frombuffer(
                        codec.decompress(plane, n_records), np.uint8
                    )
            tallies.append(buffer.view(np.uint64)[:, :, 0])
            tallies[-1][0] = np.cumsum(tallies[-1][0])
            n_unmerged += n_records
            if n_unmerged > _MERGE_RECORDS:
                tallies, n_unmerged = [merge(np.hstack(tallies), key_width)[1]], 0
    if tallies:
        yield shard, *merge(
            np.hstack([tallies.pop() for _ in range(len(tallies))]), key_width
        )
