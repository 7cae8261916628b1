"""Count tables keyed by 64-bit hash, stored as sorted arrays in memory-mapped files.

The high 32 bits of a hash select its shard and a small bucket within it, so only the low 32 bits are stored. There
are few distinct count vectors, so they are dictionary-encoded. Each entry takes about six bytes, and the false
positive rate for missing keys is about two per billion lookups.
"""

from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.llm.arrays import hash_columns, narrow, run_starts, to_list_array

FILE_SCHEMA = "name string, shard int, content binary"

_BUCKET_ENTRIES = 8
_PROBE_ENTRIES = 16


def assign_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """Range-partition hashes into equal-width shards, so sorted hashes produce sorted shard ids."""
    return ((keys >> 32) * np.uint64(shards) >> 32).astype(np.int64)


def _assign_buckets(keys: np.ndarray, shards: int, n_buckets: int) -> np.ndarray:
    return (
        ((keys >> 32) * np.uint64(shards) & 0xFFFFFFFF) * np.uint64(n_buckets) >> 32
    ).astype(np.int64)


def serialize_shard(
    name: str, shard: int, shards: int, keys: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Serialize a shard to one `FILE_SCHEMA` row. `keys` must be sorted, and `counts` must have one column per key."""
    n_buckets = len(keys) // _BUCKET_ENTRIES + 1
    encoded_counts = pa.array(hash_columns(counts)).dictionary_encode()
    codes = encoded_counts.indices.to_numpy()
    column_by_code = np.zeros(len(encoded_counts.dictionary), np.intp)
    column_by_code[codes] = np.arange(len(codes))
    arrays = {
        "starts": narrow(
            np.searchsorted(
                _assign_buckets(keys, shards, n_buckets), np.arange(n_buckets + 1)
            )
        ),
        "hashes": np.pad(keys.astype(np.uint32), (0, _PROBE_ENTRIES)),
        "codes": narrow(codes),
        "counts": narrow(counts[:, column_by_code].T.ravel()),
    }
    batch = pa.record_batch(
        {key: to_list_array(x, [0, len(x)]) for key, x in arrays.items()}
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as stream:
        stream.write_batch(batch)
    return pa.record_batch(
        {
            "name": [name],
            "shard": pa.array([shard], pa.int32()),
            "content": [bytes(sink.getvalue())],
        }
    )


def write_files(files: DataFrame, folder: str) -> None:
    """Write one file per row. The text writer preserves the raw bytes and uses Spark's standard commit protocol."""
    contents = files.select("name", "shard", F.col("content").cast("string"))
    contents.write.option("compression", "none").partitionBy("name", "shard").text(
        folder
    )


class MappedFolder:
    """A folder accessible to executors: read in place if mounted, otherwise distributed with `addFile`."""

    def __init__(self, spark: SparkSession, folder: str):
        default_fs = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
        self._is_mounted = (
            urlparse(folder).scheme or urlparse(default_fs).scheme
        ) == "file"
        self._path = Path(urlparse(folder).path)
        if not self._is_mounted:
            spark.sparkContext.addFile(
                folder if urlparse(folder).scheme else default_fs.rstrip("/") + folder,
                True,
            )

    def local_path(self) -> Path:
        """Return the folder's path on the current executor."""
        path = self._path if self._is_mounted else Path(SparkFiles.get(self._path.name))
        if not path.is_dir():
            raise FileNotFoundError(f"{path} cannot be reached from this executor")
        return path


def _probe_shard(
    keys: np.ndarray, shards: int, starts: np.ndarray, hashes: np.ndarray
) -> np.ndarray:
    """Return the indices of the keys found in a shard and of their entries. One probe covers almost any bucket."""
    buckets = _assign_buckets(keys, shards, len(starts) - 1)
    offsets = starts.take(buckets).astype(np.intp)
    ends = starts.take(buckets + 1)
    windows = np.ndarray(
        len(hashes) - _PROBE_ENTRIES + 1, f"V{4 * _PROBE_ENTRIES}", hashes, strides=(4,)
    )
    key_indices, matches = np.arange(len(keys)), []
    while len(key_indices):
        probe_hashes = np.repeat(keys[key_indices].astype(np.uint32), _PROBE_ENTRIES)
        hits = np.flatnonzero(windows[offsets].view(np.uint32) == probe_hashes)
        hit_rows = hits // _PROBE_ENTRIES
        entries = offsets[hit_rows] + hits - hit_rows * _PROBE_ENTRIES
        matches.append(
            np.compress(
                entries < ends[hit_rows], [key_indices[hit_rows], entries], axis=1
            )
        )
        pending = np.flatnonzero(offsets + _PROBE_ENTRIES < ends)
        key_indices = key_indices[pending]
        offsets = offsets[pending] + _PROBE_ENTRIES
        ends = ends[pending]
    return np.hstack(matches)


class ShardedHashTable:
    """Executor-side reader for one table in a `MappedFolder`. Shards are memory-mapped lazily."""

    def __init__(self, folder: MappedFolder, name: str, shards: int, width: int):
        self._path = folder.local_path() / f"name={name}"
        self._shards = shards
        self._width = width
        self._mapped: dict[int, list[np.ndarray]] = {}

    def _arrays(self, shard: int) -> list[np.ndarray]:
        if shard not in self._mapped:
            self._mapped[shard] = [
                np.zeros(size, np.uint32) for size in (2, _PROBE_ENTRIES, 0, 0)
            ]
            for path in (self._path / f"shard={shard}").glob("part-*"):
                with pa.memory_map(str(path)) as source:
                    batch = pa.ipc.open_stream(source).read_next_batch()
                self._mapped[shard] = [
                    column.values.to_numpy() for column in batch.columns
                ]
        return self._mapped[shard]

    def histogram(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a shard's distinct count vectors, one per row, and their frequencies."""
        _, _, codes, counts = self._arrays(shard)
        return counts.reshape(-1, self._width).astype(np.int64), np.bincount(codes)

    def lookup(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a table of counts and each key's row index in it. Missing keys map to row 0, which is all zeros."""
        shard_ids = assign_shards(keys, self._shards).astype(
            np.min_scalar_type(self._shards)
        )
        order = np.argsort(shard_ids, kind="stable")
        row_indices = np.zeros(len(keys), np.intp)
        tables = [np.zeros((1, self._width), np.int64)]
        row_offset = 1
        for key_indices in filter(
            len, np.split(order, run_starts(shard_ids[order])[1:])
        ):
            starts, hashes, codes, counts = self._arrays(shard_ids[key_indices[0]])
            matched, entries = _probe_shard(
                keys.take(key_indices), self._shards, starts, hashes
            )
            table = counts.reshape(-1, self._width)
            table_rows = codes.take(entries).astype(np.intp)
            if len(table) > len(table_rows):
                table = table.take(table_rows, axis=0)
                table_rows = np.arange(len(table_rows))
            row_indices[key_indices[matched]] = row_offset + table_rows
            tables.append(table)
            row_offset += len(table)
        return np.concatenate(tables, dtype=np.int64), row_indices
