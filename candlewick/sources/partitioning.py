"""Partition sizing for file scans: enough tasks to use the available cores, each small enough to sort in memory."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A candle or trade row is 10 to 40 times larger during a sort than in a Parquet file.
MAX_SORTED_SPLIT_BYTES = 16 << 20

_OFFSET_BLOCK_BITS = 8
_SPLIT_BYTES_CONF = "spark.sql.files.maxPartitionBytes"

_split_size_lock = Lock()
_active_split_overrides: Counter[SparkSession] = Counter()
_original_split_sizes: dict[SparkSession, str | None] = {}


def _parse_byte_size(size: str) -> int:
    number = size.strip().lower().removesuffix("b")
    return (
        int(number)
        if number.isdigit()
        else int(number[:-1]) << 10 * ("kmgtp".index(number[-1]) + 1)
    )


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap the input split size so that each scan task can sort in memory.

    Contexts may overlap across threads. The original session setting is restored when the last one exits.
    """
    with _split_size_lock:
        if not _active_split_overrides[spark]:
            _original_split_sizes[spark] = spark.conf.get(_SPLIT_BYTES_CONF, None)
            spark.conf.set(
                _SPLIT_BYTES_CONF,
                min(
                    _parse_byte_size(spark.conf.get(_SPLIT_BYTES_CONF)),
                    MAX_SORTED_SPLIT_BYTES,
                ),
            )
        _active_split_overrides[spark] += 1
    try:
        yield
    finally:
        with _split_size_lock:
            _active_split_overrides[spark] -= 1
            if not _active_split_overrides[spark]:
                del _active_split_overrides[spark]
                if (original_size := _original_split_sizes.pop(spark)) is None:
                    spark.conf.unset(_SPLIT_BYTES_CONF)
                else:
                    spark.conf.set(_SPLIT_BYTES_CONF, original_size)


def has_few_splits(scan_df: DataFrame) -> bool:
    """Return whether a file scan, filtered or not, would leave at least half of the cores idle."""
    return (
        2 * scan_df.rdd.getNumPartitions()
        <= scan_df.sparkSession.sparkContext.defaultParallelism
    )


def spread(scan_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition a small scan across all cores ahead of expensive processing. Large scans are not shuffled."""
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    return (
        scan_df.repartition(parallelism, *keys) if has_few_splits(scan_df) else scan_df
    )


def repartition_feed(feed_df: DataFrame) -> DataFrame:
    """Repartition a small feed by blocks of offsets, so that trades in the same minute mostly stay co-located."""
    return spread(
        feed_df, "msg_partition", F.shiftright("msg_offset", _OFFSET_BLOCK_BITS)
    )
