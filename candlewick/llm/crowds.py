"""All-pairs comparison within prefix buckets that are too large for the sliding window of a sorted scan.

The probability that a true pair shares a prefix depends only on that pair, but whether both fall in one window depends
on the rest of the data. Comparing oversized buckets exhaustively makes the miss rate independent of the other rows.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.arrays import from_binary
from candlewick.llm.frames import broadcast_if_small
from candlewick.llm.graph import find_connected_components, contract_to_stars
from candlewick.llm.tiles import over_open_pairs
from candlewick.sources.scratch import materialize

MatchFunction = Callable[[np.ndarray, np.ndarray], np.ndarray]


def merge_oversized_buckets(
    components: DataFrame,
    entries: DataFrame,
    match_fn: MatchFunction,
    window: int,
    block_rows: int,
) -> DataFrame:
    """Merge the materialized `components` using matches in each `prefix` bucket with more than `window` entries.

    `entries` has prefix, node and payload columns. `match_fn` takes two matrices of payload bytes and returns a
    pairwise mask of candidate matches. A component that alone exceeds the window in a bucket is not compared with
    itself, so the cost of a large group of near-duplicates stays linear.
    """

    def find_edges(tile: pa.RecordBatch) -> dict[str, np.ndarray]:
        payloads = from_binary(pa.chunked_array([tile["payload"]]))
        roots = tile["component"].to_numpy()
        low, high = (
            tile["block"].to_numpy() == tile[side][0].as_py()
            for side in ("low", "high")
        )
        left, right = np.nonzero(
            match_fn(payloads[low], payloads[high]) & (roots[low, None] != roots[high])
        )
        return dict(zip("ab", contract_to_stars(roots[low][left], roots[high][right])))

    entries = entries.select(F.col("prefix").alias("group"), "node", "payload")
    oversized_buckets = materialize(
        entries.groupBy("group").count().filter(F.col("count") > window).select("group")
    )
    if oversized_buckets.isEmpty():
        return components
    members = entries.join(broadcast_if_small(oversized_buckets), "group").join(
        broadcast_if_small(components), "node", "left"
    )
    members = materialize(
        members.withColumn("component", F.coalesce("component", "node"))
    )
    large_components = (
        members.groupBy("group", "component").count().filter(F.col("count") > window)
    )
    cores = materialize(
        large_components.groupBy("group").agg(
            F.max_by("component", "count").alias("core")
        )
    )
    members = members.join(broadcast_if_small(cores), "group", "left")
    members = members.withColumn("in_core", F.expr("component <=> core")).drop("core")
    new_edges = materialize(
        over_open_pairs(members, F.lit(1 / block_rows), find_edges, "a long, b long")
    )
    return (
        components
        if new_edges.isEmpty()
        else find_connected_components(
            new_edges.union(components.select("component", "node"))
        )
    )
