"""Connected components of the duplicate graph, computed by per-partition contraction followed by a global merge."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.analytics.components import connected_components
from candlewick.sources.scratch import materialize

LINKS_PER_TASK = 1_000_000


def contract_to_stars(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Contract each component to a star rooted at its minimum node, with one (root, node) edge per non-root node."""
    nodes, endpoints = np.unique(np.concatenate([first, second]), return_inverse=True)
    roots = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = roots != np.arange(len(nodes))
    return nodes[roots[is_non_root]], nodes[is_non_root]


def _contract_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract a partition's edges to stars, buffering about `LINKS_PER_TASK` edges at a time."""

    def contract_buffer(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
        links = pa.concat_batches(buffer)
        return pa.record_batch(
            list(contract_to_stars(links["a"].to_numpy(), links["b"].to_numpy())),
            names=["a", "b"],
        )

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) > LINKS_PER_TASK:
            yield contract_buffer(buffer)
            buffer = []
    if buffer:
        yield contract_buffer(buffer)


def find_connected_components(
    links: DataFrame, links_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Return a materialized mapping from each `node` to its `component`, identified by the component's minimum node.

    `links` should be a materialized edge list with columns `a` and `b`. Each task first contracts its partition to
    stars, which are then merged by distributed iterations.
    """
    links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    n_partitions = links.count() // links_per_task + 1
    # A hub is the lower endpoint of its edges, so partitioning by the higher endpoint avoids skew from large stars.
    contracted = materialize(
        links.repartition(n_partitions, "b").mapInArrow(
            _contract_partition, "a long, b long"
        )
    )
    return materialize(connected_components(contracted))
