"""Find near-duplicate embeddings with random-projection LSH (Charikar, "Similarity Estimation Techniques", 2002).

Each pass sorts a label's vectors by the sign bits of 64 random projections and compares every vector with a sliding
window of neighbours. If a prefix bucket is larger than the window, as happens when a label's vectors are skewed in one
direction, all pairs in the bucket are compared. Candidate pairs from all passes are merged into groups. Vectors are
quantized to int8 for these passes and carry an error bound, so quantization causes no false negatives. The links
within each group are then counted exactly, in double precision. Vectors near a large group's centroid are all linked
to each other by the triangle inequality, so those comparisons are skipped.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.llm.arrays import (
    from_binary,
    from_list_array,
    hash_columns,
    sizes_to_offsets,
    run_starts,
    to_binary,
    to_list_array,
)
from candlewick.llm.crowds import merge_oversized_buckets
from candlewick.llm.frames import broadcast_if_small
from candlewick.llm.graph import find_connected_components, contract_to_stars
from candlewick.llm.neighbours import find_neighbour_links
from candlewick.llm.tiles import assign_block, over_open_pairs
from candlewick.sources.scratch import materialize

MIN_COSINE = 0.93

_KEY_BITS = 64
_FLOAT_TOLERANCE = 1e-4
_DOUBLE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class ProjectionSearchConfig:
    """Tuning parameters for the random-projection search.

    Each vector is compared with the `window` vectors on either side and with all that share its leading sign bits. The
    number of passes is chosen so that a pair at the threshold is missed with probability at most `miss_rate`. Oversized
    buckets are compared, and group links counted, in blocks of about `block_vectors`.
    """

    window: int = 256
    miss_rate: float = 1e-4
    block_vectors: int = 1_000

    def signs(self, num_vectors: int) -> float:
        """Return the number of leading sign bits that splits uniformly distributed vectors into half-window buckets."""
        return math.log2(max(num_vectors / self.window, 1)) + 1

    def needed(self, num_vectors: int, min_cosine: float) -> int:
        """Return the number of passes for a label of this size. A pair collides if its leading sign bits match."""
        collision_prob = (1 - math.acos(min_cosine) / math.pi) ** self.signs(
            num_vectors
        )
        return (
            1
            if num_vectors <= self.window or collision_prob == 1
            else math.ceil(math.log(self.miss_rate) / math.log1p(-collision_prob))
        )


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """L2-normalize equal-length vectors without overflow and return them as the rows of a matrix."""
    matrix = from_list_array(vectors)[0].astype(np.float64).reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _fingerprints(vectors: pa.Array) -> pa.Array:
    """Return a digest of each vector, or null if it is null, empty, all zeros or non-finite."""
    values, offsets = from_list_array(vectors)
    rows = np.split(values.astype(np.float64), offsets[1:-1])
    digests = [
        (
            blake2b(row, digest_size=16).digest()
            if row.any() and np.isfinite(row).all()
            else None
        )
        for row in rows
    ]
    return pa.array(digests, pa.binary())


def _project(
    batches: Iterable[pa.RecordBatch], passes: int, depth: int
) -> Iterator[pa.RecordBatch]:
    """Emit one entry per vector and pass, keyed by pass, space and sign bits, with the quantized vector as payload.

    The prefix is a hash of the key truncated after the first `depth` sign bits.
    """
    for batch in batches:
        dims = batch["vector"].value_lengths().to_numpy()
        for dim in np.unique(dims):
            rows = batch.filter(dims == dim)
            unit_vectors = _normalize_vectors(rows["vector"])
            quantized = np.rint(
                127 * unit_vectors / np.abs(unit_vectors).max(axis=1, keepdims=True)
            )
            error = np.linalg.norm(
                unit_vectors
                - quantized / np.linalg.norm(quantized, axis=1, keepdims=True),
                axis=1,
            )
            payload = to_binary(
                np.hstack(
                    [
                        error.astype(np.float32)[:, None].view(np.int8),
                        quantized.astype(np.int8),
                    ]
                )
            )
            for pass_idx in range(passes):
                sign_bits = np.packbits(
                    unit_vectors
                    @ np.random.default_rng(pass_idx).normal(size=(dim, _KEY_BITS))
                    > 0,
                    axis=1,
                )
                key_headers = np.column_stack(
                    [
                        np.full(len(rows), pass_idx << 32 | int(dim)),
                        rows["space"].to_numpy(),
                    ]
                )
                keys = to_binary(np.hstack([key_headers.view(np.uint8), sign_bits]))
                prefixes = hash_columns(
                    [
                        *key_headers.T,
                        sign_bits.view(">u8").ravel() >> (_KEY_BITS - depth),
                    ]
                ).view(np.int64)
                yield pa.record_batch(
                    {
                        "key": keys,
                        "prefix": prefixes,
                        "node": rows["node"],
                        "payload": payload,
                    }
                )


def _dequantize_vectors(payloads: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode payloads into unit vectors and a column of their quantization error bounds."""
    quantized = payloads[:, 4:].view(np.int8).astype(np.float32)
    return quantized / np.linalg.norm(quantized, axis=1, keepdims=True), payloads[
        :, :4
    ].copy().view(np.float32)


def _candidate_mask(
    first: np.ndarray, second: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Return a mask of the payload pairs from `first` and `second` whose true cosine could reach `min_cosine`."""
    (left, left_errors), (right, right_errors) = _dequantize_vectors(
        first
    ), _dequantize_vectors(second)
    return (
        left @ right.T + left_errors + right_errors.T >= min_cosine - _FLOAT_TOLERANCE
    )


def _find_candidate_pairs(
    rows: pa.Table, start: int, window: int, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Find pairs within `window` rows, in the same pass and space, whose true cosine could reach `min_cosine`."""
    key_headers = (
        np.ascontiguousarray(from_binary(rows["key"])[:, :16]).view("V16").ravel()
    )
    run_offsets = run_starts(key_headers)
    pairs = [np.zeros((2, 0), int)]
    for run_start, run_end in zip(run_offsets, [*run_offsets[1:], len(rows)]):
        payloads = from_binary(rows["payload"][run_start:run_end])
        for offset in range(max(start - run_start, 1), run_end - run_start, window):
            block = slice(offset, offset + window)
            neighbours = slice(max(offset - window, 0), offset + window)
            is_candidate = _candidate_mask(
                payloads[block], payloads[neighbours], min_cosine
            )
            indices = np.array(np.nonzero(is_candidate)) + [
                [block.start],
                [neighbours.start],
            ]
            pairs.append(
                run_start
                + indices[
                    :, (indices[1] < indices[0]) & (indices[0] - indices[1] <= window)
                ]
            )
    return tuple(np.hstack(pairs))


def _count_links(tile: pa.RecordBatch, min_cosine: float) -> dict[str, np.ndarray]:
    """For each node `b` in a tile, return the number of rows linked to it in that tile and its component root `a`."""
    unit_vectors = _normalize_vectors(tile["vector"])
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    blocks = tile["block"].to_numpy()
    low, high = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    left, right = np.nonzero(unit_vectors[low] @ unit_vectors[high].T >= min_cosine)
    left, right = low[left], high[right]
    is_unique_pair = (blocks[left] != blocks[right]) | (left < right)
    left = left[is_unique_pair]
    right = right[is_unique_pair]

    degrees = np.bincount(left, copies[right], len(nodes)) + np.bincount(
        right, copies[left], len(nodes)
    )
    roots = np.arange(len(nodes))
    centres, leaves = contract_to_stars(left, right)
    roots[leaves] = centres
    return {"a": nodes[roots], "b": nodes, "linked": degrees.astype(np.int64)}


def _compute_centroid(rows: pa.Table) -> pa.Table:
    unit_vectors = _normalize_vectors(rows["vector"])
    centroid = (
        unit_vectors.sum(axis=0) if unit_vectors.sum(axis=0).any() else unit_vectors[0]
    )
    return pa.table(
        {
            "group": rows["group"][:1],
            "centre": to_list_array(centroid, sizes_to_offsets([len(centroid)])),
        }
    )


def _cosine_similarities(vectors: pa.Array, centroids: pa.Array) -> pa.Array:
    dims = vectors.value_lengths().to_numpy()
    cosines = np.zeros(len(vectors))
    for mask in (dims == dim for dim in np.unique(dims)):
        cosines[mask] = (
            _normalize_vectors(vectors.filter(mask))
            * _normalize_vectors(centroids.filter(mask))
        ).sum(axis=1)
    return pa.array(cosines)


def _compute_group_links(
    members: DataFrame, min_cosine: float, block_vectors: int
) -> DataFrame:
    """Return materialized edges (`a`, `b`) connecting linked nodes. `linked` sums to each `b`'s degree in its group."""
    large_groups = (
        members.groupBy("group")
        .agg(F.ceil(F.count("*") / block_vectors).alias("blocks"))
        .filter("blocks > 1")
    )
    large_groups = materialize(large_groups)
    flagged_members = members.withColumn("in_core", F.lit(False))
    core_links = []
    if not large_groups.isEmpty():
        sample = members.join(broadcast_if_small(large_groups), "group").filter(
            assign_block("node", "blocks") == 0
        )
        centroids = materialize(
            sample.groupBy("group").applyInArrow(
                _compute_centroid, "group long, centre array<double>"
            )
        )
        half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + _DOUBLE_TOLERANCE
        core = members.join(centroids, "group").filter(
            F.arrow_udf(_cosine_similarities, "double")("vector", "centre")
            >= half_angle_cosine
        )
        core = materialize(core.select("group", "node", "copies"))
        totals = materialize(
            core.groupBy("group").agg(
                F.min("node").alias("a"), F.sum("copies").alias("total")
            )
        )
        core_links = [
            core.join(broadcast_if_small(totals), "group").selectExpr(
                "a", "node", "total - copies"
            )
        ]
        core_flags = broadcast_if_small(core.selectExpr("node", "true AS in_core"))
        flagged_members = members.join(core_flags, "node", "left").fillna(
            {"in_core": False}
        )
    count_links = partial(_count_links, min_cosine=min_cosine)
    pairwise_links = over_open_pairs(
        flagged_members,
        F.lit(1 / block_vectors),
        count_links,
        "a long, b long, linked long",
    )
    return materialize(reduce(DataFrame.union, core_links, pairwise_links))


def find_embedding_components(
    vectors: DataFrame,
    min_cosine: float = MIN_COSINE,
    search: ProjectionSearchConfig = ProjectionSearchConfig(),
) -> DataFrame:
    """Return vec_id, n_links and component_id (the smallest reachable vec_id) for each (vec_id, embedding, label) row.

    Rows are linked if they share a label and their cosine similarity is at least `min_cosine`. Rows with a null label,
    a null, empty or zero vector, or a null or non-finite element are never linked, nor are vectors of different
    dimensions. Duplicate rows link to each other. component_id is null only if every member has a null vec_id.
    """
    if not -1 < min_cosine <= 1:
        raise ValueError("min_cosine must be above -1 and at most 1")
    fingerprint = F.arrow_udf(_fingerprints, "binary")("embedding")
    rows = vectors.select(
        "vec_id",
        "label",
        F.col("embedding").alias("vector"),
        fingerprint.alias("fingerprint"),
    )
    rows = materialize(rows)
    nodes = rows.dropna(subset=["label", "fingerprint"]).groupBy("label", "fingerprint")
    nodes = nodes.agg(
        F.first("vector").alias("vector"),
        F.min("vec_id").alias("first"),
        F.count("*").alias("copies"),
    )
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))
    spaces = materialize(
        nodes.groupBy("label").agg(
            F.min("node").alias("space"), F.count("*").alias("size")
        )
    )

    max_size = spaces.agg(F.max("size")).first()[0] or 0
    project = partial(
        _project,
        passes=search.needed(max_size, min_cosine),
        depth=math.floor(search.signs(max_size)),
    )
    entries = nodes.join(broadcast_if_small(spaces), "label").select(
        "node", "space", "vector"
    )
    entries = entries.mapInArrow(
        project, "key binary, prefix long, node long, payload binary"
    )
    find_pairs = partial(
        _find_candidate_pairs, window=search.window, min_cosine=min_cosine
    )
    candidate_groups = find_connected_components(
        find_neighbour_links(entries, find_pairs, search.window)
    )
    match_fn = partial(_candidate_mask, min_cosine=min_cosine)
    candidate_groups = merge_oversized_buckets(
        candidate_groups, entries, match_fn, search.window, search.block_vectors
    ).toDF("node", "group")

    members = materialize(
        nodes.select("node", "vector", "copies").join(
            broadcast_if_small(candidate_groups), "node"
        )
    )
    links = _compute_group_links(members, min_cosine, search.block_vectors)
    degrees = links.groupBy(F.col("b").alias("node")).agg(
        F.sum("linked").alias("linked")
    )
    linked_nodes = nodes.join(degrees, "node", "left").join(
        find_connected_components(links), "node", "left"
    )
    linked_nodes = linked_nodes.selectExpr(
        "label",
        "fingerprint",
        "first",
        "coalesce(component, node) AS component",
        "copies - 1 + coalesce(linked, 0) AS n_links",
    )
    linked_nodes = materialize(linked_nodes.filter("n_links > 0"))
    component_ids = materialize(
        linked_nodes.groupBy("component").agg(F.min("first").alias("component_id"))
    )
    assignments = materialize(
        linked_nodes.join(broadcast_if_small(component_ids), "component")
    )
    return rows.join(
        broadcast_if_small(assignments), ["label", "fingerprint"], "left"
    ).selectExpr(
        "vec_id",
        "coalesce(n_links, 0) AS n_links",
        "coalesce(component_id, vec_id) AS component_id",
    )
