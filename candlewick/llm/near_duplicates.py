"""Near-duplicate detection with MinHash and an LSH forest (Bawa, Condie and Ganesan, "LSH Forest", 2005).

1. Documents with identical shingle sets are collapsed into one node, so exact duplicates add no search cost.
2. Each tree sorts the nodes by a different rotation of their signatures. A node's candidates are the neighbours that
   share its longest prefixes: a short prefix in sparse regions, a long one in dense regions. All nodes that share its
   first three values are also candidates, regardless of bucket size.
3. Candidate pairs whose full signatures are similar enough to be a true match are merged into groups.
4. Within each group, every pair that could still change a connected component is verified on the full shingle sets.

Pairs below the threshold are never linked. The false negative rate at a similarity of exactly 0.8 is about 1 in
50,000, in both sparse and dense regions.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import blake2b
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.arrays import (
    distinct,
    from_binary,
    hash_columns,
    sizes_to_offsets,
    offsets_to_row_indices,
    splitmix64,
    to_binary,
)
from candlewick.llm.crowds import merge_oversized_buckets
from candlewick.llm.frames import ROW_KEY, broadcast_if_small, with_row_key, row_key
from candlewick.llm.graph import find_connected_components, contract_to_stars
from candlewick.llm.neighbours import find_neighbour_links
from candlewick.llm.text import (
    WHITESPACE_TOKEN_PATTERN,
    iter_text_chunks,
    make_text_udf,
    split_words,
)
from candlewick.llm.tiles import assign_block, over_open_pairs, map_tiles
from candlewick.sources.scratch import materialize

SHINGLE_WORDS = 5
MIN_JACCARD_PERCENT = 80

_MARGIN_DEVIATIONS = 4.5
_MATRIX_CELLS = 1 << 23
_FAN_OUT = 8
_COUNT_SHARD_BYTES = 4_000_000


@dataclass(frozen=True)
class LSHForestConfig:
    """Tuning parameters for the LSH forest search.

    A signature stores one byte from each of `hashes` MinHash values. A node's region is its shortest prefix, of at
    least `min_depth`, shared by fewer than `region_size` preceding nodes. Groups are verified in blocks of about
    `block_shingles`, with each node counting as at least `min_node_shingles`. Nodes that share a prefix of length
    `full_depth` and overflow a region are compared pairwise by signature, in blocks of about `block_signatures`.
    """

    trees: int = 16
    hashes: int = 128
    min_depth: int = 2
    region_size: int = 16
    block_shingles: int = 250_000
    min_node_shingles: int = 500
    full_depth: int = 3
    block_signatures: int = 2_000


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A non-empty text under `size` words yields one shingle."""
    words = split_words(texts, WHITESPACE_TOKEN_PATTERN)
    n_windows = max(len(words.hashes) - size + 1, 0)
    shingles = hash_columns(
        words.hashes[offset : offset + n_windows] for offset in range(size)
    )

    def get_text_shingles(start: int, end: int) -> np.ndarray:
        if end - start >= size:
            return distinct(shingles[start : end - size + 1])
        return (
            hash_columns(words.hashes[start:end, None]) if end > start else shingles[:0]
        )

    return [
        get_text_shingles(start, end) for start, end in pairwise(words.offsets.tolist())
    ]


def _compute_minhash_sketches(
    texts: list[bytes], shingle_words: int, hashes: int
) -> dict[str, np.ndarray | pa.Array]:
    sets = shingle_sets(texts, shingle_words)
    sizes = np.array([len(shingles) for shingles in sets])
    values = np.concatenate(sets).astype(np.uint32)
    starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
    minhashes = np.zeros((hashes, len(sets)), np.uint32)
    multipliers = splitmix64(np.arange(hashes)).astype(np.uint32) | 1
    minhashes[:, sizes > 0] = [
        np.minimum.reduceat(values * multiplier, starts) for multiplier in multipliers
    ]
    return {
        "n_shingles": sizes,
        "fingerprint": pa.array(
            [blake2b(shingles, digest_size=16).digest() for shingles in sets]
        ),
        "signature": to_binary(splitmix64(minhashes.T).astype(np.uint8)),
    }


def _generate_tree_keys(
    batches: Iterable[pa.RecordBatch], forest: LSHForestConfig
) -> Iterator[pa.RecordBatch]:
    """Yield a sort key per node and tree: the tree index followed by the signature rotated by that tree's offset."""
    for batch in filter(len, batches):
        signatures = from_binary(pa.chunked_array([batch["signature"]]))
        for tree in range(forest.trees):
            keys = np.insert(
                np.roll(signatures, -(tree * forest.hashes // forest.trees), axis=1),
                0,
                tree,
                axis=1,
            )
            yield pa.record_batch({"key": to_binary(keys), "node": batch["node"]})


def _prefix_hashes(forest: LSHForestConfig) -> Column:
    """Return an array column with one hash per tree, over the first `full_depth` bytes of the rotated `signature`."""
    doubled_signature = F.concat("signature", "signature")
    starts = (tree * forest.hashes // forest.trees + 1 for tree in range(forest.trees))
    return F.array(
        *[
            F.xxhash64(
                F.lit(start), F.substring(doubled_signature, start, forest.full_depth)
            )
            for start in starts
        ]
    )


def prefix_neighbours(
    keys: np.ndarray, start: int, forest: LSHForestConfig
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices that pair each sorted key from `start` onward with the preceding keys in its region.

    A lone key that diverges from a dense bucket has an empty region, so it is paired with that bucket's nearest keys.
    """
    mismatches = np.column_stack([keys[1:] != keys[:-1], np.ones(len(keys) - 1, bool)])
    adjacent_prefix_lengths = np.concatenate(
        [np.full(forest.region_size, -1), mismatches.argmax(axis=1) - 1]
    )
    lookback = np.lib.stride_tricks.sliding_window_view(
        adjacent_prefix_lengths, forest.region_size
    )[start:, ::-1]
    prefix_lengths = np.minimum.accumulate(lookback, axis=1)
    depth = np.maximum(
        np.minimum(prefix_lengths[:, -1] + 1, prefix_lengths[:, 0]), forest.min_depth
    )
    for distance in range(1, forest.region_size + 1):
        right_indices = start + np.flatnonzero(prefix_lengths[:, distance - 1] >= depth)
        yield right_indices - distance, right_indices


def _min_signature_matches(hashes: int, min_percent: int) -> int:
    threshold = min_percent / 100
    return math.floor(
        hashes * threshold
        - _MARGIN_DEVIATIONS * math.sqrt(hashes * threshold * (1 - threshold))
    )


def _candidate_mask(
    first: np.ndarray, second: np.ndarray, min_percent: int
) -> np.ndarray:
    """Return a boolean matrix marking the signature pairs from `first` and `second` that could meet the threshold."""
    hashes = first.shape[1]
    match_counts = np.zeros((len(first), len(second)), np.min_scalar_type(hashes))
    for left, right in zip(first.T.copy(), second.T.copy()):
        match_counts += (left[:, None] == right).view(np.uint8)
    return match_counts >= _min_signature_matches(hashes, min_percent)


def _find_candidate_pairs(
    rows: pa.Table, start: int, forest: LSHForestConfig, min_percent: int
) -> tuple[np.ndarray, np.ndarray]:
    keys = from_binary(rows["key"])
    min_matches = _min_signature_matches(forest.hashes, min_percent)
    pairs = [
        np.array([left, right])[
            :, (keys[left, 1:] == keys[right, 1:]).sum(axis=1) >= min_matches
        ]
        for left, right in prefix_neighbours(keys, start, forest)
    ]
    return tuple(np.hstack(pairs))


def _verify_tile_pairs(
    tile: pa.RecordBatch, shingle_words: int, min_percent: int
) -> dict[str, np.ndarray]:
    """Return star edges for a tile's pairs that meet the threshold. Intersections use incidence matrix products."""
    sets = shingle_sets(tile["text"].cast(pa.large_binary()).to_pylist(), shingle_words)
    sizes = np.array([len(shingles) for shingles in sets])
    _, shingle_ids, doc_freqs = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = doc_freqs[shingle_ids] > 1
    rows = offsets_to_row_indices(sizes_to_offsets(sizes))[is_shared]
    columns = (np.cumsum(doc_freqs > 1) - 1)[shingle_ids[is_shared]]

    n_shared = np.count_nonzero(doc_freqs > 1)
    chunk_size = _MATRIX_CELLS // len(sets)
    intersections = np.zeros((len(sets), len(sets)))
    for start in range(0, n_shared, chunk_size):
        in_chunk = (columns >= start) & (columns < start + chunk_size)
        incidence = np.zeros((len(sets), min(chunk_size, n_shared - start)), np.float32)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        intersections += incidence @ incidence.T
    left, right = np.nonzero(
        np.triu(
            100 * intersections
            >= min_percent * (sizes[:, None] + sizes - intersections),
            1,
        )
    )
    nodes = tile["node"].to_numpy()
    return dict(zip("ab", contract_to_stars(nodes[left], nodes[right])))


def _count_exclusive_shingles(members: DataFrame, shingle_words: int) -> DataFrame:
    """Count the shingles of each `node` that occur in no other member. Nodes with none are omitted."""

    def count_shingles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, texts in iter_text_chunks(batch["text"], _COUNT_SHARD_BYTES):
                sets = shingle_sets(texts, shingle_words)
                nodes = np.repeat(batch["node"][rows].to_numpy(), list(map(len, sets)))
                shingles, first_indices, doc_freqs = np.unique(
                    np.concatenate(sets), return_index=True, return_counts=True
                )
                yield pa.record_batch(
                    {
                        "shingle": shingles.view(np.int64),
                        "holders": doc_freqs,
                        "node": nodes[first_indices],
                    }
                )

    counts = members.select("node", "text").mapInArrow(
        count_shingles, "shingle long, holders long, node long"
    )
    counts = counts.groupBy("shingle").agg(
        F.sum("holders").alias("holders"), F.min("node").alias("node")
    )
    return materialize(
        counts.filter("holders = 1").groupBy("node").agg(F.count("*").alias("own"))
    )


def _filter_linkable_members(
    members: DataFrame, exclusive_counts: DataFrame, load: Column, min_percent: int
) -> DataFrame:
    """Keep members that could gain a link, setting `in_core` on the largest class that needs no internal comparisons.

    A member's exclusive shingles bound the size of its matches. Two members that can each only match something smaller
    than themselves cannot be linked. The core class is either the set of such members or the largest component.
    """
    max_match_size = f"(n_shingles - coalesce(own, 0)) * {100 + min_percent} div {min_percent} - n_shingles"
    members = members.join(
        broadcast_if_small(exclusive_counts), "node", "left"
    ).withColumn("largest_partner", F.expr(max_match_size))
    needs_smaller_match = F.expr("largest_partner < n_shingles")
    min_sizes = materialize(
        members.filter(~needs_smaller_match)
        .groupBy("group")
        .agg(F.min("n_shingles").alias("smallest"))
    )
    members = members.join(broadcast_if_small(min_sizes), "group").filter(
        "largest_partner >= smallest"
    )

    classes = F.array_compact(F.array("component", F.when(needs_smaller_match, -1)))
    class_loads = (
        members.withColumn("class", F.explode(classes))
        .groupBy("group", "class")
        .agg(F.sum(load).alias("load"))
    )
    core_classes = materialize(
        class_loads.groupBy("group").agg(F.max_by("class", "load").alias("core"))
    )
    members = members.join(broadcast_if_small(core_classes), "group")
    return members.select(
        "group",
        "node",
        "n_shingles",
        "text",
        F.array_contains(classes, F.col("core")).alias("in_core"),
    )


def _verify_components(
    members: DataFrame, shingle_words: int, min_percent: int, forest: LSHForestConfig
) -> DataFrame:
    """Find each group's exact connected components. `members` is materialized, with node, group, n_shingles and text.

    A group's blocks form a tree, and each block is first compared with its parent. This resolves small groups and
    connects nearly all of a large near-duplicate group in linear time. A second pass compares only unresolved pairs.
    """
    verify = partial(
        _verify_tile_pairs, shingle_words=shingle_words, min_percent=min_percent
    )
    load = F.least(
        F.greatest("n_shingles", F.lit(forest.min_node_shingles))
        / forest.block_shingles,
        F.lit(1),
    )
    block_counts = materialize(
        members.groupBy("group").agg(F.ceil(F.sum(load)).alias("blocks"))
    )
    members = members.join(broadcast_if_small(block_counts), "group")
    parent_and_children = f"array_prepend(sequence({_FAN_OUT} * block + 1, {_FAN_OUT} * (block + 1)), (block - 1) div {_FAN_OUT})"
    paired_blocks = F.expr(
        f"filter({parent_and_children}, other -> other < blocks AND (other != block OR blocks = 1))"
    )
    links = materialize(
        map_tiles(
            members,
            assign_block("node", "blocks"),
            paired_blocks,
            verify,
            "a long, b long",
        )
    )
    components = find_connected_components(links)
    if block_counts.filter("blocks > 2").isEmpty():
        return components

    large_groups = members.filter("blocks > 2")
    exclusive_counts = _count_exclusive_shingles(large_groups, shingle_words)
    large_groups = large_groups.join(
        broadcast_if_small(components), "node", "left"
    ).withColumn("component", F.coalesce("component", "node"))
    new_links = materialize(
        over_open_pairs(
            _filter_linkable_members(large_groups, exclusive_counts, load, min_percent),
            load,
            verify,
            "a long, b long",
        )
    )
    return (
        components
        if new_links.isEmpty()
        else find_connected_components(
            new_links.union(components.select("component", "node"))
        )
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, min_percent: int, forest: LSHForestConfig
) -> DataFrame:
    """Return each row's key, doc_id, n_shingles and `first`: the doc_id and key of its component's minimum row."""
    if shingle_words < 1 or not 0 < min_percent <= 100:
        raise ValueError(
            "shingles need a word or more, and the threshold must be above 0 and at most 100"
        )
    texts = docs.select(*row_key(), "doc_id", F.col("text").cast("string"))
    sketch = partial(
        _compute_minhash_sketches, shingle_words=shingle_words, hashes=forest.hashes
    )
    sketch = make_text_udf(
        sketch, "n_shingles long, fingerprint binary, signature binary"
    )("text")
    rows = materialize(
        texts.withColumn("sketch", sketch).select(*ROW_KEY, "doc_id", "sketch.*")
    )

    sort_key = F.struct(F.isnull("doc_id").alias("has_no_id"), "doc_id", *ROW_KEY)
    nodes = rows.filter("n_shingles > 0").groupBy(
        "fingerprint", "n_shingles", "signature"
    )
    nodes = nodes.agg(F.min(sort_key).alias("first"), F.count("*").alias("copies"))
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()))

    entries = nodes.select("node", "signature").mapInArrow(
        partial(_generate_tree_keys, forest=forest), "key binary, node long"
    )
    compare = partial(_find_candidate_pairs, forest=forest, min_percent=min_percent)
    candidate_links = find_neighbour_links(
        entries.withColumn("payload", F.lit(b"")), compare, forest.region_size
    )
    prefix_buckets = nodes.select(
        F.explode(_prefix_hashes(forest)).alias("prefix"),
        "node",
        F.col("signature").alias("payload"),
    )
    is_candidate = partial(_candidate_mask, min_percent=min_percent)
    groups = merge_oversized_buckets(
        find_connected_components(candidate_links),
        prefix_buckets,
        is_candidate,
        forest.region_size,
        forest.block_signatures,
    )
    grouped_nodes = nodes.join(broadcast_if_small(groups), "node").withColumnRenamed(
        "component", "group"
    )
    grouped_nodes = materialize(
        grouped_nodes.select(
            "node", "group", "n_shingles", "first.id_hash", "first.text_hash"
        )
    )
    members = materialize(
        texts.join(broadcast_if_small(grouped_nodes), ROW_KEY)
        .drop("doc_id", *ROW_KEY)
        .distinct()
    )
    components = _verify_components(members, shingle_words, min_percent, forest)

    duplicate_nodes = nodes.join(broadcast_if_small(components), "node", "left")
    duplicate_nodes = duplicate_nodes.filter("copies > 1 OR component IS NOT NULL")
    duplicate_nodes = duplicate_nodes.withColumn(
        "component", F.coalesce("component", "node")
    )
    representatives = materialize(
        duplicate_nodes.groupBy("component").agg(F.min("first").alias("first"))
    )
    component_lookup = duplicate_nodes.select("fingerprint", "component").join(
        broadcast_if_small(representatives), "component"
    )
    rows = rows.join(
        broadcast_if_small(materialize(component_lookup)), "fingerprint", "left"
    )
    return rows.select(
        *ROW_KEY, "doc_id", "n_shingles", F.coalesce("first", sort_key).alias("first")
    )


def find_near_duplicate_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_JACCARD_PERCENT,
    forest: LSHForestConfig = LSHForestConfig(),
) -> DataFrame:
    """Return doc_id, n_shingles and component_id (the connected component's minimum doc_id) for each row of `docs`.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least `min_percent`. Null or blank
    text has no shingles and no links. Duplicate rows are treated like any other documents, and sharing an id alone
    does not link rows. The component_id is null only if every doc_id in the component is null.
    """
    rows = _assign_components(docs, shingle_words, min_percent, forest)
    return rows.select(
        "doc_id", "n_shingles", F.col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_percent: int = MIN_JACCARD_PERCENT,
    forest: LSHForestConfig = LSHForestConfig(),
) -> DataFrame:
    """Keep the row with the minimum doc_id in each component, unchanged and only once even if it is duplicated."""
    rows = _assign_components(docs, shingle_words, min_percent, forest)
    is_first = F.expr("id_hash = first.id_hash AND text_hash = first.text_hash").alias(
        "is_first"
    )
    duplicate_keys = (
        rows.groupBy(*ROW_KEY, is_first).count().filter("count > 1 OR NOT is_first")
    )
    duplicate_keys = materialize(duplicate_keys.drop("count"))
    deduplicated = with_row_key(docs).join(
        broadcast_if_small(duplicate_keys), ROW_KEY, "left_anti"
    )
    repeated_representatives = duplicate_keys.filter("is_first")
    if not repeated_representatives.isEmpty():
        duplicate_rows = with_row_key(docs).join(
            broadcast_if_small(repeated_representatives), ROW_KEY, "left_semi"
        )
        deduplicated = deduplicated.unionByName(
            duplicate_rows.groupBy(*ROW_KEY).agg(
                F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
            )
        )
    return deduplicated.select("row.*")
