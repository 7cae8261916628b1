import math

import numpy as np

from candlewick.llm.embeddings import ProjectionSearchConfig, find_embedding_components
from tests.llm.corpus import (
    least_reachable,
    collect_sorted_tuples,
    with_conflicting_columns,
)

VECTOR_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_clusters(matrix, labels):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= 0.93)
        & (labels[:, None] == labels)
        & ~np.eye(len(unit_vectors), dtype=bool)
    )
    component_ids = least_reachable(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return {
        (vec_id, adjacency[vec_id].sum(), component_ids[vec_id])
        for vec_id in component_ids
    }


def make_vector_with_similarity(vector, cosine, rng):
    unit_vector = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= orthogonal @ unit_vector * unit_vector
    return cosine * unit_vector + math.sqrt(
        1 - cosine**2
    ) * orthogonal / np.linalg.norm(orthogonal)


def test_threshold_pairs_and_cluster_larger_than_window_match_brute_force(spark):
    rng = np.random.default_rng(1)
    base_vectors = rng.normal(size=(600, 32))
    threshold_vectors = [
        make_vector_with_similarity(vector, 0.93 + (1e-9 if i % 2 else -1e-9), rng)
        for i, vector in enumerate(base_vectors[:200])
    ]
    dense_cluster = [
        make_vector_with_similarity(base_vectors[300], rng.uniform(0.9, 1), rng)
        for _ in range(150)
    ]
    matrix = np.array(
        [*base_vectors, *threshold_vectors, *dense_cluster, *[base_vectors[300]] * 30]
    )
    labels = (np.arange(len(matrix)) % 50 == 7).astype(int)
    vectors = spark.createDataFrame(
        list(zip(range(len(matrix)), matrix.tolist(), labels.tolist())), VECTOR_SCHEMA
    )
    actual = find_embedding_components(
        vectors, search=ProjectionSearchConfig(window=8, block_vectors=40)
    )
    assert set(collect_sorted_tuples(actual)) == brute_force_clusters(matrix, labels)


def test_large_label_group_with_shared_direction_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    base_vectors = rng.normal(size=(2000, 63))
    base_vectors /= np.linalg.norm(base_vectors, axis=1, keepdims=True)
    residuals = np.array(
        [
            *base_vectors,
            *(
                make_vector_with_similarity(vector, 0.651, rng)
                for vector in base_vectors
            ),
        ]
    )
    # The shared component raises cosine similarity to about 0.8 for unrelated vectors and 0.9302 for paired ones.
    matrix = np.column_stack([np.full(len(residuals), 2.0), residuals])
    vectors = spark.createDataFrame(
        [(vec_id, vector, 0) for vec_id, vector in enumerate(matrix.tolist())],
        VECTOR_SCHEMA,
    )
    actual = find_embedding_components(
        vectors, search=ProjectionSearchConfig(window=8, block_vectors=400)
    )
    assert (
        len(
            set(collect_sorted_tuples(actual))
            ^ brute_force_clusters(matrix, np.zeros(len(matrix)))
        )
        == 0
    )


def test_handles_edge_case_vectors_ids_and_columns(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    isolated_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2, 100)
    ]
    isolated_rows += [
        (1, [1.0, 1.0], None),
        (2, [1.0, 1.0], None),
        (3, [1.0, 1.0, 0.0], 1),
        (None, [1.0, 1.0], 2),
    ]
    connected_rows = [
        (5, [1e300, 1e300], 1),
        (6, [1e-310, 1e-310], 1),
        (6, [1e-310, 1e-310], 1),
        (None, [1.0, 1.0], 1),
    ]
    actual = find_embedding_components(
        with_conflicting_columns(
            spark.createDataFrame(isolated_rows + connected_rows, VECTOR_SCHEMA)
        )
    )
    expected = [(row[0], 0, row[0]) for row in isolated_rows] + [
        (row[0], 3, 5) for row in connected_rows
    ]
    assert collect_sorted_tuples(actual) == sorted(expected, key=repr)


def test_empty_input_returns_no_components(spark):
    assert find_embedding_components(spark.createDataFrame([], VECTOR_SCHEMA)).isEmpty()


def test_pass_count_grows_sublinearly_with_label_group_size():
    assert [
        ProjectionSearchConfig().needed(size, 0.93)
        for size in (0, 256, 10**4, 10**6, 10**9)
    ] == [1, 1, 16, 44, 167]
