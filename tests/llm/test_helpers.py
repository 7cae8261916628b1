import random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from candlewick.llm import graph
from candlewick.llm.frames import bounded_sample, draw, labelled_sample
from candlewick.llm.graph import find_connected_components, contract_to_stars
from candlewick.llm.neighbours import find_neighbour_links
from candlewick.llm.tallies import partition_counts, merge_shard_counts
from candlewick.llm.text import (
    ALPHANUMERIC_TOKEN_PATTERN,
    WHITESPACE_TOKEN_PATTERN,
    iter_text_chunks,
    split_words,
)
from tests.llm.corpus import (
    alphanumeric_words,
    documents,
    least_reachable,
    spaced_words,
    collect_sorted_tuples,
)


@pytest.mark.parametrize(
    "pattern, split",
    [
        (WHITESPACE_TOKEN_PATTERN, spaced_words),
        (ALPHANUMERIC_TOKEN_PATTERN, alphanumeric_words),
    ],
)
@given(
    st.lists(
        st.text("aAb\x00\x1c \n\x0b.Éé\xa0_" + "x" * 12, max_size=60),
        min_size=1,
        max_size=5,
    )
)
def test_hashes_are_equal_iff_words_are_equal(pattern, split, texts):
    tokenized = split_words([text.encode() for text in texts], pattern)
    words = [word for text in texts for word in split(text)]
    assert np.diff(tokenized.offsets).tolist() == [len(split(text)) for text in texts]
    assert (
        len(set(zip(words, tokenized.hashes)))
        == len(set(words))
        == len(set(tokenized.hashes))
    )


def test_long_word_hashes_depend_on_every_byte_and_its_position():
    words = ["x" * 40, *["x" * i + "y" + "x" * (39 - i) for i in range(40)], "x" * 41]
    assert len(
        set(split_words([" ".join(words).encode()], WHITESPACE_TOKEN_PATTERN).hashes)
    ) == len(words)


def test_chunking_never_splits_a_text():
    chunks = list(
        iter_text_chunks(pa.array(["a" * 500, None, "b", "c" * 500, ""]), 100)
    )
    assert [text for _, texts in chunks for text in texts] == [
        b"a" * 500,
        b"",
        b"b",
        b"c" * 500,
        b"",
    ]
    assert [row_slice for row_slice, _ in chunks] == [
        slice(0, 1),
        slice(1, 4),
        slice(4, 5),
    ]


@given(
    st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), min_size=1, max_size=40)
)
def test_star_contraction_preserves_connected_components(edges):
    roots, nodes = contract_to_stars(*np.array(edges).T)
    expected_roots = least_reachable({node for edge in edges for node in edge}, edges)
    assert dict(zip(nodes, roots)) == {
        node: root for node, root in expected_roots.items() if node != root
    }


def test_connected_components_merge_a_chain_spanning_many_tasks(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges_df = spark.createDataFrame(
        [*zip(chain, chain[1:]), (70, 71), (80, 80)], "a long, b long"
    )
    assert dict(
        find_connected_components(edges_df, links_per_task=20).collect()
    ) == dict.fromkeys(range(60), 0) | {70: 70, 71: 70}


def test_small_graphs_still_use_distributed_connected_components(spark, monkeypatch):
    monkeypatch.setattr(
        graph,
        "connected_components",
        components_spy := Mock(wraps=graph.connected_components),
    )
    edges_df = spark.createDataFrame([(3, 2), (2, 1), (7, 8), (9, 9)], "a long, b long")
    assert dict(find_connected_components(edges_df).collect()) == {
        1: 1,
        2: 1,
        3: 1,
        7: 7,
        8: 7,
    }
    components_spy.assert_called_once()


@pytest.mark.parametrize("window", [3, 11])
def test_links_neighbours_across_partition_and_batch_boundaries(
    spark, small_partitions, window
):
    def pair_at_window_distance(rows, start):
        right_indices = np.arange(max(start, window), len(rows))
        return right_indices - window, right_indices

    entries_df = spark.range(60).selectExpr(
        "binary(string(id div 25)) AS key", "id AS node", "binary('') AS payload"
    )
    edges = find_neighbour_links(entries_df, pair_at_window_distance, window).collect()
    assert least_reachable(range(60), edges) == {
        node: node % window for node in range(60)
    }


def test_partition_and_merge_round_trip_sums_counts_by_key():
    counts = np.array([[2**63 + 5, 7, 2**63 + 5, 0], [1, 2**40, 3, 0]], np.uint64)
    [(_, _, merged)] = merge_shard_counts(
        [partition_counts(counts, 1, 1), partition_counts(counts, 1, 1)], 1
    )
    assert dict(merged.T.tolist()) == {2**63 + 5: 8, 7: 2**41, 0: 0}


def test_bounded_sample_respects_per_stratum_budget(spark):
    df = spark.range(3000).selectExpr(
        "id", "IF(id < 10, 'rare', 'common') AS kind", "IF(id = 5, 5000, 2) AS cost"
    )
    sample_df = bounded_sample(df, draw("id"), F.col("cost"), 1000, F.col("kind"))
    cost_by_stratum = dict(sample_df.groupBy("kind").sum("cost").collect())
    assert cost_by_stratum["rare"] == 18 and 450 <= cost_by_stratum["common"] <= 500


def test_labelled_sample_averages_labels_and_deduplicates_documents(spark):
    docs_df = documents(
        spark, [(1, "a"), (1, "a"), (2, None), (3, "c"), (None, "d")]
    ).select("doc_id", "text")
    labels_df = spark.createDataFrame(
        [(1, 1), (1, 0), (2, 1), (3, None), (None, 1), (9, 1)], "doc_id long, good int"
    )
    assert collect_sorted_tuples(labelled_sample(docs_df, labels_df, 100, 1000)) == [
        (1, "a", [0.5]),
        (2, None, [1.0]),
    ]
