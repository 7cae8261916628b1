import random
from itertools import combinations

import numpy as np
import pytest

from candlewick.llm import near_duplicates
from candlewick.llm.near_duplicates import (
    LSHForestConfig,
    drop_near_duplicates,
    find_near_duplicate_components,
    prefix_neighbours,
)
from candlewick.llm.tiles import over_open_pairs
from tests.llm.corpus import (
    documents,
    least_reachable,
    generate_text,
    spaced_words,
    collect_sorted_tuples,
    with_conflicting_columns,
)


def brute_force_clusters(texts, size):
    tokenized = map(spaced_words, texts)
    shingle_sets = [
        {
            tuple(words[i : i + size])
            for i in range(max(len(words) - size + 1, bool(words)))
        }
        for words in tokenized
    ]
    pairs = combinations(
        [doc_id for doc_id, shingles in enumerate(shingle_sets) if shingles], 2
    )
    edges = [
        (a, b)
        for a, b in pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= 80 * len(shingle_sets[a] | shingle_sets[b])
    ]
    component_ids = least_reachable(range(len(texts)), edges)
    return sorted(
        (
            (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
            for doc_id in component_ids
        ),
        key=repr,
    )


def apply_random_edits(text, n_edits, seed):
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}at{i}"
    return " ".join(words)


@pytest.mark.parametrize("size", [2, 5])
def test_loose_cluster_and_edit_chain_match_brute_force(spark, size):
    base = generate_text(1, 60 * size)
    chain = [generate_text(2, 60 * size)]
    for step in range(25):
        chain.append(apply_random_edits(chain[-1], 4, step))
    texts = [
        *(apply_random_edits(base, seed % 10, seed) for seed in range(150)),
        *chain,
        *(generate_text(seed, 40) for seed in range(3, 30)),
    ]
    random.Random(0).shuffle(texts)
    components_df = find_near_duplicate_components(
        documents(spark, enumerate(texts)),
        size,
        forest=LSHForestConfig(block_shingles=4000),
    )
    assert collect_sorted_tuples(components_df) == brute_force_clusters(texts, size)


def test_prunes_candidate_pairs_for_pages_sharing_a_template(spark, monkeypatch):
    def spy_over_open_pairs(members_df, *args):
        candidate_counts.update(members_df.groupBy("in_core").count().collect())
        return over_open_pairs(members_df, *args)

    template = " ".join(f"t{i}" for i in range(101))
    candidate_counts = {}
    suffixes = [
        " ".join(f"own{page}at{i}" for i in range(20 + page % 10))
        for page in range(200)
    ]
    texts = [*(f"{template} {suffix}" for suffix in suffixes), template]
    monkeypatch.setattr(near_duplicates, "over_open_pairs", spy_over_open_pairs)
    components_df = find_near_duplicate_components(
        documents(spark, enumerate(texts)),
        2,
        forest=LSHForestConfig(block_shingles=4000),
    )
    assert collect_sorted_tuples(components_df) == brute_force_clusters(texts, 2)
    assert candidate_counts == {True: 120, False: 1}


def test_pairs_among_documents_sharing_a_long_passage_match_brute_force(spark):
    def generate_words(prefix, count):
        return " ".join(f"{prefix}at{i}" for i in range(count))

    def has_same_signature_prefix(pair):
        first, second = near_duplicates._compute_minhash_sketches(
            [text.encode() for text in pair], 2, 3
        )["signature"]
        return first == second

    # Jaccard similarity is exactly 0.8 within a pair and 0.5 across pairs. Use a single tree so that
    # no other tree can compensate for an oversized prefix bucket.
    base_texts = [
        f"{generate_words('passage', 61)} {generate_words(f'pair{pair_id}', 20)}"
        for pair_id in range(600)
    ]
    pairs = [
        [f"{base} {generate_words(f'{side}{pair_id}', 10)}" for side in "ab"]
        for pair_id, base in enumerate(base_texts)
    ]
    texts = [text for pair in filter(has_same_signature_prefix, pairs) for text in pair]
    components_df = find_near_duplicate_components(
        documents(spark, enumerate(texts)),
        2,
        forest=LSHForestConfig(trees=1, region_size=4),
    )
    assert (
        len(
            set(collect_sorted_tuples(components_df))
            ^ set(brute_force_clusters(texts, 2))
        )
        == 0
    )


def test_counts_exclusive_shingles_with_spillable_hash_aggregate(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(near_duplicates, "materialize", lambda df: df)
    members_df = spark.createDataFrame(
        enumerate(["a b c", "b d d", "a b", "e f", "f g h"]), "node long, text string"
    )
    exclusive_counts_df = near_duplicates._count_exclusive_shingles(members_df, 1)
    exclusive_counts_df.explain()
    assert "HashAggregate(keys=[shingle" in capsys.readouterr().out
    assert dict(exclusive_counts_df.collect()) == {0: 1, 1: 1, 3: 1, 4: 2}


def test_handles_threshold_boundary_short_texts_and_long_text_suffixes(spark):
    long_text = " ".join(f"w{i}" for i in range(100_000))
    different_suffix_text = long_text[:400_000] + " " + generate_text(5, 40_000)
    texts = [
        "a b c d e",
        "A\tb c  d e f",
        "a b c d",
        "solo",
        "SOLO",
        "É",
        "é",
        "",
        "",
        None,
        None,
        " \n",
    ]
    texts += [
        long_text,
        long_text + " more",
        different_suffix_text,
        "x y x y x y",
        "y x y",
    ]
    actual = collect_sorted_tuples(
        find_near_duplicate_components(documents(spark, enumerate(texts)), 2)
    )
    assert actual == brute_force_clusters(texts, 2)
    assert {(1, 5, 0), (2, 3, 2), (4, 1, 3), (6, 1, 6), (8, 0, 8)} < set(actual)


def test_handles_null_and_duplicate_ids_and_conflicting_columns(spark):
    first, second, third = (generate_text(seed, 50) for seed in range(3))
    rows = [
        (5, first),
        (5, first),
        (None, first),
        (5, second),
        (9, second + " end"),
        (None, third),
        (7, ""),
        (8, None),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    components_df = find_near_duplicate_components(docs_df).select(
        "doc_id", "component_id"
    )
    assert collect_sorted_tuples(components_df) == [
        (5, 5),
        (5, 5),
        (5, 5),
        (7, 7),
        (8, 8),
        (9, 5),
        (None, 5),
        (None, None),
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df.select("doc_id", "text")) == sorted(
        [rows[0], rows[3], *rows[5:]], key=repr
    )


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).isEmpty()


def test_prefix_depth_adapts_to_region_density():
    def get_neighbours_of_last(labels):
        keys = np.array([[0, *map(int, label)] for label in labels], np.uint8)
        pairs = prefix_neighbours(
            keys, len(keys) - 1, LSHForestConfig(min_depth=1, region_size=4)
        )
        return sorted(labels[i] for left_indices, _ in pairs for i in left_indices)

    assert get_neighbours_of_last(["0000", "1100", "1200", "1210"]) == ["1100", "1200"]
    assert get_neighbours_of_last(["1000", "1010", "1020", "1100", "1200", "1210"]) == [
        "1200"
    ]
    assert get_neighbours_of_last(["1000", "1010", "1020", "1030", "1040", "1100"]) == [
        "1010",
        "1020",
        "1030",
        "1040",
    ]
    assert get_neighbours_of_last(["1000", "2000"]) == []
