import random
from collections import Counter

import pytest

from candlewick.llm.mixing import assign_cyclic_weights, plan_mix
from tests.llm.corpus import documents, collect_sorted_tuples, with_conflicting_columns

WEIGHT_SCHEMA = "source string, weight double"


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    docs_df = documents(
        spark, [(1, "", "xx", source) for source in ["b", None, "a", "B", "é", "a", ""]]
    )
    assert dict(assign_cyclic_weights(docs_df, [5, 2, 1]).collect()) == {
        "": 5,
        "B": 2,
        "a": 1,
        "b": 5,
        "é": 2,
        None: 1,
    }


def test_thresholds_match_sort_based_sampling_and_samples_nest_across_budgets(spark):
    rng, budgets = random.Random(1), [0.2, 0.7, 1.5]
    rows = [
        (n, "w " * rng.randint(0, 40), "xx", rng.choice(["hot", "hot", "cold", None]))
        for n in range(400)
    ]
    docs_df = documents(spark, rows)
    mix = plan_mix(
        docs_df, assign_cyclic_weights(docs_df, [5, 2, 1]), budgets, bucket_bits=4
    )
    sorted_rows = sorted(mix.sized.collect(), key=lambda row: row.draw)
    previous_copies = Counter()
    for budget in budgets:
        report, cumulative_sizes = {
            row.doc_id: row for row in mix.report(budget).collect()
        }, Counter()
        for doc in (report[row.doc_id] for row in sorted_rows if row.size):
            full_epochs, remainder = divmod(doc.target, doc.source_size)
            assert doc.copies == full_epochs + (
                cumulative_sizes[doc.source] + doc.size / 2 <= remainder
            )
            cumulative_sizes[doc.source] += doc.size
        copies = Counter(
            row.doc_id for row in mix.apply(docs_df.repartition(3), budget).collect()
        )
        assert (
            previous_copies
            <= copies
            == Counter({doc_id: row.copies for doc_id, row in report.items()})
        )
        previous_copies = copies


def test_redistributes_excess_budget_from_small_sources(spark):
    sizes = {"tiny": 10, "small": 150, "large": 800, "unweighted": 40, "wordless": 0}
    docs_df = documents(
        spark, [(1, "w " * size, "xx", source) for source, size in sizes.items()]
    )
    weights_df = spark.createDataFrame(
        [
            ("tiny", 8.0),
            ("small", 1.0),
            ("large", 1.0),
            ("wordless", 1.0),
            ("gone", 9.0),
        ],
        WEIGHT_SCHEMA,
    )
    mix = plan_mix(docs_df, weights_df, [1.5, 5])
    targets = {"tiny": 20, "small": 300, "large": 1180, "unweighted": 0, "wordless": 0}
    assert dict(mix.report(1.5).select("source", "target").collect()) == pytest.approx(
        targets
    )
    assert dict(mix.report(5).select("source", "target").collect()) == pytest.approx(
        targets | {"large": 1600}
    )


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    rows = [
        (1, "a b", "xx", None),
        (1, "a b", "xx", None),
        (None, None, None, None),
        (None, "w " * 300_000, "xx", ""),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    mix = plan_mix(docs_df, assign_cyclic_weights(docs_df, [1]), [2])
    assert collect_sorted_tuples(mix.report(2).select("doc_id", "size", "copies")) == [
        (1, 2, 2),
        (1, 2, 2),
        (None, 0, 2),
        (None, 300_000, 2),
    ]
    assert (
        mix.apply(docs_df, 2).columns == docs_df.columns
        and mix.apply(docs_df, 2).count() == 8
    )
    with pytest.raises(ValueError):
        mix.report(1)


def test_handles_empty_input(spark):
    docs_df = documents(spark, [])
    assert (
        plan_mix(docs_df, assign_cyclic_weights(docs_df, [1]), [1.5])
        .report(1.5)
        .isEmpty()
    )
