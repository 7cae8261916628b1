"""Tests for the quality and toxicity classifiers. All low-quality and toxic samples are synthetic."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlewick.llm.features import SparseRows
from candlewick.llm.quality import (
    FactorisationMachine,
    fit_factorisation_machine,
    filter_by_quality,
    train_quality_classifier,
)
from candlewick.llm.toxicity import CATEGORY_SEEDS, fit_chain, train_chain
from tests.llm.corpus import documents, generate_text, with_conflicting_columns


def make_sparse_rows(rows):
    indices = np.array([index for row in rows for index in row], np.int32)
    return SparseRows(
        indices, np.ones(len(indices), np.float32), np.cumsum([0, *map(len, rows)])
    )


def test_factorisation_machine_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorisationMachine(0.3, rng.normal(size=9), rng.normal(size=(9, 4)))
    features = {1: 0.5, 4: -2.0, 7: 1.5, 8: 1.0}
    rows = SparseRows(
        np.array(list(features)), np.array(list(features.values())), np.array([0, 0, 4])
    )
    linear_term = sum(model.weights[index] * value for index, value in features.items())
    pairwise_term = sum(
        model.factors[a] @ model.factors[b] * features[a] * features[b]
        for a, b in combinations(features, 2)
    )
    assert model.forward(rows)[0] == pytest.approx(
        [0.3, 0.3 + linear_term + pairwise_term]
    )


def test_factorisation_machine_learns_feature_interactions():
    rows = make_sparse_rows([[0, 2], [0, 3], [1, 2], [1, 3]] * 16)
    targets = np.array([1.0, 0, 0, 1] * 16)
    assert (
        (fit_factorisation_machine(rows, targets, 4, 4, 10).forward(rows)[0] > 0)
        == targets
    ).all()


def test_quality_classifier_generalises_and_handles_edge_cases(spark):
    def generate_low_quality_text(seed):
        return [
            generate_text(seed, 60).upper().replace(" ", "!! "),
            generate_text(seed, 60).replace(" ", " | "),
            "spam " * seed,
        ][seed % 3]

    rows = [
        (n, generate_low_quality_text(n) if n % 4 == 0 else generate_text(n, 20 + n))
        for n in range(8, 200)
    ]
    docs = with_conflicting_columns(
        documents(
            spark,
            [*rows, (1, None), (2, ""), (None, generate_text(1, 200_000)), rows[-1]],
        )
    )
    label_rows = [(n, int(n % 4 > 0)) for n in range(8, 150)] + [
        (1, 0),
        (9, None),
        (None, 1),
        (10, 1),
    ]
    classifier = train_quality_classifier(
        docs,
        spark.createDataFrame(label_rows, "doc_id long, quality int"),
        ["n_chars", "lang"],
    )
    assert all(
        0 <= row[0] <= 1 for row in docs.select(classifier.score(docs)).collect()
    )
    filtered_docs = filter_by_quality(docs, classifier)
    assert filtered_docs.columns == docs.columns
    assert [row.doc_id for row in filtered_docs.filter("doc_id >= 150").collect()] == [
        n for n in [*range(150, 200), 199] if n % 4
    ]


def test_quality_score_defaults_to_half_without_labels(spark):
    docs = documents(spark, [(1, "text"), (2, None)])
    labels = spark.createDataFrame([], "doc_id long, quality int")
    classifier = train_quality_classifier(docs.limit(0), labels)
    assert [row[0] for row in docs.select(classifier.score(docs)).collect()] == [
        0.5,
        0.5,
    ]


def test_chain_weights_earlier_classifier_positively_only_if_it_generalises():
    targets = (np.arange(300) // 2 % 4 == 0).astype(float)
    folds = np.arange(300) // 2 % 3
    predictive_features = make_sparse_rows([[int(target)] for target in targets])
    id_features = make_sparse_rows(
        [range(row // 2 * 30, row // 2 * 30 + 30) for row in range(300)]
    )
    generalising_chain, overfit_chain = (
        fit_chain(rows, {"first": targets, "second": targets}, folds)
        for rows in (predictive_features, id_features)
    )
    assert overfit_chain.predict(id_features)[targets == 1, 0].min() > 0.5
    assert (
        generalising_chain.links["second"].earlier_weights[0]
        > 0
        > overfit_chain.links["second"].earlier_weights[0]
    )


def test_chain_distinguishes_categories_and_handles_edge_cases(spark):
    suffixes = ["", "", "", "you IDIOT, you moron", "worthless scum"]
    rows = [(n, f"{generate_text(n, 80)} {suffixes[n % 5]}") for n in range(300)]
    docs = with_conflicting_columns(
        documents(spark, [*rows, rows[3], (400, None), (None, "idiot")])
    )
    label_rows = [(n, int(n % 5 > 2)) for n in range(300)] + [
        (400, 0),
        (5, None),
        (None, 1),
    ]
    chain = train_chain(
        docs,
        spark.createDataFrame(label_rows, "doc_id long, toxic int"),
        ["toxic"],
        CATEGORY_SEEDS,
    )
    expected_by_text = {
        None: [],
        "": [],
        generate_text(500, 100_000): [],
        f"{generate_text(501, 80)} Moron! Idiot! you": ["insult", "toxic"],
        f"{generate_text(502, 20_000)} {'worthless scum ' * 20}": ["contempt", "toxic"],
    }
    predictions = (
        documents(spark, enumerate(expected_by_text))
        .select(chain.probabilities(F.col("text")))
        .collect()
    )
    assert [
        [name for name, probability in row[0].asDict().items() if probability >= 0.5]
        for row in predictions
    ] == list(expected_by_text.values())


def test_chain_without_labels_flags_nothing(spark):
    docs = documents(spark, [(1, "idiot")])
    labels = spark.createDataFrame([], "doc_id long, rude int, toxic int")
    assert (
        max(
            docs.select(
                train_chain(docs, labels, ["rude", "toxic"]).probabilities(
                    F.col("text")
                )
            ).first()[0]
        )
        < 0.5
    )
