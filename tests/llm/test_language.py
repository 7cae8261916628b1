import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from candlewick.llm.language import filter_by_language, train_language_identifier
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

SYLLABLES = {"aa": "ka lo mi ne su", "bb": "sch ung ei ä ver", "cc": "да не ко ми"}


def reference_code_length(training_texts, text, order):
    """Return the code length of `text` in bits, using byte-by-byte PPM with escape method C and exclusion."""
    counts_by_context = defaultdict(Counter)
    for training_text in training_texts:
        data = b"\xff" * order + training_text.encode().lower()
        for i in range(order, len(data)):
            for context_length in range(order + 1):
                counts_by_context[data[i - context_length : i]][data[i]] += 1
    data = b"\xff" * order + text.encode().lower()
    bits = 0.0
    for i in range(order, len(data)):
        excluded = set()
        for context_length in range(order, -1, -1):
            if byte_counts := counts_by_context.get(data[i - context_length : i]):
                total = sum(
                    count for byte, count in byte_counts.items() if byte not in excluded
                ) + len(byte_counts)
                bits += math.log2(total / byte_counts.get(data[i], len(byte_counts)))
                if data[i] in byte_counts:
                    break
                excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def training():
    return [
        (seed, generate_text(seed, 60, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(4)
    ]


@pytest.fixture(scope="module")
def identifier(spark, training):
    return train_language_identifier(
        documents(
            spark,
            [*training, (7, "unlabelled", None), (8, None, "dd"), (9, "123", "ee")],
        )
    )


def test_code_lengths_match_reference_implementation(identifier, training):
    texts = ["", "k", "Kalo MINE schung", "дане zzz 😀\x00", generate_text(99, 50)]
    expected = [
        [
            reference_code_length(
                [t for _, t, label in training if label == lang], text, 4
            )
            for lang in SYLLABLES
        ]
        for text in texts
    ]
    assert list(identifier.trees) == list(SYLLABLES)
    assert identifier.code_lengths([text.encode() for text in texts]) == pytest.approx(
        np.array(expected)
    )


@pytest.mark.parametrize("context", [b"kalo", b"zzka", b"zzzz", b"\xff" * 4])
def test_next_byte_probabilities_sum_to_one(identifier, context):
    ngrams = (int.from_bytes(context) << 8) + np.arange(256)
    assert np.exp2(-identifier.trees["aa"].bits(ngrams)).sum() == pytest.approx(1)


def test_handles_edge_cases_and_scores_long_text_without_truncation(spark, identifier):
    long_mixed_text = (
        generate_text(1, 2000, SYLLABLES["aa"])
        + (" " + generate_text(2, 1000, SYLLABLES["bb"])) * 400
    )
    docs_df = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, "12 + 3!"),
            (4, "коми"),
            (4, "коми"),
            (None, long_mixed_text),
        ],
    )
    predictions = [
        row[0] for row in docs_df.select(identifier.identify(F.col("text"))).collect()
    ]
    assert [prediction.lang for prediction in predictions] == [
        "und",
        "und",
        "und",
        "cc",
        "cc",
        "bb",
    ]
    assert [tuple(prediction)[1:] for prediction in predictions[:3]] == [(0, None)] * 3

    conflicting_df = with_conflicting_columns(docs_df)
    filtered_df = filter_by_language(conflicting_df, identifier, ["aa", "cc"])
    assert filtered_df.columns == conflicting_df.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [4, 4]


def test_tied_prediction_resolves_alphabetically_and_is_filtered_out(spark):
    docs_df = documents(spark, [(1, "same text", "zz"), (2, "same text", "yy")])
    identifier = train_language_identifier(docs_df)
    assert tuple(docs_df.select(identifier.identify(F.col("text"))).first()[0])[:2] == (
        "yy",
        0.5,
    )
    assert filter_by_language(docs_df, identifier).isEmpty()


def test_handles_empty_training_set(spark):
    identifier = train_language_identifier(documents(spark, []))
    docs_df = documents(spark, [(1, "word"), (2, "42")])
    assert {
        row[0].lang
        for row in docs_df.select(identifier.identify(F.col("text"))).collect()
    } == {"und"}
    assert [
        row.doc_id for row in filter_by_language(docs_df, identifier).collect()
    ] == [1]
