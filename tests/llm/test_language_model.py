import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from candlewick.llm import tallies
from candlewick.llm.language_model import estimate_discounts, load_model, train_model
from tests.llm.corpus import (
    documents,
    generate_text,
    spaced_words,
    with_conflicting_columns,
)

START, END = 0, 1


def build_reference_model(texts, order):
    """Return a function that computes P(word | history) with a dict-based modified Kneser-Ney recursion."""
    counts = defaultdict(Counter)
    for text in texts:
        tokens = [START, *spaced_words(text), END]
        for i in range(1, len(tokens)):
            ngram = tuple(tokens[max(i - order + 1, 0) : i + 1])
            counts[len(ngram)][ngram] += 1
    for n in range(order, 1, -1):
        counts[n - 1].update(ngram[1:] for ngram in counts[n])
    counts_by_history = defaultdict(dict)
    discounts_by_order = {}
    for n in range(1, order + 1):
        counts_of_counts = Counter(counts[n].values())
        discounts_by_order[n] = estimate_discounts(
            [counts_of_counts[count] for count in (1, 2, 3, 4)]
        )
        for ngram, count in counts[n].items():
            counts_by_history[ngram[:-1]][ngram[-1]] = count

    def probability(history, word):
        lower_order_prob = (
            probability(history[1:], word) if history else 1 / (len(counts[1]) + 1)
        )
        if not (next_word_counts := counts_by_history.get(history)):
            return lower_order_prob
        discounts = discounts_by_order[len(history) + 1]
        word_count = next_word_counts.get(word, 0)
        discounted_mass = sum(
            discounts[min(count, 3)] for count in next_word_counts.values()
        )
        return (
            word_count
            - discounts[min(word_count, 3)]
            + discounted_mass * lower_order_prob
        ) / sum(next_word_counts.values())

    return probability


def reference_score(probability, text, order):
    tokens = (START, *spaced_words(text), END)
    return sum(
        math.log10(probability(tokens[max(i - order + 1, 0) : i], tokens[i]))
        for i in range(1, len(tokens))
    )


def score_texts(spark, model, texts):
    return [
        row[0]
        for row in documents(spark, enumerate(texts))
        .select(model.score(F.col("text")))
        .collect()
    ]


def skewed_text(seed):
    rng = random.Random(seed)
    return " ".join(
        f"w{int(rng.paretovariate(0.6))}" for _ in range(rng.randint(0, 60))
    )


TRAINING_TEXTS = [
    *map(skewed_text, range(80)),
    None,
    "",
    "W1\tw1\nÉ é",
    "same again",
    "same again",
]
EVALUATION_TEXTS = [
    None,
    "",
    "never seen",
    "w1",
    "É É",
    *map(skewed_text, range(78, 84)),
]


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_reference_model(spark, monkeypatch, order):
    monkeypatch.setattr(tallies, "FAN_OUT", 2 if order == 3 else tallies.FAN_OUT)
    model = train_model(
        with_conflicting_columns(documents(spark, enumerate(TRAINING_TEXTS))),
        order,
        shard_bytes=1600,
    )
    probability = build_reference_model(TRAINING_TEXTS, order)
    scores = score_texts(spark, model, EVALUATION_TEXTS)
    assert model.shards > 2
    assert [row.log10_probability for row in scores] == pytest.approx(
        [reference_score(probability, t, order) for t in EVALUATION_TEXTS]
    )

    counts = Counter(
        token for text in TRAINING_TEXTS for token in [*spaced_words(text), END]
    )
    assert model.train_tokens == counts.total()
    for row, text in zip(scores, EVALUATION_TEXTS):
        token_counts = [counts[token] for token in [*spaced_words(text), END]]
        baseline = sum(
            math.log10((count + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
            for count in token_counts
        )
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            sum(map(bool, token_counts)),
        )
        assert row.unigram_log10_probability == pytest.approx(baseline)
        assert row.perplexity == pytest.approx(
            10 ** (-row.log10_probability / len(token_counts))
        )


@pytest.mark.parametrize(
    "history", [(START,), ("w1", "w1"), ("unknown", "w2"), ("unknown", "unknown")]
)
def test_reference_model_probabilities_sum_to_one(history):
    probability = build_reference_model(TRAINING_TEXTS, 3)
    vocabulary = {word for text in TRAINING_TEXTS for word in spaced_words(text)} | {
        END,
        "unknown",
    }
    assert sum(probability(history, word) for word in vocabulary) == pytest.approx(1)


def test_discounts_use_counts_of_counts_or_fall_back_to_defaults():
    assert estimate_discounts([100, 50, 30, 15]) == pytest.approx([0, 0.5, 1.1, 2.0])
    assert (
        estimate_discounts([5, 0, 1, 1]).tolist()
        == estimate_discounts([1, 1, 9, 1]).tolist()
        == [0, 0.5, 1, 1.5]
    )


def test_handles_empty_training_set(spark):
    [row] = score_texts(spark, train_model(documents(spark, [])), ["two words"])
    assert tuple(row) == (3, 0, 0.0, 1.0, 0.0)


def test_model_loaded_from_remote_storage_scores_very_long_text(spark, tmp_path):
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.models.link./all", tmp_path.as_uri()
    )
    training_texts = [generate_text(1, 30), "ka lo " * 5]
    long_text = "ka lo " * 600_000
    train_model(
        documents(spark, enumerate(training_texts)), path="viewfs://models/all/first"
    )
    [row] = score_texts(
        spark, load_model(spark, "viewfs://models/all/first"), [long_text]
    )
    short_score, longer_score = (
        reference_score(build_reference_model(training_texts, 3), "ka lo " * repeats, 3)
        for repeats in (2, 3)
    )
    assert row.log10_probability == pytest.approx(
        short_score + (longer_score - short_score) * 599_998
    )
