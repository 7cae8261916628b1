"""Document quality classifier using a factorisation machine over word, structural and metadata features.

Each feature has a weight and a low-dimensional latent vector, and each pairwise interaction is the dot product of
two such vectors (Rendle, "Factorization Machines", 2010). The sum over all pairs is half the difference between
the square of the sum and the sum of the squares, so scoring a document is linear in its number of features.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from candlewick.llm.arrays import (
    from_list_array,
    hash_columns,
    offsets_to_row_indices,
    row_sums,
    run_starts,
    sigmoid,
    to_list_array,
)
from candlewick.llm.features import SparseRows, count_hashed_features
from candlewick.llm.frames import draw, labelled_sample
from candlewick.llm.text import (
    WHITESPACE_TOKEN_PATTERN,
    HashedWords,
    make_text_udf,
    split_words,
)

RANK = 8
EPOCHS = 4
SAMPLE_ROWS = 10_000
SAMPLE_BYTES = 64_000_000
MIN_SCORE = 0.5

_WORD_BITS = 16
_METADATA_SLOTS = 1 << 12
_STRUCTURE_SLOTS = 1 << 9
_SLOTS = (1 << _WORD_BITS) + _METADATA_SLOTS + _STRUCTURE_SLOTS
_BINS = 16

_BATCH_ROWS = 64
_MIN_STEPS = 300
_WEIGHT_STEP, _FACTOR_STEP = 0.3, 0.02
_WEIGHT_DECAY, _FACTOR_DECAY = 1e-3, 1e-2

# Byte classes whose relative frequencies are used as structural features.
_BYTE_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "#$%&*+<=>@\\^_`{}~",
    "|",
    "\n",
    " \t",
)
_BYTE_CLASS_MATRIX = np.array(
    [[chr(byte) in members for members in _BYTE_CLASSES] for byte in range(256)], float
)


def _structural_features(
    texts: list[bytes], words: HashedWords, counts: SparseRows
) -> np.ndarray:
    """Compute features in [0, 1]: character class ratios, length, letters per word and four repetition metrics."""
    sizes = np.diff(words.offsets)
    n_words = np.maximum(sizes, 1)
    text_indices = offsets_to_row_indices(words.offsets)
    histograms = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    class_counts = histograms @ _BYTE_CLASS_MATRIX
    n_bytes = histograms.sum(axis=1)
    class_ratios = class_counts / np.maximum(n_bytes, 1)[:, None]

    bigram_starts = np.flatnonzero(text_indices[1:] == text_indices[:-1])
    first = words.hashes[bigram_starts]
    second = words.hashes[bigram_starts + 1]
    bigram_counts = count_hashed_features(
        hash_columns([first, second]), text_indices[bigram_starts], len(texts), 30
    )
    statistics = [
        np.log1p(sizes) / 12,
        (n_bytes - class_counts[:, 1:].sum(axis=1)) / n_words / 20,
        row_sums(counts.values - 1, counts.offsets) / n_words,
        np.sqrt(row_sums(counts.values * (counts.values - 1), counts.offsets))
        / n_words,
        np.bincount(text_indices[bigram_starts], first == second, len(texts)) / n_words,
        row_sums(bigram_counts.values - 1, bigram_counts.offsets) / n_words,
    ]
    return np.minimum(np.column_stack([np.sqrt(class_ratios), *statistics]), 1)


def _extract_features(texts: list[bytes], *metadata: pa.Array) -> SparseRows:
    """Build a unit-norm bag of words, raw and binned structural features, and one indicator per metadata value."""
    words = split_words(texts, WHITESPACE_TOKEN_PATTERN)
    counts = count_hashed_features(
        words.hashes, offsets_to_row_indices(words.offsets), len(texts), _WORD_BITS
    )
    term_freqs = (
        counts.values / np.diff(words.offsets)[offsets_to_row_indices(counts.offsets)]
    )
    statistics = _structural_features(texts, words, counts)
    value_indices = np.broadcast_to(
        _SLOTS - _STRUCTURE_SLOTS + (_BINS + 2) * np.arange(statistics.shape[1]),
        statistics.shape,
    )
    bin_indices = value_indices + 1 + np.ceil(statistics * _BINS).astype(int)
    indicator_indices = np.column_stack(
        [
            bin_indices,
            *[
                (1 << _WORD_BITS) + column.to_numpy() % _METADATA_SLOTS
                for column in metadata
            ],
        ]
    )
    word_features = counts._replace(values=np.sqrt(term_freqs, dtype=np.float32))
    return word_features.extend(
        np.hstack([value_indices, indicator_indices]),
        np.hstack([statistics, np.full(indicator_indices.shape, 0.5)]),
    )


def _metadata_hashes(docs: DataFrame, names: Sequence[str]) -> list[Column]:
    """Hash metadata columns as categorical features. Numbers are bucketed on a log2 scale; null is its own category."""

    def to_category(name: str) -> Column:
        if isinstance(docs.schema[name].dataType, NumericType):
            return F.signum(name) * F.rint(
                F.log2(F.abs(F.col(name).cast("double")) + 1)
            )
        return F.col(name)

    return [F.xxhash64(F.lit(name), to_category(name)) for name in names]


@dataclass
class FactorisationMachine:
    """Model parameters: a global bias, plus a linear weight and a latent factor vector per feature."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each row's logit, along with the intermediate scaled factors and their per-row sums."""
        scaled_factors = self.factors.take(rows.indices, axis=0) * rows.values[:, None]
        factor_sums = row_sums(scaled_factors, rows.offsets)
        feature_terms = self.weights[rows.indices] * rows.values - 0.5 * np.einsum(
            "ij,ij->i", scaled_factors, scaled_factors
        )
        logits = (
            self.bias
            + row_sums(feature_terms.astype(float), rows.offsets)
            + 0.5 * np.square(factor_sums, dtype=float).sum(axis=1)
        )
        return logits, scaled_factors, factor_sums


def fit_factorisation_machine(
    rows: SparseRows, targets: np.ndarray, n_features: int, rank: int, epochs: int
) -> FactorisationMachine:
    """Minimise log loss with mini-batch AdaGrad. Small datasets are trained for extra epochs."""
    rng = np.random.default_rng(0)
    prior_log_odds = float(np.log((targets.sum() + 1) / ((1 - targets).sum() + 1)))
    is_seen = np.bincount(rows.indices, minlength=n_features)[:, None] > 0
    factors = (rng.normal(0, 0.01, (n_features, rank)) * is_seen).astype(np.float32)
    model = FactorisationMachine(
        prior_log_odds, np.zeros(n_features, np.float32), factors
    )
    if not len(targets):
        return model

    weight_accumulator = np.full(n_features, 1, np.float32)
    factor_accumulator = np.full((n_features, rank), 0.01, np.float32)
    n_batches = -(-len(targets) // _BATCH_ROWS)
    for _ in range(max(epochs, _MIN_STEPS // n_batches)):
        for sample_indices in np.array_split(rng.permutation(len(targets)), n_batches):
            batch = rows.take(sample_indices)
            logits, scaled_factors, factor_sums = model.forward(batch)
            order = np.argsort(batch.indices)
            feature_starts = run_starts(batch.indices[order])
            row_indices = offsets_to_row_indices(batch.offsets)[order]
            weight_grads = (sigmoid(logits) - targets[sample_indices]).astype(
                np.float32
            )[row_indices] * batch.values[order]
            other_factor_sums = factor_sums.take(
                row_indices, axis=0
            ) - scaled_factors.take(order, axis=0)
            active_features = batch.indices[order[feature_starts]]
            for parameters, accumulator, grad_terms, learning_rate, decay in (
                (
                    model.weights,
                    weight_accumulator,
                    weight_grads,
                    _WEIGHT_STEP,
                    _WEIGHT_DECAY,
                ),
                (
                    model.factors,
                    factor_accumulator,
                    weight_grads[:, None] * other_factor_sums,
                    _FACTOR_STEP,
                    _FACTOR_DECAY,
                ),
            ):
                gradient = (
                    np.add.reduceat(grad_terms, feature_starts)
                    + decay * parameters[active_features]
                )
                accumulator[active_features] += gradient**2
                parameters[active_features] -= (
                    learning_rate * gradient / np.sqrt(accumulator[active_features])
                )
    return model


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted factorisation machine and the metadata columns it uses in addition to `text`."""

    machine: FactorisationMachine
    metadata: Sequence[str]

    def score(self, docs: DataFrame) -> Column:
        """Return a column with the probability that each full text is high quality. Null text is scored as empty."""

        def predict_proba(
            texts: list[bytes], *metadata: pa.Array
        ) -> dict[str, np.ndarray]:
            return {
                "score": sigmoid(
                    self.machine.forward(_extract_features(texts, *metadata))[0]
                )
            }

        return make_text_udf(predict_proba, "score double")(
            "text", *_metadata_hashes(docs, self.metadata)
        )["score"]


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    rank: int = RANK,
    epochs: int = EPOCHS,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> QualityClassifier:
    """Train on the `text` and `metadata` columns of `docs` to predict `labels.quality` (1 is good), joined on `doc_id`.

    The training sample is capped at `sample_rows` labelled documents and `sample_bytes` of text. Null labels are
    ignored and conflicting labels are averaged. If there are no labels, every document scores 0.5.
    """

    def featurize(texts: list[bytes], *hashes: pa.Array) -> dict[str, pa.Array]:
        rows = _extract_features(texts, *hashes)
        return {
            "indices": to_list_array(rows.indices, rows.offsets),
            "values": to_list_array(rows.values, rows.offsets),
        }

    metadata_cols = [f"metadata_{i}" for i in range(len(metadata))]
    inputs = docs.select("doc_id", "text", *_metadata_hashes(docs, metadata)).toDF(
        "doc_id", "text", *metadata_cols
    )
    sample = labelled_sample(
        inputs, labels.select("doc_id", "quality"), sample_rows, sample_bytes
    )
    features = make_text_udf(featurize, "indices array<int>, values array<float>")(
        "text", *metadata_cols
    )
    featurized = sample.select(
        features.alias("features"), "targets", draw(*inputs.columns).alias("place")
    )
    table = (
        featurized.select("features.*", "targets", "place").toArrow().sort_by("place")
    )

    (indices, offsets), (values, _) = from_list_array(
        table["indices"]
    ), from_list_array(table["values"])
    model = fit_factorisation_machine(
        SparseRows(indices, values, offsets),
        from_list_array(table["targets"])[0],
        _SLOTS,
        rank,
        epochs,
    )
    return QualityClassifier(model, tuple(metadata))


def filter_by_quality(
    docs: DataFrame, classifier: QualityClassifier, min_score: float = MIN_SCORE
) -> DataFrame:
    """Return the rows of `docs` that score at least `min_score`, unchanged."""
    return docs.filter(classifier.score(docs) >= min_score)
