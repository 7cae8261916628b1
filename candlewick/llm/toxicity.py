"""Toxicity scoring with a classifier chain (Read et al., "Classifier Chains for Multi-label Classification", 2011).

Categories are predicted sequentially by logistic regression on hashed words and word prefixes. Each classifier also
takes the probabilities of the preceding categories as features. Training uses out-of-fold probabilities to avoid
target leakage, so downstream classifiers learn how reliable the upstream predictions are on unseen documents.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.arrays import (
    from_list_array,
    offsets_to_row_indices,
    row_sums,
    splitmix64,
    sigmoid,
    to_list_array,
)
from candlewick.llm.features import SparseRows, count_hashed_features
from candlewick.llm.frames import draw, labelled_sample
from candlewick.llm.text import ALPHANUMERIC_TOKEN_PATTERN, make_text_udf, split_words

FOLDS = 3
SAMPLE_ROWS = 10_000
SAMPLE_BYTES = 32_000_000

# Seed words used to derive weak category labels for documents annotated only as toxic.
CATEGORY_SEEDS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "trash",
        "vermin",
        "worthless",
    ),
    "threat": ("destroy", "hurt", "kill", "punch", "shoot", "stab"),
}

_HASH_BITS = 20
_STEM_BYTES = (5, 7)
_MIN_POSITIVES, _MIN_EVIDENCE = 2, 1.5
_PENALTY, _STEPS = 1.0, 100


def _extract_features(texts: list[bytes]) -> SparseRows:
    """Extract hashed word and stem features. Length normalisation is mild, so a few words still matter in long texts."""
    words = split_words(texts, ALPHANUMERIC_TOKEN_PATTERN)
    text_indices = offsets_to_row_indices(words.offsets)
    hashes = [words.hashes]
    row_indices = [text_indices]
    for stem_bytes in _STEM_BYTES:
        has_stem = words.lengths > stem_bytes
        hashes.append(
            splitmix64(words.heads[has_stem] & np.uint64((1 << 8 * stem_bytes) - 1))
        )
        row_indices.append(text_indices[has_stem])
    counts = count_hashed_features(
        np.concatenate(hashes), np.concatenate(row_indices), len(texts), _HASH_BITS
    )
    length_norm = ((1 + np.diff(words.offsets) / 200) ** -0.25).astype(np.float32)
    return counts._replace(
        values=np.sqrt(counts.values) * np.repeat(length_norm, np.diff(counts.offsets))
    )


class CategoryClassifier(NamedTuple):
    """Logistic regression model for a single category."""

    bias: float
    word_weights: np.ndarray
    earlier_weights: np.ndarray

    def predict(self, features: SparseRows, upstream_probs: np.ndarray) -> np.ndarray:
        """Predict this category's probability. `upstream_probs` has one column per preceding category."""
        word_scores = row_sums(
            self.word_weights[features.indices] * features.values, features.offsets
        )
        return sigmoid(
            self.bias
            + word_scores
            + (upstream_probs * self.earlier_weights).sum(axis=1)
        )


def fit_category_classifier(
    features: SparseRows, upstream_probs: np.ndarray, targets: np.ndarray
) -> CategoryClassifier:
    """Fit an L2-regularised logistic regression using accelerated gradient descent.

    Only words that are clearly more frequent in positive documents are selected, each scaled according to its
    log-count ratio (Wang and Manning, "Baselines and Bigrams", 2012). This keeps benign text from offsetting an insult.
    """
    is_positive = targets >= 0.5
    pos_counts = np.bincount(
        features.indices[np.repeat(is_positive, np.diff(features.offsets))],
        minlength=1 << _HASH_BITS,
    )
    neg_counts = np.bincount(features.indices, minlength=1 << _HASH_BITS) - pos_counts
    prior = (is_positive.sum() + 0.5) / (len(targets) + 2)
    buckets = np.flatnonzero(pos_counts >= _MIN_POSITIVES)
    log_ratios = np.log(
        (pos_counts[buckets] + 0.5) / (neg_counts[buckets] * prior / (1 - prior) + 0.5)
    )
    buckets = buckets[log_ratios >= _MIN_EVIDENCE]
    scales = np.square(log_ratios[log_ratios >= _MIN_EVIDENCE] / 2)

    bucket_to_col = np.full(1 << _HASH_BITS, -1, np.int32)
    bucket_to_col[buckets] = np.arange(len(buckets))
    selected = np.flatnonzero(bucket_to_col[features.indices] >= 0)
    col_idx = bucket_to_col[features.indices[selected]].astype(np.intp)
    dense = np.column_stack([np.ones(len(targets)), upstream_probs])
    design = SparseRows(
        col_idx,
        features.values[selected] * scales[col_idx],
        np.searchsorted(selected, features.offsets),
    )
    design = design.extend(
        np.broadcast_to(len(buckets) + np.arange(dense.shape[1]), dense.shape), dense
    )

    base_logit = np.log(prior / (1 - prior))
    n_cols = len(buckets) + dense.shape[1]
    row_idx = offsets_to_row_indices(design.offsets)
    # Row sums give an upper bound on the loss curvature along each weight, and hence a safe per-weight step size.
    curvature_terms = design.values * row_sums(design.values, design.offsets)[row_idx]
    curvature = 0.25 * np.bincount(design.indices, curvature_terms, n_cols) + _PENALTY
    weights = lookahead = np.zeros(n_cols)
    for step in range(_STEPS):
        errors = (
            sigmoid(
                base_logit
                + row_sums(lookahead[design.indices] * design.values, design.offsets)
            )
            - targets
        )
        gradient = (
            np.bincount(design.indices, errors[row_idx] * design.values, n_cols)
            + _PENALTY * lookahead
        )
        weights, prev_weights = lookahead - gradient / curvature, weights
        lookahead = weights + step / (step + 3) * (weights - prev_weights)

    word_weights = np.zeros(1 << _HASH_BITS, np.float32)
    word_weights[buckets] = weights[: len(buckets)] * scales
    return CategoryClassifier(
        base_logit + weights[len(buckets)], word_weights, weights[len(buckets) + 1 :]
    )


@dataclass(frozen=True)
class ClassifierChain:
    """Per-category classifiers, stored in prediction order."""

    links: dict[str, CategoryClassifier]

    def predict(self, features: SparseRows) -> np.ndarray:
        """Return a probability matrix with one column per category."""
        probabilities = np.zeros((len(features.offsets) - 1, len(self.links)))
        for i, classifier in enumerate(self.links.values()):
            probabilities[:, i] = classifier.predict(features, probabilities[:, :i])
        return probabilities

    def probabilities(self, text: Column) -> Column:
        """Return a struct of per-category probabilities for the full text. Null is scored as an empty string."""

        def score(texts: list[bytes]) -> dict[str, np.ndarray]:
            return dict(zip(self.links, self.predict(_extract_features(texts)).T))

        return make_text_udf(
            score, ", ".join(f"`{category}` double" for category in self.links)
        )(text)


def fit_chain(
    features: SparseRows, targets: Mapping[str, np.ndarray], fold_ids: np.ndarray
) -> ClassifierChain:
    """Fit one classifier per category in order, using the out-of-fold probabilities of the preceding categories."""
    classifiers = {}
    oof_probs = np.zeros((len(fold_ids), len(targets)))
    for i, (category, target) in enumerate(targets.items()):
        upstream_probs = oof_probs[:, :i]
        classifiers[category] = fit_category_classifier(
            features, upstream_probs, target
        )
        for fold in (
            np.unique(fold_ids) if i + 1 < len(targets) and target.any() else ()
        ):
            train_idx = np.flatnonzero(fold_ids != fold)
            holdout_idx = np.flatnonzero(fold_ids == fold)
            classifier = fit_category_classifier(
                features.take(train_idx), upstream_probs[train_idx], target[train_idx]
            )
            oof_probs[holdout_idx, i] = classifier.predict(
                features.take(holdout_idx), upstream_probs[holdout_idx]
            )
    return ClassifierChain(classifiers)


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    category_seeds: Mapping[str, Sequence[str]] | None = None,
    num_folds: int = FOLDS,
    sample_rows: int = SAMPLE_ROWS,
    sample_bytes: int = SAMPLE_BYTES,
) -> ClassifierChain:
    """Train a chain to predict the binary `categories` columns of `labels`, in order, from the `text` of `docs`.

    `category_seeds` prepends weakly labelled subcategories: a document is positive for one if it is positive for
    the last of `categories` and contains one of its seed words. Training uses at most `sample_rows` labelled
    documents and `sample_bytes` of text, and identical texts are assigned to the same fold. Label rows containing
    nulls are dropped and conflicting labels are averaged. A category with no positive examples is never predicted.
    """

    def featurize(texts: list[bytes]) -> dict[str, pa.Array]:
        sparse = _extract_features(texts)
        return {
            "indices": to_list_array(sparse.indices, sparse.offsets),
            "values": to_list_array(sparse.values, sparse.offsets),
        }

    def derive_weak_label(seeds: Sequence[str]) -> Column:
        has_seed = F.col("text").rlike(
            rf"(?iU)\b(?:{'|'.join(map(re.escape, seeds))})\b"
        )
        parent_label = F.element_at("targets", -1)
        return F.when((parent_label > 0) & has_seed, parent_label).otherwise(0.0)

    category_seeds = category_seeds or {}
    category_labels = labels.select("doc_id", *categories)
    training_data = labelled_sample(
        docs.select("doc_id", "text"), category_labels, sample_rows, sample_bytes
    ).select(
        make_text_udf(featurize, "indices array<int>, values array<float>")(
            "text"
        ).alias("features"),
        F.concat(
            F.array(*map(derive_weak_label, category_seeds.values())), "targets"
        ).alias("targets"),
        draw("text").alias("place"),
        "doc_id",
    )
    table = training_data.select("features.*", "targets", "place", "doc_id").toArrow()
    table = table.sort_by([("place", "ascending"), ("doc_id", "ascending")])

    (indices, offsets), (values, _) = from_list_array(
        table["indices"]
    ), from_list_array(table["values"])
    all_categories = [*category_seeds, *categories]
    targets = dict(
        zip(
            all_categories,
            from_list_array(table["targets"])[0].reshape(-1, len(all_categories)).T,
        )
    )
    return fit_chain(
        SparseRows(indices, values, offsets),
        targets,
        table["place"].to_numpy() % num_folds,
    )
