"""Score texts for several categories of harmful content with a chain of linear classifiers.

Each category has a logistic regression over the counts of selected words, stems and punctuation,
plus the probabilities of all preceding categories. Training uses out-of-fold probabilities, so
downstream models learn how reliable those predictions are on unseen texts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventknit import storage
from eventknit.llm.arrays import (
    to_binary_array,
    hash_spans,
    to_list_array,
    lookup_sorted,
    unpack_binary_array,
    to_struct_array,
)
from eventknit.llm.examples import sample_examples, sigmoid
from eventknit.llm.texts import ALPHANUMERIC, PUNCTUATION, TextBlock, map_texts

# Feature selection thresholds: a term's minimum document frequency and minimum chi-squared
# statistic against the category, both computed on each model's own training rows.
MIN_TERM_EXAMPLES = 3
MIN_CHI_SQUARED = 20.0

# A fixed-length prefix serves as a word's stem, covering even inflections not seen in training.
STEM_BYTES = 5

L2_PENALTY = 0.3
MAX_NEWTON_STEPS = 25
ROW_BATCH_SIZE = 2048


@dataclass(frozen=True)
class CategoryClassifier:
    """A single category's model. `weights` covers the selected `terms`, then the other features."""

    terms: np.ndarray
    weights: np.ndarray

    def predict(self, counts: np.ndarray, features: np.ndarray) -> np.ndarray:
        return sigmoid(
            _build_design_matrix(counts[:, self.terms], features) @ self.weights
        )


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain. The length feature is clipped to `max_bytes`, the longest training example."""

    vocabulary: np.ndarray
    links: dict[str, CategoryClassifier]
    max_bytes: int

    def score(self, text: Column | str) -> Column:
        """Return a struct of per-category probabilities. Null text is treated as empty."""
        fields = ", ".join(f"`{category}`: double" for category in self.links)
        return map_texts(text, self._predict, f"struct<{fields}>")

    def _predict(self, texts: TextBlock) -> pa.Array:
        counts = _count_terms(texts, self.vocabulary)
        features = _build_base_features(np.minimum(texts.sizes, self.max_bytes))
        probabilities = {}
        for category, classifier in self.links.items():
            probabilities[category] = classifier.predict(counts, features)
            features = np.column_stack([features, probabilities[category]])
        return to_struct_array(**probabilities)


def train_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    n_folds: int = 4,
    max_terms: int = 768,
    max_examples: int = 24_000,
    max_example_bytes: int = 128 * 2**20,
) -> ClassifierChain:
    """Fit a classifier chain to the 0/1 columns `categories` of `labels`, in that order.

    Trains on at most `max_examples` whole texts, up to `max_example_bytes` in total. See
    `sample_examples` for sampling and the handling of null IDs and duplicate rows. Spark selects
    and counts the top `max_terms` terms; only the counts are collected to the driver. A null label
    excludes its row from that category, and a category with no positive examples scores 0.
    """
    with storage.scratch_folder(docs.sparkSession, "chain") as scratch_dir:
        sample = sample_examples(
            docs, labels, categories, max_examples, max_example_bytes
        )
        sample = storage.materialize(sample, scratch_dir)
        vocabulary = _select_top_terms(sample, len(categories), max_terms)

        def count_terms(texts: TextBlock) -> pa.Array:
            bounds = np.arange(len(texts) + 1) * len(vocabulary)
            return to_binary_array(_count_terms(texts, vocabulary).ravel(), bounds)

        rows = sample.select(
            "draw",
            "targets",
            F.octet_length("text").alias("size"),
            map_texts("text", count_terms, "binary").alias("counts"),
        )
        rows = rows.toArrow().sort_by("draw")
    counts = unpack_binary_array(rows["counts"], np.uint8)[0].reshape(
        len(rows), len(vocabulary)
    )
    targets = (
        pc.list_flatten(rows["targets"]).to_numpy().reshape(len(rows), len(categories))
    )
    sizes = rows["size"].to_numpy()
    classifiers = fit_category_classifiers(
        counts, _build_base_features(sizes), targets, n_folds
    )
    return ClassifierChain(
        vocabulary, dict(zip(categories, classifiers)), int(sizes.max(initial=0))
    )


def score_toxicity(
    docs: DataFrame, chain: ClassifierChain, min_score: float = 0.5
) -> DataFrame:
    """Return `doc_id`, `score`, `predicted` and `categories` for every row.

    `categories` holds all probabilities. `score` is that of the last category, the overall label,
    and `predicted` is 1 when `score >= min_score`. Duplicate rows and null IDs are preserved.
    """
    scored = docs.select("doc_id", chain.score("text").alias("categories"))
    score = F.col("categories")[list(chain.links)[-1]]
    predicted = (score >= min_score).cast("int")
    return scored.select(
        "doc_id", score.alias("score"), predicted.alias("predicted"), "categories"
    )


def fit_category_classifiers(
    counts: np.ndarray, features: np.ndarray, targets: np.ndarray, n_folds: int
) -> list[CategoryClassifier]:
    """Fit one model per target column, adding out-of-fold predictions of earlier ones as features."""
    classifiers = [_fit_category_classifier(counts, features, targets[:, 0])]
    for prev_target, target in zip(targets.T, targets.T[1:]):
        features = np.column_stack(
            [features, predict_out_of_fold(counts, features, prev_target, n_folds)]
        )
        classifiers.append(_fit_category_classifier(counts, features, target))
    return classifiers


def predict_out_of_fold(
    counts: np.ndarray, features: np.ndarray, target: np.ndarray, n_folds: int
) -> np.ndarray:
    """Predict each row's probability with a model fitted on the other folds."""
    predictions = np.empty(len(target))
    for fold in range(n_folds):
        is_held_out = np.arange(len(target)) % n_folds == fold
        classifier = _fit_category_classifier(
            counts, features, np.where(is_held_out, np.nan, target)
        )
        predictions[is_held_out] = classifier.predict(
            counts[is_held_out], features[is_held_out]
        )
    return predictions


def _fit_category_classifier(
    counts: np.ndarray, features: np.ndarray, target: np.ndarray
) -> CategoryClassifier:
    """Fit an L2-regularized logistic regression on the labeled rows using Newton's method."""
    is_labeled = ~np.isnan(target)
    counts = counts[is_labeled]
    features = features[is_labeled]
    is_positive = target[is_labeled] >= 0.5
    if is_positive.all() or not is_positive.any():
        weights = np.zeros(features.shape[1])
        weights[0] = np.inf if is_positive.any() else -np.inf
        return CategoryClassifier(np.zeros(0, int), weights)

    n_with_term = np.count_nonzero(counts, axis=0)
    n_positive_with_term = np.count_nonzero(counts[is_positive], axis=0)
    chi2_scores = _chi_squared(
        float(len(counts)), float(is_positive.sum()), n_with_term, n_positive_with_term
    )
    term_indices = np.flatnonzero(
        (n_with_term >= MIN_TERM_EXAMPLES) & (chi2_scores >= MIN_CHI_SQUARED)
    )
    counts = counts[:, term_indices]
    weights = np.zeros(len(term_indices) + features.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        gradient = L2_PENALTY * weights
        hessian = L2_PENALTY * np.eye(len(weights))
        for batch_start in range(0, len(counts), ROW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + ROW_BATCH_SIZE)
            design = _build_design_matrix(counts[batch], features[batch])
            probabilities = sigmoid(design @ weights.astype(design.dtype))
            gradient += (probabilities - is_positive[batch]) @ design
            design *= np.sqrt(probabilities * (1 - probabilities))[:, None]
            hessian += design.T @ design
        step = np.linalg.solve(hessian, gradient)
        step_norm = np.abs(step).max()
        weights -= step / max(1, step_norm / 4)
        if step_norm < 0.01:
            break
    return CategoryClassifier(term_indices, weights)


def _chi_squared(n_rows, n_positive, n_with_term, n_positive_with_term):
    """Compute chi-squared for a 2x2 contingency table of scalars, arrays or Spark columns."""
    marginal_product = (
        n_positive * (n_rows - n_positive) * n_with_term * (n_rows - n_with_term)
    )
    return (
        n_rows
        * (n_positive_with_term * n_rows - n_with_term * n_positive) ** 2
        / (marginal_product + 1)
    )


def _select_top_terms(
    sample: DataFrame, n_categories: int, max_terms: int
) -> np.ndarray:
    """Return the sorted hashes of the terms with the highest chi-squared score in any category."""

    def list_terms(texts: TextBlock) -> pa.Array:
        doc_indices, hashes = _extract_terms(texts)
        order = np.argsort(doc_indices, kind="stable")
        return to_list_array(
            hashes[order],
            np.searchsorted(doc_indices[order], np.arange(len(texts) + 1)),
        )

    targets = [F.col("targets")[index] for index in range(n_categories)]
    count_exprs = [(F.count(target), F.count_if(target >= 0.5)) for target in targets]
    totals = sample.agg(*(F.array(*exprs) for exprs in count_exprs)).first()
    chi2_scores = [
        _chi_squared(*map(float, total), *exprs)
        for total, exprs in zip(totals, count_exprs)
    ]
    terms = F.array_distinct(map_texts("text", list_terms, "array<long>"))
    top_terms = (
        sample.select("targets", F.explode(terms).alias("term"))
        .groupBy("term")
        .agg(
            F.count("*").alias("n"),
            F.array_max(F.array(*chi2_scores)).alias("strength"),
        )
        .filter(
            (F.col("n") >= MIN_TERM_EXAMPLES)
            & (F.col("strength") >= MIN_CHI_SQUARED / 2)
        )
        .orderBy(F.desc("strength"), "term")
        .take(max_terms)
    )
    return np.array(sorted(row.term for row in top_terms), np.int64)


def _extract_terms(texts: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and hash of every lowercased word, stem and punctuation run."""
    words = texts.lower().words(ALPHANUMERIC)
    punctuation = texts.words(PUNCTUATION)
    word_docs, punct_docs = (
        np.repeat(np.arange(len(texts)), tokens.counts)
        for tokens in (words, punctuation)
    )
    long_words = np.flatnonzero(np.diff(words.offsets) >= STEM_BYTES)
    stem_hashes = ~hash_spans(
        words.letters, words.offsets[long_words], np.full(len(long_words), STEM_BYTES)
    )
    hashes = np.concatenate([words.hashes(), stem_hashes, punctuation.hashes()])
    return np.concatenate([word_docs, word_docs[long_words], punct_docs]), hashes.view(
        np.int64
    )


def _count_terms(texts: TextBlock, vocabulary: np.ndarray) -> np.ndarray:
    """Build the document-term count matrix, clipping counts to 255 to fit in a byte."""
    doc_indices, hashes = _extract_terms(texts)
    term_indices = lookup_sorted(vocabulary, hashes)
    flat_indices = (doc_indices * len(vocabulary) + term_indices)[term_indices >= 0]
    counts = np.bincount(flat_indices, minlength=len(texts) * len(vocabulary))
    return np.minimum(counts, 255).astype(np.uint8).reshape(len(texts), len(vocabulary))


def _build_base_features(sizes: np.ndarray) -> np.ndarray:
    """Build intercept and log-length features, since longer texts match more terms by chance."""
    return np.column_stack([np.ones(len(sizes)), np.log1p(sizes / 1000)])


def _build_design_matrix(counts: np.ndarray, features: np.ndarray) -> np.ndarray:
    return np.hstack([np.sqrt(counts, dtype=np.float32), features.astype(np.float32)])
