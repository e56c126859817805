"""Tests for the quality and toxicity classifiers. Low-quality and toxic texts are synthetic."""

from __future__ import annotations

from random import Random

import numpy as np
import pytest

from eventknit.llm import quality, queries, toxicity
from eventknit.llm.examples import sample_examples
from tests.llm.support import EDGE_CASE_TEXTS, block, documents, generate_words, table
from tests.support.tables import to_multiset, collect_dicts


def test_sample_respects_row_and_byte_limits(spark):
    docs = documents(spark, [(n, "ten bytes!") for n in [*range(50), *range(50), None]])
    label_rows = [(n, 1) for n in [*range(40), 0, None]] + [(41, None)]
    labels = table(spark, "doc_id long, quality int", label_rows)
    limits = [(99, 999), (7, 999), (99, 55)]
    sizes = [
        sample_examples(docs, labels, ["quality"], *limit).count() for limit in limits
    ]
    assert sizes == [40, 7, 5]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: value.astype(float) for name, value in quality.init_weights(rng).items()
    }
    chunks = rng.integers(257, size=(4, quality.CHUNK_BYTES))
    is_good = np.array([True, False])

    def loss(overrides: dict) -> float:
        logits = (
            quality._forward(weights | overrides, chunks)[-1].reshape(2, 2).mean(axis=1)
        )
        return np.logaddexp(0, np.where(is_good, -logits, logits)).mean()

    for name, gradient in quality.compute_gradients(weights, chunks, is_good).items():
        delta = rng.normal(0, 1e-7, gradient.shape)
        loss_diff = loss({name: weights[name] + delta}) - loss(
            {name: weights[name] - delta}
        )
        assert loss_diff / 2 == pytest.approx((gradient * delta).sum(), rel=1e-3)


def test_quality_model_scores_entire_text(spark):
    good = [" ".join(generate_words(n, 60)) for n in range(40)]
    noisy = [text.replace(" ", "### ") for text in good]
    model = quality.fit_network(
        block(*good, *noisy), np.arange(80) < 40, steps=80, seed=0
    )
    clean = " ".join(generate_words(99, 20_000))
    docs = documents(
        spark, [(1, clean), (1, clean), (None, clean), (2, clean + noisy[0] * 900)]
    )
    assert to_multiset(quality.filter_by_quality(docs, model)) == to_multiset(
        docs.filter("doc_id IS DISTINCT FROM 2")
    )
    scored = collect_dicts(
        quality.score_quality(documents(spark, enumerate(EDGE_CASE_TEXTS)), model)
    )
    unbatched_scores = [model.probabilities(block(text))[0] for text in EDGE_CASE_TEXTS]
    assert [row["score"] for row in scored] == pytest.approx(unbatched_scores, abs=1e-5)


@pytest.mark.parametrize("marks, score", [([], 1), ([(1, 0, 0), (2, None, None)], 0)])
def test_empty_or_single_class_labels_give_constant_scores(spark, marks, score):
    docs = documents(spark, [(1, None), (2, "text")])
    empty_df = documents(spark, [])
    labels = table(spark, "doc_id long, quality int, toxic int", marks)
    model = quality.train_quality_model(docs, labels)
    chain = toxicity.train_chain(docs, labels, ["quality", "toxic"])
    assert [row.score for row in quality.score_quality(docs, model).collect()] == [
        score
    ] * 2
    assert [row.score for row in toxicity.score_toxicity(docs, chain).collect()] == [
        0,
        0,
    ]
    assert (
        quality.filter_by_quality(empty_df, model).isEmpty()
        and toxicity.score_toxicity(empty_df, chain).isEmpty()
    )


def test_out_of_fold_predictions_do_not_leak_labels():
    rng = np.random.default_rng(0)
    counts = rng.integers(2, size=(200, 3), dtype=np.uint8)
    features = np.ones((200, 1))
    target = counts[:, 0].astype(float)
    first_fold = np.arange(200) % 4 == 0
    baseline, flipped = (
        toxicity.predict_out_of_fold(counts, features, labels, 4)
        for labels in (target, np.where(first_fold, 1 - target, target))
    )
    assert ((baseline == flipped) == first_fold).all()


def test_classifier_chain_learns_each_category_and_uses_earlier_predictions(spark):
    rng, rows, label_rows = Random(0), [], []
    for n in range(600):
        insult = rng.random() < 0.15
        threat = rng.random() < 0.1
        words = generate_words(n, 30) + ["Dolt!"] * insult + ["smite"] * threat
        rows.append((n, " ".join(rng.sample(words, len(words)))))
        label_rows.append(
            (n, int(insult), None if n % 9 == 0 else int(threat), int(insult or threat))
        )
    labels = table(spark, "doc_id long, insult int, threat int, toxic int", label_rows)
    chain = toxicity.train_chain(
        documents(spark, rows), labels, ["insult", "threat", "toxic"]
    )
    assert (chain.links["toxic"].weights[-2:] > 1).all()

    texts = [
        "you dolt!",
        " ".join(generate_words(1_000, 50_000)) + " smite",
        *EDGE_CASE_TEXTS,
    ]
    scored = toxicity.score_toxicity(
        documents(spark, [(None, text) for text in texts]), chain
    )
    actual = [
        (*(round(p) for p in row.categories), row.predicted) for row in scored.collect()
    ]
    assert actual == [
        (1, 0, 1, 1),
        (0, 1, 1, 1),
        *[(0, 0, 0, 0)] * len(EDGE_CASE_TEXTS),
    ]


@pytest.mark.parametrize(
    "report, label, least",
    [
        (queries.quality_scores, "quality", [0.95, 0.99]),
        (queries.toxicity_scores, "toxic", [0.99, 0.8]),
    ],
)
def test_held_out_recall_meets_minimum_for_both_classes(
    spark, large_sample_dir, report, label, least
):
    labels = queries.read_corpus_table(spark, large_sample_dir, "labels")
    rows = (
        report(spark, large_sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
        .toPandas()
    )
    assert ((rows.predicted == rows[label]).groupby(rows[label]).mean() >= least).all()
