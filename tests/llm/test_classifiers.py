"""Test toxicity and quality classifier accuracy on held-out rows. All text is synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgehouse.llm import quality, toxicity
from lodgehouse.llm.factorization import FactorizationMachine
from lodgehouse.llm.logistic import calibrate, sigmoid
from tests.llm.support import EDGE_CASE_ROWS, make_documents, generate_text
from tests.support import sort_nulls_first, collect_rows

EDGE_CASE_LABELS = [
    (None, 1),
    (1000, None),
    (1004, 0),
    (1004, 1),
    (1006, 7),
    (555_555, 1),
]


def make_labels(spark, label_column, rows):
    return spark.createDataFrame(rows, f"doc_id long, {label_column} int")


def test_factorization_machine_adds_pairwise_interaction_terms():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=5)
    factors = rng.normal(size=(4, 3))
    interactions = (
        factors[0] @ factors[2] + factors[0] @ factors[3] + factors[2] @ factors[3]
    )
    expected = sigmoid(
        np.array([weights[[0, 2, 3, 4]].sum() + interactions / 3**0.5, weights[4]])
    )
    actual = FactorizationMachine(weights, factors).probabilities(
        np.array([0, 2, 3]), [0, 3, 3]
    )
    assert actual == pytest.approx(expected)


def test_learns_interactions_that_a_linear_model_cannot(spark):
    # Each word is equally common in toxic and clean texts. Only the pair determines the label.
    cases = [("filthy", "zorgans", 1), ("filthy", "boots", 0)]
    cases += [("hunt", "zorgans", 0), ("hunt", "boots", 1)]
    examples = [cases[doc_id % 4] for doc_id in range(1200)]
    rows = [
        (doc_id, f"{a} {generate_text(doc_id, 12)} {b}")
        for doc_id, (a, b, _) in enumerate(examples)
    ]
    docs = make_documents(spark, rows)
    labels = make_labels(
        spark, "toxic", [(doc_id, examples[doc_id][2]) for doc_id in range(1000)]
    )

    def compute_accuracy(rank):
        scored = toxicity.score_toxicity(
            docs, toxicity.fit_toxicity_model(docs, labels, rank=rank)
        )
        held_out = collect_rows(scored, "doc_id", "predicted")[1000:]
        return np.mean(
            [predicted == examples[doc_id][2] for doc_id, predicted in held_out]
        )

    assert compute_accuracy(rank=8) > 0.95
    assert compute_accuracy(rank=0) < 0.8


def test_learns_interactions_between_infrequent_non_predictive_words(spark):
    # None of these words predicts the label alone, and 600 filler words are each more frequent.
    cases = [("filthy", "zorgans", 1), ("filthy", "boots", 0)]
    cases += [("hunt", "zorgans", 0), ("hunt", "boots", 1)]
    rng = random.Random(0)
    filler = [f"w{i}" for i in range(600)]
    examples = [
        (f"{a} {generate_text(doc_id, 4)} {b}", toxic)
        for doc_id, (a, b, toxic) in enumerate(cases * 200)
    ]
    examples += [
        (" ".join(rng.sample(filler, 100) + ["oaf"] * toxic), toxic)
        for toxic in [0, 1] * 1500
    ]
    docs = make_documents(
        spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)]
    )
    labels = make_labels(
        spark,
        "toxic",
        [(doc_id, toxic) for doc_id, (_, toxic) in enumerate(examples)][200:],
    )
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, labels))
    held_out = collect_rows(scored, "doc_id", "predicted")[:200]
    assert (
        np.mean([predicted == examples[doc_id][1] for doc_id, predicted in held_out])
        > 0.95
    )


def test_detects_insults_at_any_position_without_overfitting_to_duplicates(spark):
    rng = random.Random(0)
    insults = ["blockhead", "nitwit", "dunce", "oaf"]

    def make_text(doc_id):
        return " ".join(
            [generate_text(doc_id, 60), *rng.sample(insults, 2 * (doc_id % 8 == 0))]
        )

    duplicates = [
        (doc_id, f"{generate_text(7000, 60)} violin oaf dunce")
        for doc_id in range(2000, 2300)
    ]
    unseen = [
        (3000, f"{generate_text(3, 20_000)} Nitwit, OAF!"),
        (3001, f"{generate_text(4, 30)} violin"),
    ]
    rows = [
        *((doc_id, make_text(doc_id)) for doc_id in range(800)),
        *duplicates,
        *unseen,
        *EDGE_CASE_ROWS,
    ]
    labels = [
        *((k, int(k % 8 == 0)) for k in range(600)),
        *((k, 1) for k, _ in duplicates),
        *EDGE_CASE_LABELS,
    ]
    docs = make_documents(spark, rows)
    model = toxicity.fit_toxicity_model(
        docs, make_labels(spark, "toxic", labels), max_rows=850
    )
    filtered = toxicity.drop_toxic(docs, model)
    assert filtered.dtypes == docs.dtypes
    expected = [
        row
        for row in rows
        if not any(word in (row[1] or "").lower() for word in insults)
    ]
    assert collect_rows(filtered, "doc_id", "text") == sort_nulls_first(expected)


@pytest.mark.parametrize("known", [[], [(1004, 0)], [(1004, 1)], EDGE_CASE_LABELS])
def test_scores_every_row_with_few_or_no_labels(spark, known):
    docs = make_documents(spark, EDGE_CASE_ROWS)
    model = toxicity.fit_toxicity_model(docs, make_labels(spark, "toxic", known))
    toxicity_scores = toxicity.score_toxicity(docs, model)
    quality_scores = quality.score_quality(docs, make_labels(spark, "quality", known))
    for scored, prior in ((toxicity_scores, 0.01), (quality_scores, 0.5)):
        actual = collect_rows(scored, "doc_id", "score")
        assert [doc_id for doc_id, _ in actual] == [
            doc_id for doc_id, _ in sort_nulls_first(EDGE_CASE_ROWS)
        ]
        for _, score in actual:
            assert 0 <= score <= 1 if known else score == pytest.approx(prior)


def test_empty_input_returns_no_scores(spark):
    empty_docs = make_documents(spark, [])
    model = toxicity.fit_toxicity_model(
        empty_docs, make_labels(spark, "toxic", EDGE_CASE_LABELS)
    )
    assert toxicity.score_toxicity(empty_docs, model).collect() == []
    assert (
        quality.score_quality(
            empty_docs, make_labels(spark, "quality", EDGE_CASE_LABELS)
        ).collect()
        == []
    )


def test_calibration_recovers_true_probabilities():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(20_000, 1)) * 10
    fitted = calibrate(
        scores, (rng.random(20_000) < sigmoid(scores[:, 0] / 5 - 1)).astype(int)
    )
    assert (fitted.weights[0], fitted.bias) == pytest.approx((0.2, -1), rel=0.1)


def test_co_training_improves_metadata_view_on_unlabelled_sources(spark):
    def make_text(doc_id):
        words = generate_text(doc_id, 80).split()
        return " ".join(words if doc_id % 2 else [word[::-1] for word in words])

    # Even IDs are low quality. Only sources 0 and 1 have labels, and layout is not predictive.
    source = (F.col("doc_id") % 2 + 2 * (F.col("doc_id") >= 200).cast("int")).cast(
        "string"
    )
    docs = make_documents(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(2200)]
    ).withColumn("source", source)
    features = quality.extract_features(docs)
    labels = make_labels(
        spark, "quality", [(doc_id, doc_id % 2) for doc_id in range(200)]
    )

    def compute_accuracy(model, score_column):
        scores = collect_rows(model.score(features), "doc_id", score_column)[200:]
        return np.mean([(score >= 0.5) == doc_id % 2 for doc_id, score in scores])

    baseline, co_trained = (
        quality.co_train(features, labels, rounds) for rounds in (0, 2)
    )
    assert min(co_trained.pseudo_labels.values()) > 0
    assert compute_accuracy(baseline, "metadata_score") < 0.8
    assert compute_accuracy(co_trained, "metadata_score") > 0.95
    assert compute_accuracy(co_trained, "score") > 0.97
