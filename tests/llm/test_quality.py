import random

import numpy as np
import pytest

from linegauge.llm.additive_model import BoostingConfig, fit_additive_model
from linegauge.llm.quality import QualityClassifier
from linegauge.sources.small import create_small_df
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    get_executed_plan,
    words,
)


def make_labels_df(spark, rows):
    return create_small_df(spark, rows, "doc_id BIGINT, quality INT").selectExpr(
        "*", "'x' AS text", "'x' AS label"
    )


def example(number: int) -> tuple[str, int]:
    """Return a (text, label) pair: synthetic prose (1) or one of three low-quality variants of it (0)."""
    doc_words = words(number, random.Random(number).randrange(30, 200))
    low_quality_texts = {
        0: "$$ ".join(doc_words),
        1: " ".join(doc_words[:3] * 30),
        2: "!! ".join(doc_words).upper(),
    }
    return (
        (low_quality_texts[number % 7], 0)
        if number % 7 in low_quality_texts
        else (" ".join(doc_words) + ".", 1)
    )


def test_pairwise_interaction_is_required_to_learn_xor():
    features = np.random.default_rng(7).normal(size=(6000, 5))
    labels = ((features[:, 1] > 0) ^ (features[:, 3] > 0)).astype(float)

    def compute_accuracy(config: BoostingConfig) -> float:
        model = fit_additive_model(features[:4000], labels[:4000], config)
        return ((model.probabilities(features[4000:]) >= 0.5) == labels[4000:]).mean()

    assert compute_accuracy(BoostingConfig(pairs=0)) < 0.6
    assert compute_accuracy(BoostingConfig(pairs=1)) > 0.95


def test_reloaded_model_classifies_held_out_documents(spark, folder):
    examples = dict(enumerate(map(example, range(700)), start=100))
    documents_df = make_documents_df(
        spark,
        make_edge_case_rows()
        + [(doc_id, text) for doc_id, (text, _) in examples.items()],
    )
    train_labels = [
        (doc_id, label) for doc_id, (_, label) in examples.items() if doc_id < 600
    ]
    edge_case_labels = [
        (0, 0),
        (51, 1),
        (51, 0),
        (3, None),
        (4, 7),
        (None, 1),
        (9999, 1),
    ]
    fitted = QualityClassifier.fit(
        documents_df,
        make_labels_df(spark, train_labels + edge_case_labels),
        max_training_rows=400,
    )
    fitted.save(spark, f"{folder}/model.json")
    loaded = QualityClassifier.load(spark, f"{folder}/model.json")

    scores = documents_df.select(fitted.score(), loaded.score()).collect()
    assert all(
        0 <= fitted_score == loaded_score <= 1 for fitted_score, loaded_score in scores
    )
    filtered_df = loaded.keep_good(documents_df.filter("doc_id >= 600"))
    assert (filtered_df.columns, "Exchange" in get_executed_plan(filtered_df)) == (
        documents_df.columns,
        False,
    )
    assert {row.doc_id for row in filtered_df.collect()} == {
        doc_id for doc_id, (_, label) in examples.items() if doc_id >= 600 and label
    }


@pytest.mark.parametrize(
    ("labels", "score"),
    [([], 0.5), ([(1, 1), (2, 1)], 0.75)],
    ids=["no labels", "one class"],
)
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, score):
    documents_df = make_documents_df(spark, [(1, "one"), (2, None)])
    classifier = QualityClassifier.fit(documents_df, make_labels_df(spark, labels))
    assert [
        actual for (actual,) in documents_df.select(classifier.score()).collect()
    ] == pytest.approx([score] * 2)
    assert classifier.keep_good(make_documents_df(spark, [])).count() == 0
