import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from bargain_radar.llm import quality
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, random_text, words

LABEL_SCHEMA = "doc_id bigint, quality int"
NUM_LABELED_DOCS = 120


@pytest.fixture(scope="module")
def graded():
    """Return synthetic (text, label) pairs with a 3:1 ratio of prose to low-quality text."""
    rng = random.Random(14)
    junk_generators = [
        lambda count: " | ".join(words(rng, count)),
        lambda count: " ".join(f"{word.upper()}!!!" for word in words(rng, count)),
        lambda count: " ".join(
            word for word in words(rng, count // 10) for _ in range(10)
        ),
    ]
    word_counts = [rng.randint(60, 300) for _ in range(1000)]
    return [
        (
            (random_text(rng, num_words), 1)
            if i % 4
            else (junk_generators[i % 3](num_words), 0)
        )
        for i, num_words in enumerate(word_counts)
    ]


@pytest.fixture(scope="module")
def views(spark, graded):
    return quality.build_document_views(
        make_documents_df(spark, [text for text, _ in graded])
    )


@pytest.fixture(scope="module")
def labels(spark, graded):
    label_rows = [
        (doc_id, label) for doc_id, (_, label) in enumerate(graded[:NUM_LABELED_DOCS])
    ]
    return spark.createDataFrame(
        [*label_rows, label_rows[0], (NUM_LABELED_DOCS, None), (None, 0)], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(views, labels):
    return quality.co_train(views, labels, per_round=40)


def test_per_view_and_combined_scores_classify_unlabeled_documents(
    views, graded, model
):
    rows = (
        quality.score_quality(views, model)
        .filter(F.col("doc_id") >= NUM_LABELED_DOCS)
        .collect()
    )
    true_labels = np.array([graded[row.doc_id][1] for row in rows])
    for column, min_accuracy in (
        ("score", 0.98),
        ("content_score", 0.98),
        ("page_score", 0.9),
    ):
        scores = np.array([row[column] for row in rows])
        assert np.mean((scores >= 0.5) == true_labels) >= min_accuracy
        assert abs(scores.mean() - true_labels.mean()) < 0.05


def test_co_training_updates_weights_of_both_views(views, labels, model):
    baseline_model = quality.co_train(views, labels, rounds=0)
    for view, classifier in model.views.items():
        assert not np.allclose(classifier.weights, baseline_model.views[view].weights)


def test_scores_edge_case_rows(spark, model):
    texts = [*EDGE_CASE_TEXTS, random_text(random.Random(15), 90_000)]
    docs_df = make_documents_df(spark, texts, [None, 1, 1, 2, 3, 4, 5, 6]).withColumn(
        "lang", F.lit(None)
    )
    rows = quality.score_quality(quality.build_document_views(docs_df), model).collect()
    assert len(rows) == len(texts)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )


@pytest.mark.parametrize("known, expected", [([], 1 / 2), ([(1, 1), (2, 1)], 3 / 4)])
def test_score_is_constant_when_a_class_is_missing(spark, views, known, expected):
    constant_model = quality.co_train(views, spark.createDataFrame(known, LABEL_SCHEMA))
    (row,) = (
        quality.score_quality(views, constant_model)
        .select("score")
        .distinct()
        .collect()
    )
    assert row.score == pytest.approx(expected)


def test_empty_input_returns_no_scores(spark, labels):
    empty_views = quality.build_document_views(make_documents_df(spark, []))
    assert (
        quality.score_quality(
            empty_views, quality.co_train(empty_views, labels)
        ).count()
        == 0
    )
