import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from bargain_radar.llm import string_kernel, toxicity
from bargain_radar.llm.sentences import Sentences
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    random_text,
)

# The toxic texts are synthetic test data.
INSULTS = ["idiot", "moron", "worthless", "pathetic"]
LABEL_SCHEMA = "doc_id bigint, toxic int"


def reference_kernel(word_a: str, word_b: str) -> float:
    def vectorize(word: str) -> Counter:
        padded_word, weights = f"^{word}$", Counter()
        for positions in combinations(range(len(padded_word)), 3):
            if (gaps := positions[-1] - positions[0] - 2) <= string_kernel.MAX_GAPS:
                weights[tuple(padded_word[pos] for pos in positions)] += (
                    string_kernel.DECAY**gaps
                )
        return weights

    def dot_product(left: str, right: str) -> float:
        return sum(
            weight * vectorize(right)[key] for key, weight in vectorize(left).items()
        )

    cosine = (
        dot_product(word_a, word_b)
        / (dot_product(word_a, word_a) * dot_product(word_b, word_b)) ** 0.5
    )
    return cosine**string_kernel.KERNEL_DEGREE


def test_kernel_and_approximation_match_reference():
    words = ["idiot", "idxiot", "a", "banana", "ñandú", "riot"]
    landmarks = string_kernel.Landmarks(pa.array(words))
    expected = [
        [reference_kernel(word_a, word_b) for word_b in words] for word_a in words
    ]
    features = landmarks.kernel(pa.array(words)) @ landmarks.whitening()
    assert np.allclose(landmarks.kernel(pa.array(words)), expected, atol=1e-5)
    assert np.allclose(features @ features.T, expected, atol=1e-5)


@pytest.fixture(scope="module")
def labelled():
    rng = random.Random(12)

    def make_text(is_toxic: bool) -> str:
        suffixes = [f" {rng.choice(INSULTS)} " if is_toxic else " " for _ in range(2)]
        return "".join(
            random_text(rng, rng.randint(5, 40)) + suffix for suffix in suffixes
        )

    return [(make_text(i % 4 == 0), int(i % 4 == 0)) for i in range(900)]


@pytest.fixture(scope="module")
def model(spark, labelled):
    train_labels = [(doc_id, label) for doc_id, (_, label) in enumerate(labelled[:600])]
    labels_df = spark.createDataFrame(
        [*train_labels, train_labels[0], (601, None), (None, 1), (5000, 1)],
        LABEL_SCHEMA,
    )
    return toxicity.train_toxicity(
        make_documents_df(spark, [text for text, _ in labelled]), labels_df
    )


def test_classifies_held_out_documents_accurately(spark, labelled, model):
    docs = make_documents_df(spark, [text for text, _ in labelled[600:]])
    predicted = collect_by_doc_id(toxicity.score_toxicity(docs, model), "predicted")
    is_correct = [
        predicted[doc_id] == label for doc_id, (_, label) in enumerate(labelled[600:])
    ]
    assert sum(is_correct) >= 294


@pytest.mark.parametrize(
    "disguise",
    [
        "IDIOT!",
        "i.d.i.o.t",
        "m o r o n",
        "wor*th-less",
        "worthxless",
        "patheetic",
        "idiiot",
    ],
)
def test_detects_obfuscated_insults(model, disguise):
    assert (
        model.scores(pa.array([f"Bake lumo {disguise} nipa sovi."]))[0]
        >= toxicity.THRESHOLD
    )


def test_drops_long_text_with_toxic_ending_and_keeps_edge_case_texts(spark, model):
    long_text = random_text(random.Random(13), 60_000)
    docs = make_documents_df(spark, [f"{long_text} moron", long_text, *EDGE_CASE_TEXTS])
    non_toxic_df = toxicity.drop_toxic(docs, model)
    assert non_toxic_df.columns == docs.columns
    assert sorted(collect_by_doc_id(non_toxic_df, "text")) == list(
        range(1, docs.count())
    )


def test_hard_example_mining_selects_sentence_with_highest_total_score():
    sentences = Sentences.of(pa.array(["Idiom here. Los con los con. Plain words."]))
    score_by_word = {"idiom": 0.5, "los": 0.3, "con": 0.2}
    vocabulary_scores = np.array(
        [score_by_word.get(word, 0) for word in sentences.vocabulary.to_pylist()]
    )
    hard_examples = toxicity._select_hard_examples(
        sentences, vocabulary_scores, np.array([False])
    )
    assert sentences.spell(hard_examples).to_pylist() == ["los con los con"]


@pytest.mark.parametrize("labels", [[], [(0, 1)], [(0, 1), (1, 0)]])
def test_predicts_non_toxic_without_usable_labels(spark, labels):
    docs = make_documents_df(spark, EDGE_CASE_TEXTS)
    untrained_model = toxicity.train_toxicity(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    assert all(
        0 <= row.score < 0.5
        for row in toxicity.score_toxicity(docs, untrained_model).collect()
    )
    assert (
        toxicity.score_toxicity(make_documents_df(spark, []), untrained_model).count()
        == 0
    )
