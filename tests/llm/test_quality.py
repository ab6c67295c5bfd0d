"""Tests for the quality model, including evaluation on held-out labels."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from eventweir.llm import queries
from eventweir.llm.network import MLPClassifier, fit_temperature, sigmoid
from eventweir.llm.quality import QualityModel
from eventweir.llm.word_vectors import WordVectors
from tests.helpers import to_tuples
from tests.llm.samples import frame, junk, prose

DOCS = [
    (doc_id, (junk if doc_id % 4 == 0 else prose)(doc_id, 80)) for doc_id in range(120)
]
LABELS = [(doc_id, int(doc_id % 4 != 0)) for doc_id in range(80)]
LABEL_SCHEMA = "doc_id long, quality int"


def test_predicts_held_out_labels(spark, medium_tables):
    scored_df = queries.quality_scores(spark, medium_tables).where("held_out")
    labelled_df = scored_df.join(
        queries.table(spark, medium_tables, "labels"), "doc_id"
    )
    accuracy = dict(
        to_tuples(
            labelled_df.groupBy("quality").agg(expr("avg(int(predicted = quality))"))
        )
    )
    assert accuracy[1] > 0.97 and accuracy[0] > 0.6


def test_training_on_bounded_sample_is_independent_of_partitioning(spark):
    docs_df = frame(spark, DOCS)
    labels_df = frame(spark, LABELS, LABEL_SCHEMA)
    models = [
        QualityModel.fit(
            docs_df.repartition(num_partitions), labels_df, max_labelled=60
        )
        for num_partitions in (1, 4)
    ]
    for doc_id, score_a, score_b in to_tuples(
        docs_df.select("doc_id", models[0].score().alias("first"), models[1].score())
    ):
        assert score_a == pytest.approx(score_b)
        assert (score_a > 0.5) == (doc_id % 4 != 0)


def test_words_in_similar_contexts_have_similar_vectors(spark):
    sentences = [
        "the cat sleeps",
        "the dog sleeps",
        "a cat eats",
        "a dog eats",
        "we often swim",
        "they often run",
    ]
    embeddings = WordVectors.learn(frame(spark, list(enumerate(sentences * 30))))
    cat, dog, often = embeddings.pool(pa.array([b"cat", b"dog", b"often"]))[
        :, : embeddings.vectors.shape[1]
    ]
    assert cat @ dog > 0.9 > 0.5 > cat @ often


def test_mlp_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(3000, 2))
    labels = (features[:, 0] * features[:, 1] > 0).astype(int)
    predicted = (
        MLPClassifier.fit(features[:2000], labels[:2000]).probabilities(features[2000:])
        > 0.5
    )
    assert np.mean(predicted == labels[2000:]) > 0.93


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([1, 1, 1], 0.8), ([0, 0, 0], 0.2)]
)
def test_mlp_predicts_prior_when_a_class_is_missing(labels, score):
    model = MLPClassifier.fit(np.ones((len(labels), 2)), np.array(labels, int))
    assert model.probabilities(np.array([[0.0, 0.0], [5.0, -5.0]])) == pytest.approx(
        [score, score]
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(scale=2, size=20_000)
    labels = (rng.random(len(logits)) < sigmoid(logits)).astype(int)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.07)
