"""Tests for the quality classifier's word vectors, neural network and probability calibration."""

import numpy as np
import pyarrow as pa
import pytest

from daybook.llm.fitting import sample_labelled_documents, sigmoid
from daybook.llm.network import Network
from daybook.llm.quality_classifier import QualityClassifier
from daybook.llm.word_vectors import DIMENSIONS, WordVectors
from tests.llm.made_up import EDGE_CASE_TEXTS, TextGenerator, documents
from tests.support import to_multiset, make_shuffled_df, to_tuples

LABELS_SCHEMA = "doc_id long, quality int"


def test_words_with_same_context_get_same_vector_regardless_of_partitioning(spark):
    docs = documents(
        spark, list(enumerate(["the cat sat", "the dog sat", "a bird flew", "alone"]))
    )

    vectors = WordVectors.fit(docs)

    cat, dog, bird, alone = vectors.pool(pa.array(["cat", "dog", "bird", "alone"]))[
        :, :DIMENSIONS
    ]
    assert cat @ dog == pytest.approx(1) and abs(cat @ bird) < 0.6 and not alone.any()
    assert (WordVectors.fit(docs.coalesce(1)).table == vectors.table).all()


def test_network_learns_nonlinear_boundary_with_calibrated_probabilities():
    rng = np.random.default_rng(1)
    inputs = rng.normal(size=(12_000, 2))
    true_probs = sigmoid(3 * inputs[:, 0] * inputs[:, 1])

    network = Network.fit(
        inputs[:10_000], (rng.random(10_000) < true_probs[:10_000]).astype(int)
    )

    assert (
        np.abs(network.probabilities(inputs[10_000:]) - true_probs[10_000:]).mean()
        < 0.06
    )
    assert network.temperature != 1


def test_scores_every_row_based_only_on_text(spark):
    generator = TextGenerator(5)
    texts = [generator.prose() if n % 3 else generator.junk() for n in range(300)]
    labels = make_shuffled_df(
        spark, [(n, min(n % 3, 1)) for n in range(300)], LABELS_SCHEMA
    )
    classifier = QualityClassifier.fit(documents(spark, list(enumerate(texts))), labels)
    good_text = generator.prose()
    bad_text = generator.junk()
    rows = [
        (1, good_text),
        (1, good_text),
        (None, good_text),
        (2, bad_text),
        (3, generator.prose(9000)),
    ]

    scored = to_tuples(
        classifier.classify(
            documents(spark, rows + list(enumerate(EDGE_CASE_TEXTS, 4)))
        )
    )

    scores = {doc_id: score for doc_id, score, _ in scored}
    assert len(scored) == len(rows) + len(EDGE_CASE_TEXTS) and all(
        0 <= s <= 1 for s in scores.values()
    )
    assert scores[2] < 0.2 and 0.8 < scores[1] == pytest.approx(scores[None])
    assert scores[4] == pytest.approx(scores[5])


def test_scores_default_to_half_without_valid_labels(spark):
    docs = documents(spark, [(1, "a b"), (2, None)])
    labels = make_shuffled_df(
        spark, [(1, 0), (1, 1), (2, None), (None, 1)], LABELS_SCHEMA
    )
    assert to_multiset(QualityClassifier.fit(docs, labels).classify(docs), "score") == {
        (0.5,): 2
    }


def test_sample_respects_size_limit_with_duplicate_rows(spark):
    docs = documents(spark, [(n, "a") for n in range(200)] * 3)
    sample = sample_labelled_documents(
        docs,
        make_shuffled_df(spark, [(n, 1) for n in range(200)] * 2, LABELS_SCHEMA),
        50,
    )
    assert 30 <= sample.count() <= 50
