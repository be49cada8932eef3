"""Tests for CRF inference against brute-force enumeration, and for line-based quality filtering."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from daybook.llm.corpus import read
from daybook.llm.crf import ChainCrf
from daybook.llm.line_quality import LineLabeller, extract_content_text
from daybook.llm.ragged import Ragged, lengths_to_bounds
from tests.llm.made_up import TextGenerator, documents
from tests.support import to_multiset, make_shuffled_df, to_tuples

MENU = "Home | Shop | Log in"
LABELS_SCHEMA = "doc_id long, quality int"


@pytest.fixture(scope="module")
def labeller(spark):
    generator = TextGenerator(2)
    texts = [
        f"{MENU}\n{generator.prose()}" if n % 4 else generator.junk()
        for n in range(120)
    ]
    labels = [(n, min(n % 4, 1)) for n in range(120)] + [
        (None, 1),
        (1, None),
        (2, 0),
        (999, 1),
    ]
    return LineLabeller.fit(
        documents(spark, list(enumerate(texts))),
        make_shuffled_df(spark, labels, LABELS_SCHEMA),
    )


@pytest.mark.parametrize("seed", range(5))
def test_crf_decoding_and_expectations_match_brute_force(seed):
    rng = np.random.default_rng(seed)
    crf = ChainCrf(rng.normal(size=3), 2 * rng.normal(size=(2, 2)))
    features = Ragged(rng.normal(size=(15, 3)), lengths_to_bounds([6, 0, 1, 8]))

    best_labels = []
    marginals = []
    transitions = np.zeros((2, 2))
    for sequence in filter(len, features):
        paths = np.array(list(product([0, 1], repeat=len(sequence))))
        label_pairs = paths[:, :-1], paths[:, 1:]
        potentials = np.exp(
            paths @ (sequence @ crf.weights) + crf.transitions[label_pairs].sum(axis=1)
        )
        best_labels += paths[potentials.argmax()].tolist()
        marginals += (potentials @ paths / potentials.sum()).tolist()
        np.add.at(
            transitions,
            label_pairs,
            np.broadcast_to(
                (potentials / potentials.sum())[:, None], label_pairs[0].shape
            ),
        )

    assert crf.decode(features).tolist() == best_labels
    assert crf.expectations(features)[0] == pytest.approx(marginals)
    assert crf.expectations(features)[1] == pytest.approx(transitions)


def test_filters_documents_by_content_ratio(spark, labeller):
    generator = TextGenerator(3)
    article = generator.prose(6)
    texts = [
        f"{MENU}\n{article}\n\n{MENU}",
        f"{generator.prose(1)}\n{generator.junk(5)}",
    ]
    docs = documents(spark, list(enumerate(texts)))

    predictions = (
        labeller.assess(docs)
        .join(docs.select("doc_id", "text"), "doc_id")
        .orderBy("doc_id")
    )

    assert to_tuples(predictions, "base_failed", "kept") == [
        (False, True),
        (False, False),
    ]
    assert (
        predictions.select(extract_content_text("text", "content_lines")).first()[0]
        == article
    )


def test_assesses_every_edge_case_and_duplicate_row(spark, labeller):
    long_text = TextGenerator(4).prose(12_000)
    rows = [
        (None, None),
        (1, ""),
        (2, "a b a b a #\né\né"),
        (2, "a b a b a #\né\né"),
        (3, long_text),
    ]

    predictions = labeller.assess(documents(spark, rows))

    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "kept",
    ]
    assert to_multiset(predictions.where(~F.col("doc_id").eqNullSafe(3)), *columns) == {
        (0, 0, 0, 0, 0, False): 2,
        (8, 8, 1, 1, 5, False): 2,
    }
    assert (len(long_text.split()), 12_000) in to_tuples(
        predictions.select("n_words", F.size("content_lines"))
    )


def test_applies_only_base_rules_without_labels(spark):
    docs = documents(spark, [(1, " ".join(f"{n}###" for n in range(60))), (2, "short")])
    untrained = LineLabeller.fit(docs, make_shuffled_df(spark, [], LABELS_SCHEMA))
    assert dict(to_tuples(untrained.assess(docs), "doc_id", "kept")) == {
        1: True,
        2: False,
    }


def test_held_out_predictions_match_labels(spark, sample):
    docs = read(spark, sample, "documents")
    labels = read(spark, sample, "labels")
    predictions = LineLabeller.fit(docs, labels.where("doc_id % 2 = 0")).assess(docs)
    held_out = predictions.where("NOT base_failed AND doc_id % 2 = 1").join(
        labels, "doc_id"
    )
    pairs = to_tuples(held_out, "quality", "kept")
    assert sum(quality == kept for quality, kept in pairs) >= 0.98 * len(pairs) > 0
