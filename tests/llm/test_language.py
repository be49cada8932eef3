"""Tests for error-correcting output codes and language identification on synthetic languages."""

from itertools import combinations

import numpy as np
import pytest

from daybook.llm.language import LanguageIdentifier, codewords
from tests.llm.made_up import SYLLABLES, TextGenerator, documents
from tests.support import to_multiset, to_tuples

LABELLED_SCHEMA = "doc_id long, text string, lang string"


@pytest.fixture(scope="module")
def identifier(spark):
    generator = TextGenerator(6)
    langs = [*SYLLABLES] * 15 + ["aa"] * 200
    rows = [(n, generator.prose(2, lang), lang) for n, lang in enumerate(langs)]
    rows += [(None, None, "aa"), (1, "123", "ee"), (2, "unlabelled", None), rows[0]]
    return LanguageIdentifier.fit(
        documents(spark, rows, LABELLED_SCHEMA), sample_size=100
    )


@pytest.mark.parametrize("classes", [2, 3, 4, 6, 7, 16, 40])
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(classes):
    codebook = codewords(classes)
    assert (
        min((a != b).sum() for a, b in combinations(codebook, 2))
        >= codebook.shape[1] / 2
    )
    assert len(codebook) == classes and (np.abs(codebook.sum(axis=0)) < classes).all()


def test_decoding_corrects_single_bit_errors(identifier):
    flips = 1 - 2 * np.eye(identifier.codewords.shape[1])
    for class_index, codeword in enumerate(identifier.codewords):
        assert (
            identifier.losses(5 * codeword * flips).argmin(axis=1) == class_index
        ).all()


def test_decoding_favours_higher_weighted_bits():
    codebook = np.array([[1, 1], [-1, -1]])
    bit_weights = np.array([[0.9, 0.1]] * 2)
    identifier = LanguageIdentifier(
        ["aa", "bb"], codebook, bit_weights, np.zeros((0, 2)), np.zeros(2)
    )
    assert identifier.losses(np.array([[2.0, -4.0]])).argmin() == 0


def test_identifies_unseen_texts_regardless_of_length_and_case(spark, identifier):
    generator = TextGenerator(7)
    cases = [
        (generator.phrase(size, lang), lang)
        for lang in SYLLABLES
        for size in (8, 200_000)
    ]
    cases += [(text.upper(), lang) for text, lang in cases[::2]]

    predictions = identifier.identify(
        documents(spark, [(n, c[0]) for n, c in enumerate(cases)])
    )

    assert identifier.languages == sorted(SYLLABLES)
    assert to_tuples(predictions.orderBy("doc_id"), "language", "ambiguous") == [
        (lang, False) for _, lang in cases
    ]


def test_texts_without_letters_are_undetermined(spark, identifier):
    docs = documents(spark, [(None, None), (1, ""), (1, ""), (2, "12 -- 🌿 ́")])
    predictions = identifier.identify(docs).drop("doc_id")
    assert to_multiset(predictions) == {("und", 0.0, True): 4}


def test_unknown_script_is_dropped_as_ambiguous(spark, identifier):
    docs = documents(
        spark,
        [(1, TextGenerator().prose()), (2, "これは 試験の ための 文です"), (3, None)],
    )
    assert to_tuples(identifier.drop_unidentified(docs)) == to_tuples(
        docs.where("doc_id = 1")
    )


@pytest.mark.parametrize(
    "lang, guess", [(None, ("und", 0.0, True)), ("aa", ("aa", 1.0, False))]
)
def test_handles_zero_or_one_training_language(spark, lang, guess):
    docs = documents(spark, [(1, "kalo mi", lang)], LABELLED_SCHEMA)
    assert to_tuples(LanguageIdentifier.fit(docs).identify(docs)) == [(1, *guess)]
